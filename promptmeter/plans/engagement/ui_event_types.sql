SELECT event_type, feedback_type, count(*) AS "count" FROM ui_events GROUP BY 1, 2
