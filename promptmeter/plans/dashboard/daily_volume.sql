SELECT event_date::VARCHAR AS "date", count(*) AS "count"
FROM activity_rows WHERE event_date IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 30
