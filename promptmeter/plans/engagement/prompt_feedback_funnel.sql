WITH viewed AS (
    SELECT principal, event_date, min(entry_time) AS view_time
    FROM page_views WHERE principal IS NOT NULL AND entry_time IS NOT NULL GROUP BY 1, 2
),
prompted AS (
    SELECT principal, event_date, min(entry_time) FILTER (entry_time >= view_time) AS prompt_time
    FROM viewed LEFT JOIN chat_entries USING (principal, event_date) GROUP BY 1, 2
),
voted AS (
    SELECT principal, event_date, prompt_time, min(entry_time) FILTER (entry_time >= prompt_time) AS vote_time
    FROM prompted LEFT JOIN votes USING (principal, event_date) GROUP BY 1, 2, 3
)
SELECT event_date, count(*) AS viewed, count(prompt_time) AS prompted, count(vote_time) AS voted FROM voted GROUP BY 1
