SELECT *, tokens / nullif(sum(tokens) OVER (PARTITION BY event_date), 0) AS day_share,
    sum(tokens) OVER (PARTITION BY engine_id, last_day(event_date) ORDER BY event_date)::BIGINT AS month_to_date
FROM (
    SELECT event_date, engine_id, count(*) AS calls, sum(tokens)::BIGINT AS tokens, count(DISTINCT principal) AS users
    FROM distinct_calls LEFT JOIN chat_owners USING (trace_id)
    WHERE start_time IS NOT NULL
    GROUP BY 1, 2
)
