WITH minutes AS (
    SELECT model, event_date, start_time, (sum(tokens) OVER recent)::BIGINT AS tokens, count(*) OVER recent AS calls
    FROM distinct_calls
    WHERE start_time IS NOT NULL
    WINDOW recent AS (PARTITION BY model ORDER BY epoch_us(start_time) RANGE 59999999 PRECEDING)
)
SELECT model, event_date, max(tokens) AS peak_tokens, first(start_time ORDER BY tokens DESC, start_time) AS peak_time,
    max(calls) AS peak_calls
FROM minutes
GROUP BY 1, 2
