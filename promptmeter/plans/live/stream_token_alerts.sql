SELECT conversation_id, window_start, count(*) AS calls, sum(tokens)::BIGINT AS tokens
FROM (
    SELECT *, to_timestamp((floor(epoch_us(start_time) / 900e6) - unnest(range(4))) * 900) AS window_start
    FROM distinct_calls WHERE conversation_id IS NOT NULL AND start_time IS NOT NULL
)
GROUP BY 1, 2
HAVING sum(tokens) >= 20000
