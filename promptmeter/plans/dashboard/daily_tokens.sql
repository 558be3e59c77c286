SELECT event_date::VARCHAR AS "date", coalesce(sum(input_tokens + output_tokens), 0)::BIGINT AS total_tokens
FROM model_calls WHERE event_date IS NOT NULL GROUP BY 1 ORDER BY 1
