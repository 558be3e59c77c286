SELECT event_date::VARCHAR AS "date", count(insert_id) AS "count",
    coalesce(sum(input_tokens + output_tokens), 0)::BIGINT AS total_tokens
FROM (FROM assistant_entries UNION ALL BY NAME FROM model_calls)
WHERE event_date IS NOT NULL
GROUP BY 1
