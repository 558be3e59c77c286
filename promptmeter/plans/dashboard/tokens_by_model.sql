SELECT coalesce(c.model, 'default-model') AS model,
    coalesce(sum(c.input_tokens), 0)::BIGINT AS input_tokens,
    coalesce(sum(c.output_tokens), 0)::BIGINT AS output_tokens,
    coalesce(sum(c.input_tokens + c.output_tokens), 0)::BIGINT AS total_tokens
FROM model_calls c
GROUP BY 1
ORDER BY sum(c.input_tokens + c.output_tokens) DESC NULLS LAST, 1
LIMIT 5
