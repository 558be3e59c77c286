SELECT principal AS user_principal, model, count(*) AS calls,
    coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
FROM model_calls LEFT JOIN owners USING (trace_id)
GROUP BY 1, 2
