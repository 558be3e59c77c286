SELECT trace_id, principal AS user_principal, full_prompt AS query_text, engine_id,
    count(*) AS calls, count(DISTINCT model) AS models,
    coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
    min(start_time) AS first_call
FROM distinct_calls JOIN chat_owners USING (trace_id)
GROUP BY 1, 2, 3, 4
