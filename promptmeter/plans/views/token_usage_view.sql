SELECT start_time, principal AS user_principal, full_prompt AS query_text, conversation_id, model,
    input_tokens, output_tokens
FROM model_calls LEFT JOIN owners USING (trace_id)
