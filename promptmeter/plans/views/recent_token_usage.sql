SELECT * FROM {{token_usage_view}}
ORDER BY start_time DESC NULLS LAST, user_principal NULLS FIRST, query_text NULLS FIRST, conversation_id NULLS FIRST,
    model NULLS FIRST, input_tokens NULLS FIRST, output_tokens NULLS FIRST
LIMIT 5
