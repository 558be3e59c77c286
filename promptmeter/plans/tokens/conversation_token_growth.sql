SELECT conversation_id, row_number() OVER in_order AS call_no, trace_id, span_id, input_tokens,
    input_tokens - lag(input_tokens) OVER in_order AS input_growth,
    (sum(tokens) OVER in_order)::BIGINT AS running_tokens
FROM distinct_calls
WHERE conversation_id IS NOT NULL AND start_time IS NOT NULL
WINDOW in_order AS (PARTITION BY conversation_id ORDER BY start_time, trace_id, span_id)
