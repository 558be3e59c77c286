SELECT trace_id, span_id, start_time, conversation_id, model, input_tokens, output_tokens FROM model_calls
