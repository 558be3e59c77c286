SELECT event_date, count(*) AS calls, count(*) - count(DISTINCT (trace_id, span_id)) AS repeated_calls,
    count(*) - count(input_tokens) AS bad_input, count(*) - count(output_tokens) AS no_output,
    count(*) - count(nullif(model, '')) AS no_model,
    (sum(tokens) - coalesce(sum(input_tokens + output_tokens), 0))::BIGINT AS uncounted_tokens
FROM model_calls
GROUP BY 1
