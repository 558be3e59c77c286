WITH RECURSIVE below AS (
    SELECT trace_id, span_id AS agent_span_id, span_name, span_id
    FROM distinct_spans WHERE starts_with(span_name, 'invoke_agent')
    UNION
    SELECT s.trace_id, agent_span_id, up.span_name, s.span_id
    FROM below up JOIN distinct_spans s ON s.trace_id = up.trace_id AND s.parent_span_id = up.span_id
)
SELECT trace_id, agent_span_id AS span_id, span_name,
    coalesce(sum(tokens) FILTER (parent_span_id = agent_span_id), 0)::BIGINT AS own_tokens,
    count(tokens) AS calls, coalesce(sum(tokens), 0)::BIGINT AS total_tokens
FROM below LEFT JOIN distinct_calls USING (trace_id, span_id)
GROUP BY 1, 2, 3
