WITH RECURSIVE placed AS (
    SELECT trace_id, span_id, if(parent_span_id IS NULL, 'rooted', 'orphaned') AS status, span_id AS top_span_id,
        0 AS depth
    FROM distinct_spans s
    WHERE NOT EXISTS (FROM distinct_spans up WHERE up.trace_id = s.trace_id AND up.span_id = s.parent_span_id)
    UNION ALL
    SELECT s.trace_id, s.span_id, status, top_span_id, depth + 1
    FROM placed up JOIN distinct_spans s ON s.trace_id = up.trace_id AND s.parent_span_id = up.span_id
)
SELECT trace_id, span_id, coalesce(status, 'cyclic') AS status, top_span_id, depth
FROM distinct_spans LEFT JOIN placed USING (trace_id, span_id)
