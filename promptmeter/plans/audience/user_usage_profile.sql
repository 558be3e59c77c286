SELECT principal,
    count(*) FILTER (product = 'assistant') AS assistant_entries,
    count(*) FILTER (product = 'notebook') AS notebook_entries,
    count(DISTINCT session_id) FILTER (product = 'assistant') AS sessions,
    count(DISTINCT engine_id) FILTER (product = 'assistant') AS engines,
    count(DISTINCT event_date) AS active_days, min(entry_time) AS first_seen, max(entry_time) AS last_seen,
    (SELECT coalesce(sum(tokens), 0)::BIGINT FROM model_calls JOIN owners o USING (trace_id)
        WHERE o.principal = e.principal) AS tokens,
    first(method ORDER BY uses DESC, method) AS top_method
FROM (SELECT *, count(*) OVER (PARTITION BY principal, method) AS uses FROM routed_entries) e
WHERE principal IS NOT NULL
GROUP BY principal
