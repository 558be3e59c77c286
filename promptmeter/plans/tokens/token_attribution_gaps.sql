SELECT event_date,
    CASE
        WHEN trace_id IN (SELECT trace_id FROM owners) THEN 'attributed'
        WHEN trace_id IN (SELECT trace_id FROM activity_entries WHERE method = 'StreamAssist') THEN 'no_principal'
        WHEN trace_id IN (SELECT trace_id FROM activity_entries) THEN 'other_method'
        ELSE 'no_entry'
    END AS cause,
    count(*) AS calls, sum(tokens)::BIGINT AS tokens
FROM model_calls
GROUP BY 1, 2
