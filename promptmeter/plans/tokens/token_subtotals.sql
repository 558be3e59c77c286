SELECT grouping(week, domain, model)::INT AS level, week, domain, model,
    count(*) AS calls, sum(tokens)::BIGINT AS tokens, count(DISTINCT principal) AS users
FROM (
    SELECT *, regexp_extract_all(principal, '@([^@]*)$', 1)[1] AS domain
        FROM model_calls LEFT JOIN owners USING (trace_id)
)
GROUP BY CUBE (week, domain, model)
HAVING count(*) > 0
