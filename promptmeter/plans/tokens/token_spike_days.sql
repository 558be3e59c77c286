WITH daily AS (
    SELECT principal, event_date, sum(tokens)::BIGINT AS tokens
    FROM distinct_calls JOIN chat_owners USING (trace_id) GROUP BY 1, 2
)
SELECT day.principal, day.event_date, day.tokens,
    quantile_disc(past.tokens, 0.5) AS usual_tokens, count(*)::INT AS history_days
FROM daily AS day
JOIN daily AS past ON past.principal = day.principal AND day.event_date - past.event_date BETWEEN 1 AND 14
GROUP BY 1, 2, 3
HAVING history_days >= 3 AND day.tokens > 3 * usual_tokens
