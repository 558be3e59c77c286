WITH rates (model, first_date, input_price, output_price) AS (
    VALUES ('quillon-2-fast', DATE '2025-01-01', 0.35, 2.10), ('quillon-2-fast', DATE '2025-03-24', 0.22, 1.70),
        ('quillon-2-deep', DATE '2025-01-01', 1.40, 9.00), ('quillon-2-deep', DATE '2025-04-07', 1.65, 11.00),
        ('quillon-1-lite', DATE '2025-01-01', 0.08, 0.45), ('tessary-large', DATE '2025-03-10', 1.90, 7.30)
),
priced AS (
    SELECT c.*, (
        SELECT coalesce(c.input_tokens, 0) * input_price + coalesce(c.output_tokens, 0) * output_price
        FROM rates r WHERE r.model = c.model AND first_date <= c.event_date ORDER BY first_date DESC LIMIT 1
    ) AS price
    FROM distinct_calls c
)
SELECT date_trunc('month', event_date)::DATE AS month, engine_id, model, count(*) AS calls,
    sum(tokens)::BIGINT AS tokens, count(*) FILTER (price IS NULL) AS unpriced_calls,
    sum(if(price IS NULL, tokens, 0))::BIGINT AS unpriced_tokens, sum(price)::DOUBLE / 1e6 AS cost
FROM priced LEFT JOIN chat_owners USING (trace_id)
GROUP BY ALL
