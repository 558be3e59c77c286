WITH active AS (
    SELECT DISTINCT product, principal, event_date AS active_date
    FROM routed_entries WHERE principal IS NOT NULL AND entry_time IS NOT NULL
),
calendar AS (
    SELECT product, unnest(generate_series(min(active_date), max(active_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM active GROUP BY product
)
SELECT product, event_date,
    count(DISTINCT principal) FILTER (event_date = active_date) AS users_1d,
    count(DISTINCT principal) FILTER (event_date - active_date BETWEEN 0 AND 6) AS users_7d,
    count(DISTINCT principal) FILTER (event_date - active_date BETWEEN 0 AND 29) AS users_30d
FROM calendar JOIN active USING (product)
GROUP BY 1, 2
