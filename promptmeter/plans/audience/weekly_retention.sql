WITH active AS (
    SELECT product, principal, date_trunc('week', event_date)::DATE AS week,
        date_trunc('week', min(event_date) OVER (PARTITION BY product, principal))::DATE AS cohort_week,
        max(event_date) OVER () AS last_date
    FROM routed_entries WHERE principal IS NOT NULL AND entry_time IS NOT NULL
)
SELECT product, cohort_week, weeks_later, count(DISTINCT principal) AS cohort_users,
    count(DISTINCT principal) FILTER (week = cohort_week + 7 * weeks_later) AS active_users,
    active_users / cohort_users AS retention
FROM (SELECT *, unnest(range((last_date - cohort_week) // 7 + 1))::INT AS weeks_later FROM active)
GROUP BY 1, 2, 3
