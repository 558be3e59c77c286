WITH period_rows AS (SELECT * FROM activity_rows WHERE event_date BETWEEN '2025-03-17' AND '2025-03-30'),
period_calls AS (SELECT * FROM model_calls WHERE event_date BETWEEN '2025-03-17' AND '2025-03-30')
SELECT 'all' AS selection, * FROM {{dashboard_refresh}}
UNION ALL (
    WITH activity_rows AS (SELECT * FROM period_rows), model_calls AS (SELECT * FROM period_calls)
    SELECT 'period', * FROM {{dashboard_refresh}}
)
UNION ALL (
    WITH activity_rows AS (SELECT * FROM period_rows WHERE method IN ('StreamAssist', 'Assist')),
    model_calls AS (SELECT * FROM period_calls)
    SELECT 'period_chat', * FROM {{dashboard_refresh}}
)
