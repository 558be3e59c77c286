WITH results AS (
    SELECT 'kpis' AS section, 1 AS position, to_json(r) AS cells FROM {{dashboard_kpis}} r
    UNION ALL SELECT 'tokens_by_model', row_number() OVER (), to_json(r) FROM {{tokens_by_model}} r
    UNION ALL SELECT 'daily_tokens', row_number() OVER (), to_json(r) FROM {{daily_tokens}} r
    UNION ALL SELECT 'daily_volume', row_number() OVER (), to_json(r) FROM {{daily_volume}} r
    UNION ALL SELECT 'top_users', row_number() OVER (), to_json(r) FROM {{top_users}} r
    UNION ALL SELECT 'top_queries', row_number() OVER (), to_json(r) FROM {{top_queries}} r
    UNION ALL SELECT 'recent_activity', row_number() OVER (), to_json(r) FROM {{recent_activity}} r
)
SELECT section, position::INT AS position, field, cells ->> field AS value
FROM (SELECT *, unnest(json_keys(cells)) AS field FROM results)
