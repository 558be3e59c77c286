WITH RECURSIVE nodes AS (
    SELECT row_number() OVER () AS entry, method, entry_time, NULL::VARCHAR AS path, p AS node
    FROM activity_entries WHERE json_type(p) = 'OBJECT'
    UNION ALL
    SELECT entry, method, entry_time, if(is_list, path || '[]', concat_ws('.', path, name)), child
    FROM (
        SELECT entry, method, entry_time, path, json_type(node) = 'ARRAY' AS is_list, unnest(json_keys(node)) AS name,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
),
typed AS (
    SELECT *,
        CASE json_type(node)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(node))
        END AS kind
    FROM nodes WHERE path IS NOT NULL
)
SELECT method, path, kind AS json_type, count(DISTINCT entry) AS entries,
    min(entry_time) AS first_seen, max(entry_time) AS last_seen,
    count(nullif(kind, 'null')) OVER (PARTITION BY method, path) > 1 AS conflicting
FROM typed
GROUP BY 1, 2, 3
