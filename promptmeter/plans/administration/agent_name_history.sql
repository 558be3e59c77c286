WITH renamings AS (
    SELECT agent_id, entry_time AS valid_from, min(agent_name) AS name
    FROM activity_entries
    WHERE method IN ('CreateAgent', 'UpdateAgent')
        AND agent_id IS NOT NULL AND agent_name IS NOT NULL AND entry_time IS NOT NULL
    GROUP BY 1, 2
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY agent_id ORDER BY valid_from)
),
versions AS (
    SELECT agent_id, (row_number() OVER in_order)::INT AS version, name AS agent_name, valid_from,
        lead(valid_from) OVER in_order AS valid_to
    FROM renamings
    WINDOW in_order AS (PARTITION BY agent_id ORDER BY valid_from)
)
SELECT versions.*,
    count(*) FILTER (entry_time >= valid_from AND (valid_to IS NULL OR entry_time < valid_to)) AS page_views
FROM versions LEFT JOIN page_views USING (agent_id)
GROUP BY ALL
