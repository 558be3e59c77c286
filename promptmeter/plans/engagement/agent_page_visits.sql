SELECT agent_id, coalesce(display_name, agent_id) AS agent_name, count(*) AS visits,
    count(DISTINCT principal) AS visitors
FROM page_views
LEFT JOIN (
    SELECT agent_id, display_name FROM agent_directory WHERE display_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY update_time DESC NULLS LAST, display_name) = 1
) USING (agent_id)
WHERE agent_id IS NOT NULL
GROUP BY 1, 2
