SELECT insert_id, entry_time, method, engine_id, coalesce(latest.agent_name, engine_id) AS agent_display_name
FROM assistant_entries e
LEFT JOIN (
    SELECT home_engine_id, agent_name FROM assistant_entries WHERE method = 'CreateAgent' AND agent_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY home_engine_id ORDER BY entry_time DESC NULLS LAST, agent_name) = 1
) latest ON e.engine_id = latest.home_engine_id
