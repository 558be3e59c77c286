SELECT agent_id, agent_name, entry_time AS named_at
FROM activity_entries
WHERE method IN ('CreateAgent', 'UpdateAgent') AND agent_id IS NOT NULL AND agent_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY entry_time DESC NULLS LAST, agent_name) = 1
