SELECT home_engine_id AS engine_id, agent_name AS agent_display_name FROM agent_pairs
