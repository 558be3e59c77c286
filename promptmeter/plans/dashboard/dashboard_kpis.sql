SELECT count(*) AS total_queries, count(DISTINCT principal) AS unique_users,
    count(DISTINCT session_id) AS total_sessions, count(DISTINCT engine_id) AS active_engines
FROM activity_rows
