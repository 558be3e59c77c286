SELECT 'activity' AS view_name, count(*) AS row_count, count(DISTINCT principal) AS principals,
    min(entry_time) AS first_time, max(entry_time) AS last_time
FROM activity_rows
UNION ALL
SELECT 'notebook', count(*), count(DISTINCT principal), min(entry_time), max(entry_time) FROM notebook_entries
UNION ALL
SELECT 'token_usage', count(*), count(DISTINCT user_principal), min(start_time), max(start_time)
FROM {{token_usage_view}}
