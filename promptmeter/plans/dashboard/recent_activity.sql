SELECT coalesce(principal, 'Anonymous') AS "user", coalesce(user_query, method) AS query,
    strftime(timezone('UTC', entry_time), '%H:%M:%S') AS "timestamp"
FROM activity_rows ORDER BY 3 DESC NULLS LAST, 1, 2 LIMIT 5
