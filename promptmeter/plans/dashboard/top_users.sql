SELECT coalesce(principal, 'Anonymous / Service') AS "user", count(*) AS "count"
FROM activity_rows GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
