SELECT user_query AS query, count(*) AS "count"
FROM activity_rows WHERE user_query[:2] NOT IN ('', '{"') GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 8
