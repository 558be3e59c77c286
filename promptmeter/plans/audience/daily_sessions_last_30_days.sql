SELECT event_date, count(insert_id) AS queries, count(DISTINCT session_id) AS sessions,
    count(DISTINCT principal) AS users
FROM (SELECT max(event_date) - unnest(range(30))::INT AS event_date FROM assistant_entries)
LEFT JOIN assistant_entries USING (event_date)
WHERE event_date IS NOT NULL
GROUP BY 1
ORDER BY 1
