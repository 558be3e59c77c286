SELECT event_date, engine_id, method, count(*) AS entries, count(DISTINCT principal) AS users,
    date_trunc('week', timezone('UTC', max(receive_time)))::DATE AS last_load
FROM routed_entries
WHERE entry_time IS NOT NULL
GROUP BY event_date, engine_id, method
