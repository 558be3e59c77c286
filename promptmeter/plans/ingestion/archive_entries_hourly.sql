SELECT event_date, hour(timezone('UTC', entry_time))::INT AS event_hour, insert_id, entry_time, trace, method,
    principal,
    CASE WHEN json_type(p) = 'OBJECT' THEN json_payload END AS json_payload
FROM activity_entries
