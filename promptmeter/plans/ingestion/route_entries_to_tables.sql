SELECT insert_id, product, lower(method) AS method, event_date, entry_time, trace, json_payload FROM routed_entries
