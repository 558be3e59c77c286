SELECT insert_id, route_product AS product, lower(route_method) AS method, event_date, entry_time, trace, json_payload,
    principal, user_query
FROM warehouse_entries
