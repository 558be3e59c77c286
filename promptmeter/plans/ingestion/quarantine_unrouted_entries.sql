SELECT insert_id, log_name, entry_time, json_payload,
    CASE
        WHEN in_activity_log IS NOT TRUE THEN 'other_log'
        WHEN coalesce(json_payload, '') = '' THEN 'no_payload'
        WHEN json_type(p) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
        WHEN method IS NULL THEN 'no_method'
        WHEN method NOT IN (SELECT method_name FROM method_routes) THEN 'unlisted_method'
    END AS reason
FROM entry_fields
WHERE source = 'log' AND reason IS NOT NULL
