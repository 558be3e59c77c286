SELECT insert_id, entry_time, product, lower(method) AS method, principal, 'live' AS origin FROM routed_entries
UNION ALL
SELECT insert_id, entry_time, product, lower(method), principal, 'archive'
FROM routable_lines line
WHERE NOT EXISTS (
    FROM routed_entries e WHERE e.insert_id = line.insert_id AND e.entry_time IS NOT DISTINCT FROM line.entry_time)
QUALIFY row_number() OVER (PARTITION BY insert_id, entry_time ORDER BY file_path, line_no) = 1
