SELECT insert_id, entry_time,
    count(*) FILTER (source = 'archive') AS archive_copies, count(*) FILTER (source = 'warehouse') AS warehouse_copies,
    CASE
        WHEN warehouse_copies = 0 THEN 'only_archive' WHEN archive_copies = 0 THEN 'only_warehouse' ELSE 'copies_differ'
    END AS finding
FROM (FROM routable_lines UNION ALL BY NAME FROM warehouse_entries)
WHERE event_date IN (SELECT event_date FROM routable_lines INTERSECT SELECT event_date FROM warehouse_entries)
GROUP BY 1, 2
HAVING archive_copies <> warehouse_copies
