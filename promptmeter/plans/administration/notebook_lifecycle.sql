WITH concerned AS (
    SELECT notebook_id, method, entry_time, principal,
        [json_value(item, '$.email') ->> '$' FOR item IN json_extract(p, '$.request.grants[*]')] AS emails
    FROM notebook_entries WHERE method <> 'BatchDeleteNotebooks'
    UNION ALL
    SELECT regexp_extract_all(json_value(name, '$') ->> '$', '/notebooks/([^/]+)', 1)[1], method, entry_time, NULL, NULL
    FROM (SELECT *, unnest(json_extract(p, '$.request.names[*]')) AS name FROM notebook_entries)
    WHERE method = 'BatchDeleteNotebooks'
)
SELECT notebook_id,
    min(entry_time) FILTER (method = 'CreateNotebook') AS created_at,
    min(entry_time) FILTER (method = 'BatchDeleteNotebooks') AS deleted_at,
    max(entry_time) FILTER (method <> 'BatchDeleteNotebooks') AS last_used,
    count(*) FILTER (method IN ('InteractSources', 'GenerateFreeFormStreamed')) AS questions,
    count(DISTINCT principal) AS users,
    coalesce(list_unique(flatten(list(emails) FILTER (method = 'ShareNotebook'))), 0)::BIGINT AS shared_with
FROM concerned
WHERE notebook_id IS NOT NULL
GROUP BY 1
