WITH calls AS (
    SELECT engine_id, entry_time AS changed_at, principal, p
    FROM activity_entries WHERE method = 'SetIamPolicy' AND engine_id IS NOT NULL AND entry_time IS NOT NULL
),
policies AS (
    SELECT engine_id, changed_at, min(principal) AS changed_by,
        lead(changed_at) OVER (PARTITION BY engine_id ORDER BY changed_at) AS replaced_at
    FROM calls GROUP BY 1, 2
),
members AS (
    SELECT engine_id, changed_at, json_value(binding, '$.role') ->> '$' AS role,
        json_value(unnest(json_extract(binding, '$.members[*]')), '$') ->> '$' AS member
    FROM (SELECT *, unnest(json_extract(p, '$.request.policy.bindings[*]')) AS binding FROM calls)
),
stated AS (SELECT * FROM members WHERE role IS NOT NULL AND member IS NOT NULL),
inherited AS (
    SELECT engine_id, replaced_at AS changed_at, role, member FROM stated JOIN policies USING (engine_id, changed_at)
)
SELECT engine_id, changed_at, role, member, change, changed_by
FROM (
    SELECT *, 'granted' AS change FROM (FROM stated EXCEPT FROM inherited)
    UNION ALL
    SELECT *, 'revoked' FROM (FROM inherited EXCEPT FROM stated)
)
JOIN policies USING (engine_id, changed_at)
