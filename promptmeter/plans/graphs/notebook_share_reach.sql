WITH RECURSIVE shares AS (
    SELECT DISTINCT notebook_id, principal,
        json_value(unnest(json_extract(p, '$.request.grants[*]')), '$.email') ->> '$' AS recipient
    FROM notebook_entries WHERE method = 'ShareNotebook'
),
-- No shortest chain has more hops than its notebook has shares, which ends the search where shares form a cycle.
counted AS (SELECT *, count(*) OVER (PARTITION BY notebook_id) AS longest FROM shares WHERE recipient IS NOT NULL),
reached AS (
    SELECT notebook_id, principal, 0 AS hops
    FROM notebook_entries WHERE method = 'CreateNotebook' AND notebook_id IS NOT NULL AND principal IS NOT NULL
    UNION
    SELECT notebook_id, recipient, hops + 1
        FROM reached JOIN counted USING (notebook_id, principal) WHERE hops < longest
)
SELECT notebook_id, principal, min(hops) AS hops FROM reached GROUP BY 1, 2
