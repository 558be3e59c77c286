WITH RECURSIVE links AS (
    SELECT DISTINCT principal, user_pseudo_id AS device FROM ui_events WHERE principal <> '' AND user_pseudo_id <> ''
),
both_ways AS (
    SELECT ['principal', principal] AS node, ['device', device] AS neighbour FROM links
    UNION ALL SELECT ['device', device], ['principal', principal] FROM links
),
nodes AS (
    SELECT ['principal', principal] AS node FROM ui_events WHERE principal <> ''
    UNION SELECT ['device', user_pseudo_id] FROM ui_events WHERE user_pseudo_id <> ''
),
reached AS (
    SELECT node AS origin, node FROM nodes UNION SELECT origin, neighbour FROM reached JOIN both_ways USING (node)
)
SELECT origin[1] AS kind, origin[2] AS identifier, min(node[2]) FILTER (node[1] = 'principal') AS group_principal,
    count(*) FILTER (node[1] = 'principal') AS principals, count(*) FILTER (node[1] = 'device') AS devices
FROM reached
GROUP BY 1, 2
