SELECT name AS "user", coalesce(nullif(split_part(name, '@', 1), ''), name) AS label, entries,
    row_number() OVER ranking AS position, sum(entries) OVER ranking / sum(entries) OVER () AS cumulative_share
FROM (SELECT coalesce(principal, 'Anonymous / Service') AS name, count(*) AS entries FROM assistant_entries GROUP BY 1)
WINDOW ranking AS (ORDER BY entries DESC, name)
