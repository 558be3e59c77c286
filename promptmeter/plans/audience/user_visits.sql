WITH marked AS (
    SELECT principal, product, entry_time,
        epoch_us(entry_time) - epoch_us(lag(entry_time) OVER (PARTITION BY principal ORDER BY entry_time)) AS pause
    FROM routed_entries WHERE principal IS NOT NULL AND entry_time IS NOT NULL
)
SELECT principal, min(entry_time) AS visit_start, max(entry_time) AS visit_end, count(*) AS entries,
    count(*) FILTER (product = 'notebook') AS notebook_entries
FROM (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY principal ORDER BY entry_time) AS visit
    FROM marked
)
GROUP BY principal, visit
