WITH asked AS (
    SELECT engine_id, principal, coalesce(full_prompt, json_value(p, '$.request.query') ->> '$') AS typed,
        -- DuckDB lowers letter by letter, so the dotted capital I and the final sigma are mapped by hand.
        lower(regexp_replace(replace(typed, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lowered,
        trim(regexp_replace(lowered, '[ \t\r\n]+', ' ', 'g'), ' ') AS query
    FROM assistant_entries WHERE method <> 'WriteUserEvent'
)
SELECT engine_id, row_number() OVER (PARTITION BY engine_id ORDER BY count(*) DESC, query)::INT AS position, query,
    count(*) AS entries, count(DISTINCT principal) AS users
FROM asked
WHERE query[:2] NOT IN ('', '{"')
GROUP BY engine_id, query
QUALIFY position <= 8
