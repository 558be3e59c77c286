WITH candidates AS (
    SELECT nullif(regexp_extract(trace, '[^/]*$'), '') AS trace_id, entry_time,
        payload.useriamprincipal AS user_principal,
        [part.text FOR part IN payload.request.query.parts IF part.text IS NOT NULL] AS texts,
        payload.request.query.text AS whole_text
    FROM stream_assist_rows
    WHERE payload.useriamprincipal IS NOT NULL
)
SELECT trace_id, user_principal,
    coalesce(whole_text, CASE WHEN len(texts) > 0 THEN array_to_string(texts, E'\n') END) AS query_text,
    count(*) OVER (PARTITION BY trace_id) AS entries
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY trace_id ORDER BY query_text IS NULL, entry_time NULLS FIRST, user_principal, query_text) = 1
