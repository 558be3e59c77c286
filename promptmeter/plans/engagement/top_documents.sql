WITH impressions AS (
    SELECT principal, unnest(documents) AS document,
        generate_subscripts(documents, 1) + coalesce(search_offset, 0) AS place
    FROM ui_events WHERE event_type = 'search'
)
SELECT regexp_extract_all(document, '/dataStores/([^/]+)', 1)[1] AS data_store,
    row_number() OVER (PARTITION BY data_store ORDER BY count(*) DESC, document)::INT AS position,
    document, count(*) AS impressions, count(DISTINCT principal) AS viewers, avg(place) AS mean_place
FROM impressions
WHERE document IS NOT NULL
GROUP BY document
QUALIFY position <= 10
