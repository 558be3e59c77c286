WITH searches AS (
    SELECT search_token, min(user_query) AS query
    FROM activity_entries WHERE method = 'Search' AND search_token IS NOT NULL GROUP BY 1
)
SELECT query, count(DISTINCT search_token) AS searches, count(DISTINCT attribution_token) AS displayed,
    displayed - count(DISTINCT search_token) FILTER (len(documents) > 0) AS no_results,
    count(DISTINCT search_token) FILTER (search_offset > 0) AS paged
FROM searches LEFT JOIN ui_events ON attribution_token = search_token AND event_type = 'search'
GROUP BY query
