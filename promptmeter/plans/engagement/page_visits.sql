SELECT page_type, count(*) AS visits, count(DISTINCT principal) AS visitors FROM page_views GROUP BY 1
