WITH disliked AS (
    SELECT engine_id, assist_token, [reason FOR reason IN reasons IF reason IS NOT NULL] AS given,
        count(DISTINCT assist_token) OVER (PARTITION BY engine_id) AS engine_answers
    FROM votes WHERE feedback_type = 'DISLIKE'
)
SELECT engine_id, reason, count(DISTINCT assist_token) AS answers, answers / max(engine_answers) AS share
FROM (SELECT *, unnest(if(len(given) > 0, given, [NULL])) AS reason FROM disliked)
GROUP BY 1, 2
