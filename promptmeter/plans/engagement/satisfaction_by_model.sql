SELECT model, count(*) AS answers, count(*) FILTER (feedback_type = 'LIKE') AS likes,
    count(*) FILTER (feedback_type = 'DISLIKE') AS dislikes, dislikes / nullif(likes + dislikes, 0) AS dislike_rate
FROM answers
LEFT JOIN final_votes ON answer_token = assist_token
LEFT JOIN (
    SELECT trace_id, model FROM model_calls
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_time DESC NULLS LAST, span_id DESC) = 1
) USING (trace_id)
GROUP BY model
