SELECT session_id, count(*) AS entries, count(DISTINCT answer_name) AS answers, count(DISTINCT principal) AS users,
    min(entry_time) AS started, max(entry_time) AS ended,
    first(full_prompt ORDER BY entry_time, full_prompt)
        FILTER (entry_time IS NOT NULL AND full_prompt IS NOT NULL) AS opening_prompt,
    (SELECT count(*) FROM votes WHERE feedback_type = 'DISLIKE' AND entry_session = e.session_id) AS dislikes,
    (SELECT coalesce(sum(tokens), 0)::BIGINT FROM distinct_calls WHERE conversation_id = e.session_id) AS tokens
FROM assistant_entries e
WHERE session_id IS NOT NULL
GROUP BY session_id
