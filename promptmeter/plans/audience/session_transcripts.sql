WITH spoken AS (
    SELECT coalesce(session_id, regexp_extract_all(request_name, '/sessions/([^/]+)', 1)[1]) AS session,
        principal, entry_time, insert_id,
        coalesce(json_value(p, '$.request.userevent.feedback.feedbacktype') ->> '$',
                 json_value(p, '$.request.userEvent.feedback.feedbackType') ->> '$') AS feedback_type,
        CASE
            WHEN method IN ('StreamAssist', 'Assist', 'AnswerQuery') THEN [
                {kind: 'prompt', text: coalesce(full_prompt, json_value(p, '$.request.query') ->> '$')},
                {kind: 'reply', text: reply}]
            WHEN method IN ('AddContextFile', 'UploadSessionFile') THEN [
                {kind: 'upload', text: coalesce(json_value(p, '$.request.filename') ->> '$',
                                                json_value(p, '$.request.fileName') ->> '$')}]
            WHEN method = 'WriteUserEvent' AND feedback_type IN ('LIKE', 'DISLIKE')
                AND coalesce(json_value(p, '$.request.userevent.eventtype') ->> '$',
                             json_value(p, '$.request.userEvent.eventType') ->> '$') = 'add-feedback'
                AND coalesce(json_value(p, '$.request.userevent.feedback.conversationinfo.assisttoken') ->> '$',
                             json_value(p, '$.request.userEvent.feedback.conversationInfo.assistToken') ->> '$')
                    IS NOT NULL
                THEN [{kind: 'vote', text: feedback_type}]
        END AS said
    FROM activity_entries
),
messages AS (
    SELECT DISTINCT session, principal, entry_time, insert_id, unnest(said, recursive := true)
    FROM spoken WHERE session IS NOT NULL
)
SELECT session AS session_id,
    row_number() OVER (
        PARTITION BY session
        ORDER BY entry_time NULLS FIRST, insert_id NULLS FIRST, kind, text NULLS FIRST, principal NULLS FIRST
    ) AS position,
    kind, text, principal, entry_time, insert_id
FROM messages
