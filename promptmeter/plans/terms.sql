-- The terms that the jobs' SQL statements share, as DuckDB table expressions over the input tables.
-- `json_value(p, path) ->> '$'` is the scalar at a path as text, and null for an object or a list.

-- A line is good if it is one JSON object whose timestamp is absent or valid.
parsed_lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS line FROM archive_lines
),
timed_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line ->> '$.timestamp',
            '(?i)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(regexp_replace(upper(line ->> '$.timestamp'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
        END AS entry_time
    FROM parsed_lines
),
graded_lines AS (
    SELECT *,
        CASE
            WHEN json_type(line) = 'OBJECT' AND (entry_time IS NOT NULL OR (line ->> '$.timestamp') IS NULL) THEN 'good'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            ELSE 'bad'
        END AS quality
    FROM timed_lines
),

-- The activity shards of the routed datasets, with their payloads as text.
warehouse_rows AS (
    SELECT stored.*, routes.product, routes.method_name AS route_method
    FROM (
        SELECT insert_id, dataset_name, entry_time, trace, json_payload
        FROM shard_rows WHERE starts_with(shard_name, 'activity')
        UNION ALL
        SELECT insert_id, 'assistant_raw_streamassist', entry_time, trace, to_json(payload)::VARCHAR
        FROM stream_assist_rows
        UNION ALL
        SELECT insert_id, 'assistant_raw_search', entry_time, NULL, to_json(payload)::VARCHAR
        FROM legacy_search_rows
    ) stored
    JOIN method_routes routes USING (dataset_name)
),

-- The entries of all three sources, with the parsed payload in `p`.
payloads AS (
    SELECT *, CASE WHEN json_valid(json_payload) THEN json_payload::JSON END AS p
    FROM (
        SELECT 'log' AS source, * FROM log_entries
        UNION ALL BY NAME
        SELECT 'warehouse' AS source, * RENAME (product AS route_product) FROM warehouse_rows
        UNION ALL BY NAME
        SELECT 'archive' AS source, file_path, line_no, entry_time,
            json_value(line, '$.insertId') ->> '$' AS insert_id,
            json_value(line, '$.logName') ->> '$' AS log_name,
            json_extract(line, '$.jsonPayload')::VARCHAR AS json_payload
        FROM graded_lines WHERE quality = 'good'
    )
),
payload_paths AS (
    SELECT *,
        nullif(json_extract(p, '$.request')::VARCHAR, 'null') AS request,
        nullif(json_extract(p, '$.response')::VARCHAR, 'null') AS response,
        coalesce(json_value(p, '$.logmetadata.methodname') ->> '$',
                 json_value(p, '$.logMetadata.methodName') ->> '$') AS method,
        coalesce(json_value(p, '$.logmetadata.servicelabel') ->> '$',
                 json_value(p, '$.logMetadata.serviceLabel') ->> '$') AS service_label,
        coalesce(json_value(p, '$.logmetadata.servicename') ->> '$',
                 json_value(p, '$.logMetadata.serviceName') ->> '$') AS service_name,
        coalesce(json_value(p, '$.logmetadata.name') ->> '$',
            json_value(p, '$.logMetadata.name') ->> '$') AS logged_name,
        coalesce(json_value(p, '$.useriamprincipal') ->> '$', json_value(p, '$.userIamPrincipal') ->> '$') AS principal,
        coalesce(json_value(p, '$.servicetextreply') ->> '$', json_value(p, '$.serviceTextReply') ->> '$') AS reply,
        coalesce(json_value(p, '$.response.assisttoken') ->> '$',
                 json_value(p, '$.response.assistToken') ->> '$') AS answer_token,
        coalesce(json_value(p, '$.response.attributiontoken') ->> '$',
                 json_value(p, '$.response.attributionToken') ->> '$') AS search_token,
        coalesce(json_value(p, '$.request.agent.displayname') ->> '$',
                 json_value(p, '$.request.agent.displayName') ->> '$',
                 json_value(p, '$.response.displayname') ->> '$',
                 json_value(p, '$.response.displayName') ->> '$') AS agent_name,
        coalesce(json_value(p, '$.request.query.parts[0].text') ->> '$',
                 json_value(p, '$.request.query') ->> '$',
                 json_value(p, '$.request.userevent.eventtype') ->> '$',
                 json_value(p, '$.request.userEvent.eventType') ->> '$') AS user_query,
        [part ->> '$' FOR part IN json_extract(p, '$.request.query.parts[*].text')
            IF json_type(part) NOT IN ('OBJECT', 'ARRAY', 'NULL')] AS part_texts,
        coalesce(json_value(p, '$.request.userevent.feedback.conversationinfo.session') ->> '$',
                 json_value(p, '$.request.userEvent.feedback.conversationInfo.session') ->> '$') AS voted_session,
        json_value(p, '$.request.name') ->> '$' AS request_name,
        json_value(p, '$.request.parent') ->> '$' AS request_parent,
        json_value(p, '$.response.name') ->> '$' AS response_name,
        json_value(p, '$.response.answer.name') ->> '$' AS answer_name
    FROM payloads
),
entry_fields AS (
    SELECT *,
        timezone('UTC', entry_time)::DATE AS event_date,
        nullif(regexp_extract(trace, '[^/]*$'), '') AS trace_id,
        coalesce(json_value(p, '$.request.query.text') ->> '$',
                 CASE WHEN len(part_texts) > 0 THEN array_to_string(part_texts, E'\n') END) AS full_prompt,
        coalesce(regexp_extract_all(request_name, '/engines/([^/]+)', 1)[1],
                 regexp_extract_all(request_parent, '/engines/([^/]+)', 1)[1],
                 regexp_extract_all(logged_name, '/engines/([^/]+)', 1)[1],
                 regexp_extract_all(response_name, '/engines/([^/]+)', 1)[1]) AS engine_id,
        coalesce(regexp_extract_all(request_name, '/engines/([^/]+)', 1)[1],
                 regexp_extract_all(response_name, '/engines/([^/]+)', 1)[1],
                 regexp_extract_all(request_parent, '/engines/([^/]+)', 1)[1]) AS home_engine_id,
        coalesce(regexp_extract_all(answer_name, '/sessions/([^/]+)', 1)[1],
                 regexp_extract_all(voted_session, '/sessions/([^/]+)', 1)[1]) AS session_id,
        regexp_extract_all(answer_name, '/assistAnswers/([^/]+)', 1)[1] AS answer_id,
        coalesce(regexp_extract_all(response_name, '/agents/([^/]+)', 1)[1],
                 regexp_extract_all(json_value(p, '$.request.agent.name') ->> '$', '/agents/([^/]+)',
                     1)[1]) AS agent_id,
        coalesce(regexp_extract_all(request_name, '/notebooks/([^/]+)', 1)[1],
                 regexp_extract_all(response_name, '/notebooks/([^/]+)', 1)[1]) AS notebook_id,
        log_name = 'projects/demo-corp/logs/assist.example%2Fuser_activity' AS in_activity_log
    FROM payload_paths
),

-- Kinds of entry.
activity_entries AS (SELECT * FROM entry_fields WHERE source = 'log' AND in_activity_log),
routed_entries AS (SELECT e.*, r.product FROM activity_entries e JOIN method_routes r ON e.method = r.method_name),
assistant_entries AS (SELECT * FROM routed_entries WHERE product = 'assistant'),
notebook_entries AS (SELECT * FROM routed_entries WHERE product = 'notebook'),
chat_entries AS (SELECT * FROM activity_entries WHERE method IN ('StreamAssist', 'Assist')),
warehouse_entries AS (SELECT * FROM entry_fields WHERE source = 'warehouse'),
archived_entries AS (SELECT * FROM entry_fields WHERE source = 'archive'),
routable_lines AS (
    SELECT e.*, r.product FROM archived_entries e JOIN method_routes r ON e.method = r.method_name
    WHERE in_activity_log AND insert_id IS NOT NULL
),

-- The rows of the activity view: an assistant entry appears once per agent name of its engine.
agent_pairs AS (SELECT DISTINCT home_engine_id, agent_name FROM assistant_entries WHERE method = 'CreateAgent'),
activity_rows AS (
    SELECT e.*, coalesce(n.agent_name, e.engine_id) AS agent_display_name
    FROM assistant_entries e LEFT JOIN agent_pairs n ON e.engine_id = n.home_engine_id
),

-- UI events. `lo` is the event under lower-case keys and `up` under camelCase keys.
ui_events AS (
    SELECT entry_time, event_date, principal, entry_session,
        coalesce(json_value(lo, '$.eventtype') ->> '$', json_value(up, '$.eventType') ->> '$') AS event_type,
        coalesce(json_value(lo, '$.eventtime') ->> '$', json_value(up, '$.eventTime') ->> '$') AS time_text,
        regexp_extract_all(coalesce(json_value(lo, '$.engine') ->> '$', json_value(up, '$.engine') ->> '$'),
                           '/engines/([^/]+)', 1)[1] AS engine_id,
        coalesce(json_value(lo, '$.userpseudoid') ->> '$', json_value(up, '$.userPseudoId') ->> '$') AS user_pseudo_id,
        coalesce(json_value(lo, '$.userinfo.useragent') ->> '$',
                 json_value(up, '$.userInfo.userAgent') ->> '$') AS user_agent,
        coalesce(json_value(lo, '$.agentspaceinfo.agentspacepagetype') ->> '$',
                 json_value(up, '$.agentspaceInfo.agentspacePageType') ->> '$') AS page_type,
        coalesce(json_value(lo, '$.agentspaceinfo.agentinfo.agentid') ->> '$',
                 json_value(up, '$.agentspaceInfo.agentInfo.agentId') ->> '$') AS agent_id,
        coalesce(json_value(lo, '$.searchinfo.searchquery') ->> '$',
                 json_value(up, '$.searchInfo.searchQuery') ->> '$') AS search_query,
        try_cast(regexp_extract(coalesce(json_value(lo, '$.searchinfo.offset') ->> '$',
                                         json_value(up, '$.searchInfo.offset') ->> '$'),
                                '^-?[0-9]+$') AS BIGINT) AS search_offset,
        coalesce(json_value(lo, '$.attributiontoken') ->> '$',
                 json_value(up, '$.attributionToken') ->> '$') AS attribution_token,
        [json_value(item, '$.name') ->> '$' FOR item IN CASE
            WHEN json_type(lo, '$.documents') = 'ARRAY' THEN json_extract(lo, '$.documents[*]')
            WHEN json_type(up, '$.documents') = 'ARRAY' THEN json_extract(up, '$.documents[*]') END] AS documents,
        coalesce(json_value(lo, '$.feedback.feedbacktype') ->> '$',
                 json_value(up, '$.feedback.feedbackType') ->> '$') AS feedback_type,
        coalesce(json_value(lo, '$.feedback.feedbacksource') ->> '$',
                 json_value(up, '$.feedback.feedbackSource') ->> '$') AS feedback_source,
        coalesce(json_value(lo, '$.feedback.llmmodelversion') ->> '$',
                 json_value(up, '$.feedback.llmModelVersion') ->> '$') AS model_version,
        [json_value(item, '$') ->> '$' FOR item IN CASE
            WHEN json_type(lo, '$.feedback.reasons') = 'ARRAY' THEN json_extract(lo, '$.feedback.reasons[*]')
            WHEN json_type(up, '$.feedback.reasons') = 'ARRAY' THEN json_extract(up, '$.feedback.reasons[*]')
            END] AS reasons,
        coalesce(json_value(lo, '$.feedback.comment') ->> '$', json_value(up, '$.feedback.comment') ->> '$') AS comment,
        regexp_extract_all(voted_session, '/sessions/([^/]+)', 1)[1] AS session_id,
        coalesce(json_value(lo, '$.feedback.conversationinfo.assisttoken') ->> '$',
                 json_value(up, '$.feedback.conversationInfo.assistToken') ->> '$') AS assist_token
    FROM (
        SELECT entry_time, event_date, principal, voted_session, session_id AS entry_session,
            json_extract(p, '$.request.userevent') AS lo, json_extract(p, '$.request.userEvent') AS up
        FROM activity_entries WHERE method = 'WriteUserEvent'
    )
),
page_views AS (SELECT * FROM ui_events WHERE event_type = 'view-category-page'),
votes AS (
    SELECT * FROM ui_events
    WHERE event_type = 'add-feedback' AND feedback_type IN ('LIKE', 'DISLIKE') AND assist_token IS NOT NULL
),
final_votes AS (
    SELECT assist_token, feedback_type, entry_time AS voted_at, count(*) OVER (PARTITION BY assist_token) AS votes
    FROM votes
    QUALIFY row_number() OVER (PARTITION BY assist_token ORDER BY entry_time DESC NULLS LAST, feedback_type) = 1
),
answers AS (
    SELECT * FROM chat_entries WHERE answer_token IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY answer_token ORDER BY entry_time NULLS FIRST, json_payload, trace NULLS FIRST) = 1
),

-- A trace's owner is one of its StreamAssist entries, and its chat owner one of all its chat entries.
owners AS (
    SELECT trace_id, principal, full_prompt FROM chat_entries WHERE method = 'StreamAssist' AND principal IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trace_id ORDER BY full_prompt IS NULL, entry_time NULLS FIRST, principal, full_prompt) = 1
),
chat_owners AS (
    SELECT trace_id, principal, full_prompt, engine_id FROM chat_entries WHERE principal IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trace_id
        ORDER BY full_prompt IS NULL, entry_time NULLS FIRST, principal, full_prompt, engine_id NULLS FIRST) = 1
),

-- Spans.
model_calls AS (
    SELECT trace_id, span_id, parent_span_id, start_time, end_time,
        timezone('UTC', start_time)::DATE AS event_date,
        date_trunc('week', event_date)::DATE AS week,
        json_value(a, '$."gen_ai.conversation.id"') ->> '$' AS conversation_id,
        json_value(a, '$."gen_ai.request.model"') ->> '$' AS model,
        try_cast(regexp_extract(a ->> '$."gen_ai.usage.input_tokens"', '^-?[0-9]+$') AS BIGINT) AS input_tokens,
        try_cast(regexp_extract(a ->> '$."gen_ai.usage.output_tokens"', '^-?[0-9]+$') AS BIGINT) AS output_tokens,
        coalesce(input_tokens, 0) + coalesce(output_tokens, 0) AS tokens
    FROM (SELECT *, CASE WHEN json_valid(json_attributes) THEN json_attributes::JSON END AS a FROM trace_spans)
    WHERE span_name LIKE 'generate_content%' AND (a ->> '$."gen_ai.usage.input_tokens"') IS NOT NULL
),
distinct_calls AS (SELECT DISTINCT * FROM model_calls),
distinct_spans AS (SELECT DISTINCT trace_id, span_id, parent_span_id, span_name FROM trace_spans)
