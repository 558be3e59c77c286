WITH assistant AS (SELECT * FROM warehouse_entries WHERE route_product = 'assistant'),
flat AS (
    SELECT request, response, service_label AS serviceLabel, method AS methodName, principal AS userIamPrincipal,
        coalesce(json_value(p, '$.request.query.parts[0].text') ->> '$',
                 json_value(p, '$.request.query') ->> '$',
                 json_value(p, '$.request.userEvent.eventType') ->> '$') AS userQuery,
        reply AS serviceTextReply,
        coalesce(json_value(p, '$.response.assisttoken') ->> '$',
                 json_value(p, '$.response.attributiontoken') ->> '$', answer_token) AS serviceAttributionToken,
        service_name AS serviceName,
        flatten([regexp_extract_all(name, '/sessions/([^/]+)', 1) FOR name IN [
            answer_name, json_value(p, '$.request.userEvent.feedback.conversationInfo.session') ->> '$'
        ]])[1] AS session_id,
        answer_id,
        flatten([regexp_extract_all(name, '/engines/([^/]+)', 1) FOR name IN [
            request_name, request_parent, json_value(p, '$.logMetadata.name') ->> '$', response_name
        ]])[1] AS engine_id,
        entry_time AS "timestamp"
    FROM assistant
)
SELECT flat.*, coalesce(agent_name, engine_id) AS agent_display_name
FROM flat
LEFT JOIN (SELECT DISTINCT home_engine_id, agent_name FROM assistant WHERE method = 'CreateAgent')
    ON engine_id = home_engine_id
