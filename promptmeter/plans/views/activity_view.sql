SELECT request, response, service_label AS serviceLabel, method AS methodName, principal AS userIamPrincipal,
    user_query AS userQuery, reply AS serviceTextReply, coalesce(answer_token, search_token) AS serviceAttributionToken,
    service_name AS serviceName, session_id, answer_id, engine_id, entry_time AS "timestamp", agent_display_name
FROM activity_rows
