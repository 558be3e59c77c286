SELECT request, response, service_label AS serviceLabel, method AS methodName, principal AS userIamPrincipal,
    coalesce(json_value(p, '$.request.userquery') ->> '$', json_value(p, '$.request.userQuery') ->> '$') AS userQuery,
    reply AS serviceTextReply, NULL::VARCHAR AS serviceAttributionToken, service_name AS serviceName,
    entry_time AS "timestamp"
FROM notebook_entries
