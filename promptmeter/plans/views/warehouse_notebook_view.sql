SELECT request, response,
    json_value(p, '$.logmetadata.servicelabel') ->> '$' AS serviceLabel,
    json_value(p, '$.logmetadata.methodname') ->> '$' AS methodName,
    json_value(p, '$.useriamprincipal') ->> '$' AS userIamPrincipal,
    json_value(p, '$.request.userquery') ->> '$' AS userQuery,
    json_value(p, '$.servicetextreply') ->> '$' AS serviceTextReply,
    NULL::VARCHAR AS serviceAttributionToken,
    json_value(p, '$.logmetadata.servicename') ->> '$' AS serviceName,
    entry_time AS "timestamp"
FROM warehouse_entries
WHERE route_product = 'notebook'
