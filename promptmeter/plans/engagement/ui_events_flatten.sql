SELECT entry_time AS "timestamp", principal AS userIamPrincipal, event_type,
    CASE WHEN regexp_full_match(time_text, '(?i)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(regexp_replace(upper(time_text), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
    END AS event_time,
    engine_id, user_pseudo_id, user_agent, page_type, agent_id, search_query, search_offset, attribution_token,
    documents, feedback_type, feedback_source, model_version, reasons, comment, session_id, assist_token
FROM ui_events
