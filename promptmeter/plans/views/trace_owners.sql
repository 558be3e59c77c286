SELECT trace_id, principal AS user_principal, full_prompt AS query_text FROM owners WHERE trace_id IS NOT NULL
