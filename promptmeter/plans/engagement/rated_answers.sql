SELECT v.*, answer_token IS NOT NULL AS answered, principal, engine_id, full_prompt AS prompt, reply
FROM final_votes v LEFT JOIN answers ON answer_token = assist_token
