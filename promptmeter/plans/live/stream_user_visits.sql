SELECT * FROM {{user_visits}}
