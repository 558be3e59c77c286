SELECT * FROM {{token_usage_view}}
