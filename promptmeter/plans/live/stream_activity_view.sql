SELECT * FROM {{activity_view}}
