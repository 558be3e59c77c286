SELECT * FROM {{notebook_view}}
