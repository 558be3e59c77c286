SELECT * FROM {{route_entries_to_tables}}
