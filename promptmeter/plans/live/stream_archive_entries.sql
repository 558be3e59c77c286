SELECT * FROM {{archive_entries_hourly}}
