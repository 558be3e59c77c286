"""Column expressions for JSON paths, log entry fields, UTC dates and report text."""
