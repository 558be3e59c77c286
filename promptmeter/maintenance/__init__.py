"""Batch jobs that keep stored tables complete and up to date. Each is safe to interrupt and rerun."""
