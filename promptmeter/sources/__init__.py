"""Explicit schemas, readers and writers for the routed table, archive, warehouse and scratch storage."""
