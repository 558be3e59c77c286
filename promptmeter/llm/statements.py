"""DuckDB reference queries that tests use to verify two jobs. Written for clarity rather than scale."""

from importlib import resources

_FILES = resources.files(__package__)

BENCHMARK_OVERLAP = (_FILES / "benchmark_overlap.sql").read_text("utf-8")
ARCHIVED_PAGES = (_FILES / "archived_pages.sql").read_text("utf-8")
