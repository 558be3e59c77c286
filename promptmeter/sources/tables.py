"""Readers for the input tables, stored as `<name>.parquet` files or directories under a common root."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from promptmeter.catalog import DEFAULT_ROUTES, Route, load_routes
from promptmeter.sources import schemas
from promptmeter.sources.folders import Folder
from promptmeter.sources.warehouse import ACTIVITY_SHARDS, LEGACY_SHARDS, Export

FILES_PER_BATCH_SETTING = "spark.promptmeter.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = 10_000


def stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that process a backlog in bounded micro-batches and never skip files due to age."""
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, str(_DEFAULT_FILES_PER_BATCH))
    return {"maxFilesPerTrigger": max_files, "maxFileAge": "36500d"}


def read_entries(
    spark: SparkSession, path: str, file_format: str = "parquet", live: bool = False
) -> DataFrame:
    """Read raw log entries, as a stream if `live` is set. In JSON files the payload may be a nested object."""
    return _read(spark, path, schemas.LOG_ENTRIES, file_format, live)


def read_spans(
    spark: SparkSession, path: str, file_format: str = "parquet", live: bool = False
) -> DataFrame:
    """Read trace spans, as a stream if `live` is set. In JSON files the attributes may be a nested object."""
    return _read(spark, path, schemas.TRACE_SPANS, file_format, live)


def _read(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    live: bool = False,
) -> DataFrame:
    if not live:
        return spark.read.load(path, file_format, schema, mode="FAILFAST")
    # File streams reject a single-file path but accept a glob, so wrap the name in a glob that matches only itself.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return spark.readStream.load(
        f"{parent}{slash}{{{name}}}",
        file_format,
        schema,
        mode="FAILFAST",
        **stream_options(spark),
    )


@dataclass(frozen=True)
class Tables:
    """The input tables in `folder`. If `live` is set, entries and spans are read as streams."""

    spark: SparkSession
    folder: str
    live: bool = False

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return Folder(self.spark, self._path(name)).exists()

    def entries(self) -> DataFrame:
        """Read the entries of all logs, including duplicate deliveries."""
        return read_entries(self.spark, self._path("log_entries"), live=self.live)

    def spans(self) -> DataFrame:
        """Read the completed spans of all traces."""
        return read_spans(self.spark, self._path("trace_spans"), live=self.live)

    def spans_sql_name(self) -> str:
        """Return a SQL reference to the spans that re-lists files per query, or an empty relation if there are none."""
        if self.has("trace_spans") and self.spans().inputFiles():
            return Folder(self.spark, self._path("trace_spans")).sql_name
        return f"(SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schemas.TRACE_SPANS}>>)))"

    def archive_lines(self) -> DataFrame:
        """Read a copy of the archive with one row per line."""
        return _read(self.spark, self._path("archive_lines"), schemas.ARCHIVE_LINES)

    def typed_chats(self) -> DataFrame:
        """Read the warehouse table of streamed chat calls, whose payload is a struct."""
        return _read(self.spark, self._path("stream_assist_rows"), schemas.TYPED_CHATS)

    def agent_directory(self) -> DataFrame:
        """Read the manually maintained lookup table of agent names."""
        return _read(self.spark, self._path("agent_directory"), schemas.AGENT_DIRECTORY)

    @cached_property
    def routes(self) -> tuple[Route, ...]:
        """The routes from the routing table, or the default routes if the table does not exist."""
        if not self.has("method_routes"):
            return DEFAULT_ROUTES
        return load_routes(
            _read(self.spark, self._path("method_routes"), schemas.METHOD_ROUTES)
        )

    @property
    def warehouse_exports(self) -> list[Export]:
        """The warehouse exports: shards with JSON string payloads, the typed chat table and legacy search history."""
        return [
            Export((self._path("shard_rows"),)),
            Export(
                (self._path("stream_assist_rows"),),
                "assistant_raw_streamassist",
                ACTIVITY_SHARDS,
            ),
            Export(
                (self._path("legacy_search_rows"),),
                "assistant_raw_search",
                LEGACY_SHARDS,
            ),
        ]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
