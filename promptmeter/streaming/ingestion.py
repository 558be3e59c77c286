"""Streaming ingestion: routing, archiving, deduplication and archive file loading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from promptmeter.functions.times import utc_date
from promptmeter.maintenance.merges import ENTRY_KEY_COLUMNS, find_missing_rows
from promptmeter.operators.views import ARCHIVE_PROFILE, flatten, view_schema
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.archive import (
    to_archive_rows,
    archive_table,
    bad_line_table,
    filter_invalid_lines,
    filter_valid_lines,
    read_hourly_archive,
)
from promptmeter.sources.routed import quarantine_table, read_routed, write_routed
from promptmeter.sources.scratch import materialize
from promptmeter.streaming.live import LiveTable, load_id


@dataclass(frozen=True)
class LiveRouting(LiveTable):
    """The routed table, built from a stream of routed entries. Late entries go to their event date partition."""

    def prepare(self, routed_df: DataFrame) -> DataFrame:
        return routed_df.select(
            "insert_id",
            "product",
            "method",
            "event_date",
            "entry_time",
            "trace",
            "json_payload",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_routed(batch_df, self.path, load_id(batch_id))

    def read(self) -> DataFrame:
        return read_routed(self.spark, self.path)


@dataclass(frozen=True)
class LiveArchive(LiveTable):
    """The hourly archive, built from a stream of parsed entries. Late entries add files to their hour's partition."""

    def prepare(self, entries_df: DataFrame) -> DataFrame:
        return to_archive_rows(entries_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        archive_table(self.spark, self.path).append(batch_df, load_id(batch_id))

    def read(self) -> DataFrame:
        return read_hourly_archive(self.spark, self.path)


@dataclass(frozen=True)
class LiveQuarantine(LiveTable):
    """The quarantine table for entries rejected by routing, built from a stream of `unrouted_entries`."""

    def prepare(self, unrouted_df: DataFrame) -> DataFrame:
        return unrouted_df.drop("receive_time", "trace")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table(self.spark, self.path).append(batch_df, load_id(batch_id))

    def read(self) -> DataFrame:
        return quarantine_table(self.spark, self.path).read()


@dataclass(frozen=True)
class LiveBadLines(LiveTable):
    """Invalid archive lines, consumed from `read_archive_stream` so that each file is validated only once."""

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return filter_invalid_lines(lines_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bad_line_table(self.spark, self.path).append(batch_df, load_id(batch_id))

    def read(self) -> DataFrame:
        return bad_line_table(self.spark, self.path).read()


@dataclass(frozen=True)
class LiveDeduplicatedEntries(LiveTable):
    """Deduplicated entries from a log with at-least-once delivery.

    Duplicates share the original's event time, so checking the stored IDs in the batch's date partitions is enough to
    detect them. This works for arbitrarily late data and requires no streaming state.
    """

    def prepare(self, entries_df: DataFrame) -> DataFrame:
        event_date = utc_date("entry_time").alias("event_date")
        return entries_df.select(
            *ENTRY_KEY_COLUMNS, "receive_time", "trace", "json_payload", event_date
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = find_missing_rows(
            batch_df, self._table, ENTRY_KEY_COLUMNS, first_by=["receive_time"]
        )
        self._table.append(new_df, load_id(batch_id))

    def read(self) -> DataFrame:
        return self._table.read().drop("event_date")

    @property
    def _table(self) -> AppendTable:
        schema = "insert_id string, entry_time timestamp, receive_time timestamp, trace string, json_payload string"
        return AppendTable(
            self.spark, self.path, f"{schema}, event_date date", ("event_date",)
        )


@dataclass(frozen=True)
class LiveArchiveLoad(LiveTable):
    """The archive view plus a `file_path` column, built from `read_archive_stream`. Invalid lines are quarantined."""

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        flattened_df = flatten(
            lines_df, ARCHIVE_PROFILE, keep=("file_path", "quality", "line_text")
        )
        invalid_text = when(col("quality") == "bad", col("line_text"))
        return flattened_df.withColumns(
            {"line_text": invalid_text, "event_date": utc_date("timestamp")}
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(batch_df)
        self._table.append(filter_valid_lines(lines_df), load_id(batch_id))
        self._quarantine.append(filter_invalid_lines(lines_df), load_id(batch_id))

    def read(self) -> DataFrame:
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Read the invalid lines quarantined so far."""
        return self._quarantine.read()

    def loaded_files(self) -> DataFrame:
        """Return each loaded file's valid and invalid line counts and the time range of its valid lines."""
        valid_df = self.read().selectExpr("file_path", "true AS good", "timestamp")
        invalid_df = self.quarantined().selectExpr("file_path", "false AS good")
        return (
            valid_df.unionByName(invalid_df, allowMissingColumns=True)
            .groupBy("file_path")
            .agg(
                count_if("good").alias("good_lines"),
                count_if(~col("good")).alias("bad_lines"),
                F.min("timestamp").alias("first_time"),
                F.max("timestamp").alias("last_time"),
            )
        )

    @property
    def _table(self) -> AppendTable:
        schema = f"{view_schema(ARCHIVE_PROFILE)}, file_path string, event_date date"
        return AppendTable(self.spark, f"{self.path}/entries", schema, ("event_date",))

    @property
    def _quarantine(self) -> AppendTable:
        return bad_line_table(self.spark, f"{self.path}/bad_lines")
