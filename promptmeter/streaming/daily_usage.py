"""A daily usage table maintained with incremental weekly loads instead of full rebuilds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, count_distinct

from promptmeter.frames import sum_columns
from promptmeter.functions import fields
from promptmeter.functions.times import utc_week
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.scratch import measure
from promptmeter.sources.upserts import UpsertTable
from promptmeter.streaming.live import LiveTable

_KEYS = ("event_date", "engine_id", "method")
_KEY_SCHEMA = "event_date date, engine_id string, method string"

# Exceeds the number of weeks in the supported date range, so load IDs never collide across micro-batches.
_LOADS_PER_BATCH = 10**6


@dataclass(frozen=True)
class DailyUsage(LiveTable):
    """Entry counts and exact distinct user counts per date, engine and method, from a stream of routed entries.

    New input files are loaded one arrival week at a time, regardless of event time. Distinct counts are not additive
    across loads, so each load first appends its per-user counts to a ledger table, then recomputes only the affected
    dates from that table, however old they are.
    """

    def prepare(self, routed_df: DataFrame) -> DataFrame:
        return routed_df.dropna(subset="entry_time").select(
            "event_date",
            fields.engine().alias("engine_id"),
            col("method_name").alias("method"),
            fields.principal().alias("principal"),
            utc_week(coalesce("receive_time", "entry_time")).alias("week"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("entries"))
        user_counts = measure(counts_df, weeks=collect_set("week"))
        for load_id, week in enumerate(
            sorted(user_counts.metrics["weeks"]), batch_id * _LOADS_PER_BATCH
        ):
            if not self._usage.has_version(load_id):
                self._load(user_counts.table, week, load_id)

    def read(self) -> DataFrame:
        """Read the current usage table. `last_load` is the latest arrival week that contributed to each row."""
        return self._usage.read()

    def _load(self, user_counts_df: DataFrame, week: date, load_id: int) -> None:
        self._ledger.append(user_counts_df.filter(col("week") == week), str(load_id))
        usage_df = (
            self._ledger.read_dates(self._ledger.dates(load=str(load_id)))
            .groupBy(*_KEYS)
            .agg(
                *sum_columns("entries"),
                count_distinct("principal").alias("users"),
                F.max("week").alias("last_load"),
            )
        )
        self._usage.upsert(usage_df, load_id)

    @property
    def _ledger(self) -> AppendTable:
        schema = f"{_KEY_SCHEMA}, principal string, entries bigint, week date"
        return AppendTable(self.spark, f"{self.path}/per_user", schema, ("event_date",))

    @property
    def _usage(self) -> UpsertTable:
        schema = f"{_KEY_SCHEMA}, entries bigint, users bigint, last_load date"
        return UpsertTable(
            self.spark,
            f"{self.path}/usage",
            schema,
            _KEYS,
            partition_by=("event_date",),
            fold_after=None,
        )
