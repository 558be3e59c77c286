"""Alerts for conversations with high token usage in a short time window."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr

from promptmeter.functions.times import to_micros, utc_date
from promptmeter.maintenance.merges import find_missing_rows
from promptmeter.scaling.joins import lookup_join
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.scratch import measure
from promptmeter.sources.upserts import UpsertTable
from promptmeter.streaming.live import LiveTable, load_id

_KEYS = ["conversation_id", "window_start"]


@dataclass(frozen=True)
class LiveTokenAlerts(LiveTable):
    """One alert per conversation and sliding window with at least `threshold` tokens, from a stream of model calls.

    New calls are deduplicated and appended to a date-partitioned ledger table. The windows affected by a micro-batch
    are then recomputed from that table, which handles duplicates and late data without streaming state.
    """

    threshold: int = 20_000
    width: timedelta = timedelta(hours=1)
    slide: timedelta = timedelta(minutes=15)

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        valid_df = calls_df.select(
            "trace_id", "span_id", "conversation_id", "start_time", "tokens"
        ).dropna()
        return valid_df.withColumn("event_date", utc_date("start_time"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = measure(batch_df, dates=collect_set("event_date"))
        calls_df = batch.table
        self._ledger.append(
            find_missing_rows(calls_df, self._ledger, ["trace_id", "span_id"]),
            load_id(batch_id),
        )

        pad_days = self.width.days + 1
        dates = {
            date + timedelta(days)
            for date in batch.metrics["dates"]
            for days in range(-pad_days, pad_days + 1)
        }
        affected_keys_df = self._in_windows(calls_df).select(*_KEYS).distinct()
        windowed_df = lookup_join(
            self._in_windows(self._ledger.read_dates(dates)),
            affected_keys_df,
            _KEYS,
            "semi",
        )
        totals_df = windowed_df.groupBy(*_KEYS).agg(
            count("*").alias("calls"),
            F.sum("tokens").alias("tokens"),
            expr("sum(greatest(tokens, 0)) AS ceiling"),
        )
        # Negative token counts can drop a window back below the threshold, which retracts its alert.
        # Windows whose upper bound (`ceiling`) is below the threshold never alerted and can be skipped.
        changes_df = totals_df.filter(col("ceiling") >= self.threshold)
        self._alerts.upsert(
            changes_df.withColumn("removed", col("tokens") < self.threshold), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _in_windows(self, calls_df: DataFrame) -> DataFrame:
        window = F.window(
            "start_time",
            f"{to_micros(self.width)} microseconds",
            f"{to_micros(self.slide)} microseconds",
        )
        return calls_df.withColumn("window_start", window["start"])

    @property
    def _ledger(self) -> AppendTable:
        schema = "trace_id string, span_id string, conversation_id string, start_time timestamp, tokens bigint"
        return AppendTable(
            self.spark,
            f"{self.path}/calls",
            f"{schema}, event_date date",
            ("event_date",),
        )

    @property
    def _alerts(self) -> UpsertTable:
        schema = "conversation_id string, window_start timestamp, calls bigint, tokens bigint"
        return UpsertTable(self.spark, f"{self.path}/alerts", schema, tuple(_KEYS))
