"""Reports that each consist of a single streaming aggregation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from promptmeter.functions.times import utc_date
from promptmeter.operators.agents import current_agent_names
from promptmeter.operators.sketches import (
    DAILY_SKETCH_SCHEMA,
    daily_sketches,
    with_estimates,
)
from promptmeter.streaming.live import ROCKSDB_STATE_SETTINGS, LiveAggregate

# Every micro-batch commits every state store partition, and one row per date needs only a few partitions.
_DAILY_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class LiveDailySeries(LiveAggregate):
    """Daily entry counts and token totals, ignoring calls missing either token count. State is one row per date.

    `delay` sets a watermark, e.g. "7 days". A date is finalized that long after it ends, and later rows are dropped.
    """

    delay: str | None = None

    schema = "date string, count bigint, total_tokens bigint"
    keys = ("date",)
    settings = _DAILY_STATE_SETTINGS

    def prepare(self, entries_df: DataFrame, calls_df: DataFrame) -> DataFrame:
        events_df = entries_df.selectExpr(
            "entry_time AS time", "1L AS count", "0L AS total_tokens"
        ).unionByName(
            calls_df.selectExpr(
                "start_time AS time",
                "0L AS count",
                "zeroifnull(input_tokens + output_tokens) AS total_tokens",
            )
        )
        if self.delay:
            events_df = events_df.withWatermark("time", self.delay)
        daily_df = events_df.groupBy(window("time", "1 day")).agg(
            F.sum("count").alias("count"), F.sum("total_tokens").alias("total_tokens")
        )
        return daily_df.select(
            utc_date("window.start").cast("string").alias("date"),
            "count",
            "total_tokens",
        )


@dataclass(frozen=True)
class LiveApproxKpis(LiveAggregate):
    """Exact daily entry counts and approximate distinct counts of users, sessions and engines.

    State is three sketches per date.
    """

    schema = DAILY_SKETCH_SCHEMA
    keys = ("event_date",)
    settings = _DAILY_STATE_SETTINGS

    def prepare(self, routed_df: DataFrame) -> DataFrame:
        return daily_sketches(routed_df)

    def sketches(self) -> DataFrame:
        """Read the daily sketches, which `kpis_by_period` rolls up into longer periods."""
        return super().read()

    def read(self) -> DataFrame:
        return with_estimates(self.sketches())


@dataclass(frozen=True)
class LiveAgentNames(LiveAggregate):
    """The latest name of each agent, even when updates arrive out of order. State is one name per agent."""

    schema = "agent_id string, agent_name string, named_at timestamp"
    keys = ("agent_id",)
    settings = ROCKSDB_STATE_SETTINGS

    def prepare(self, entries_df: DataFrame) -> DataFrame:
        return current_agent_names(entries_df)
