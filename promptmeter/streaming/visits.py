"""Streaming sessionization of entries into visits, with support for arbitrarily late data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, unix_micros, when

from promptmeter.functions.times import to_micros, micros_between, utc_date
from promptmeter.operators.audience import user_actions
from promptmeter.operators.visits import MAX_IDLE, merge_visits, partial_visits
from promptmeter.sources.scratch import MaterializedTable, measure
from promptmeter.sources.upserts import UpsertTable
from promptmeter.streaming.live import LiveTable

_KEYS = ["principal", "visit_start", "shelf"]

# Visits are partitioned by start date (the `shelf` column), so those near an entry fall in only a few partitions.
# That would not hold for the rare visits longer than this threshold, so they all share one dedicated partition.
_LONG_VISIT_THRESHOLD = timedelta(days=1)
_LONG_VISIT_PARTITION = "long"


@dataclass(frozen=True)
class LiveVisits(LiveTable):
    """Per-user visits, including open ones, built from a stream of routed entries.

    Each micro-batch is merged with the existing visits it could affect, reading only the relevant partitions.
    Spark's session windows would need a watermark, and would drop the late entries that extend or bridge old visits.
    """

    max_idle: timedelta = MAX_IDLE

    def prepare(self, routed_entries: DataFrame) -> DataFrame:
        return user_actions(routed_entries)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        partials = measure(
            partial_visits(batch_df, self.max_idle),
            dates=collect_set(utc_date("visit_start")),
        )
        if not partials.rows:
            return
        existing = self._stored_near(partials)
        is_long = micros_between("visit_start", "visit_end") > to_micros(
            _LONG_VISIT_THRESHOLD
        )
        partition = when(is_long, _LONG_VISIT_PARTITION).otherwise(
            utc_date("visit_start").cast("string")
        )
        visits = merge_visits(
            partials.table.unionByName(existing.drop("shelf")), self.max_idle
        ).withColumn("shelf", partition)
        tombstones = existing.join(visits, _KEYS, "anti").withColumn(
            "removed", lit(True)
        )
        self._table.upsert(
            visits.withColumn("removed", lit(False)).unionByName(tombstones), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("shelf")

    def _stored_near(self, partials: MaterializedTable) -> DataFrame:
        """Return existing visits within `max_idle` of the time range covered by each user's new partial visits."""
        idle_micros = to_micros(self.max_idle)
        day_offsets = range(
            -(_LONG_VISIT_THRESHOLD + self.max_idle).days - 1,
            (2 * self.max_idle).days + 2,
        )
        partitions = {
            str(date + timedelta(days))
            for date in partials.metrics["dates"]
            for days in day_offsets
        }
        candidates = self._table.read(
            col("shelf").isin(_LONG_VISIT_PARTITION, *partitions)
        )
        user_ranges = partials.table.groupBy(col("principal").alias("user")).agg(
            (unix_micros(F.min("visit_start")) - idle_micros).alias("since"),
            (unix_micros(F.max("visit_end")) + idle_micros).alias("until"),
        )
        join_condition = "principal = `user` AND unix_micros(visit_end) >= since AND unix_micros(visit_start) <= until"
        return candidates.join(user_ranges, expr(join_condition), "semi")

    @property
    def _table(self) -> UpsertTable:
        schema = "principal string, visit_start timestamp, visit_end timestamp, entries bigint, notebook_entries bigint"
        return UpsertTable(
            self.spark,
            self.path,
            f"{schema}, shelf string",
            tuple(_KEYS),
            partition_by=("shelf",),
        )
