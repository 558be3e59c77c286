"""Sessionize each user's activity into visits separated by inactivity gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, unix_micros

from promptmeter.catalog import NOTEBOOK
from promptmeter.functions.times import to_micros, micros_between
from promptmeter.operators.audience import user_actions

MAX_IDLE = timedelta(minutes=30)


def partial_visits(actions: DataFrame, max_idle: timedelta = MAX_IDLE) -> DataFrame:
    """Pre-aggregate `user_actions` by principal and time bucket, using the visit schema.

    Buckets are `max_idle` wide, so a bucket never contains more than one visit. Each principal produces at most one
    row per bucket, regardless of activity volume.
    """
    action_intervals = actions.select(
        "principal",
        col("entry_time").alias("visit_start"),
        col("entry_time").alias("visit_end"),
        lit(1).alias("entries"),
        (col("product") == NOTEBOOK).cast("int").alias("notebook_entries"),
    )
    start_micros = unix_micros("visit_start")
    return _aggregate_visits(
        action_intervals, start_micros - pmod(start_micros, lit(to_micros(max_idle)))
    )


def merge_visits(intervals: DataFrame, max_idle: timedelta = MAX_IDLE) -> DataFrame:
    """Merge partial or previously computed visits that overlap or are at most `max_idle` apart."""
    window = Window.partitionBy("principal").orderBy("visit_start")
    prev_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_pause", micros_between(prev_max_end, "visit_start") > to_micros(max_idle)
    )
    return _aggregate_visits(flagged, count_if("after_pause").over(window))


def user_visits(routed_entries: DataFrame, max_idle: timedelta = MAX_IDLE) -> DataFrame:
    """Return one row per visit with `principal`, `visit_start`, `visit_end`, `entries` and `notebook_entries`."""
    return merge_visits(
        partial_visits(user_actions(routed_entries), max_idle), max_idle
    )


def _aggregate_visits(intervals: DataFrame, group_key: Column) -> DataFrame:
    grouped = intervals.withColumn("part", group_key).groupBy("principal", "part")
    return grouped.agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("entries").alias("entries"),
        F.sum("notebook_entries").alias("notebook_entries"),
    ).drop("part")
