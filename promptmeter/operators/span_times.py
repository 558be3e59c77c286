"""Latency breakdowns for traced requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from promptmeter.frames import sum_columns
from promptmeter.functions.times import micros_between, utc_week
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ordered import (
    cumulative_histogram,
    exact_percentile,
    with_window_columns,
)
from promptmeter.sources.scratch import materialize


def span_self_times(spans: DataFrame) -> DataFrame:
    """Compute the duration (`total_us`) and self time (`own_us`) of each distinct span with valid timestamps.

    Self time is the part of a span that no child overlaps. A sweep line over the start and end events of the span and
    its children uses running sums to track, for each interval, whether the span is open and how many children are.
    This needs no join and scales to any number of children.
    """
    valid_spans = (
        spans.filter("end_time >= start_time").drop("json_attributes").distinct()
    )
    boundary_events = valid_spans.selectExpr(
        "trace_id",
        """stack(4, span_id, start_time, 1, 0, span_name,
                    span_id, end_time, -1, 0, NULL,
                    nullif(parent_span_id, span_id), start_time, 0, 1, NULL,
                    nullif(parent_span_id, span_id), end_time, 0, -1, NULL)
           AS (span_id, time, opens, child_opens, span_name)""",
    ).dropna(subset="span_id")
    span_keys = ["trace_id", "span_id"]
    deltas = boundary_events.groupBy(*span_keys, "time").agg(
        *sum_columns("opens", "child_opens"),
        F.max("span_name").alias("span_name"),
        expr("max(opens) = 1 AS is_start"),
    )
    running_sums = {"open": "opens", "open_children": "child_opens"}
    intervals = with_window_columns(
        deltas, span_keys, ["time"], running=running_sums, previous={"since": "time"}
    )
    open_us = when(
        col("open") > col("opens"), micros_between("since", "time")
    ).otherwise(0)
    return (
        intervals.groupBy(*span_keys)
        .agg(
            F.max("span_name").alias("span_name"),
            F.max(when(col("is_start"), col("time"))).alias("start_time"),
            F.sum(open_us).alias("total_us"),
            F.sum(
                when(col("open_children") == col("child_opens"), open_us).otherwise(0)
            ).alias("own_us"),
        )
        .dropna(subset="start_time")
    )


def time_breakdown(spans: DataFrame) -> DataFrame:
    """Compute total time, self time, exact p95 self time and share of weekly self time per week and span name."""
    group_keys = ["week", "span_name"]
    histogram = (
        span_self_times(spans)
        .groupBy(
            utc_week("start_time").alias("week"),
            "span_name",
            col("own_us").alias("own"),
        )
        .agg(count("*").alias("spans"), *sum_columns("total_us", "own_us"))
    )
    totals = materialize(
        cumulative_histogram(histogram, group_keys, "own", "spans")
        .groupBy(*group_keys)
        .agg(
            *sum_columns("spans", "total_us", "own_us"),
            exact_percentile("own", 95).alias("p95_own_us"),
        )
    )
    weekly_totals = totals.groupBy("week").agg(F.sum("own_us").alias("week_us"))
    share = try_divide("own_us", "week_us").alias("week_share")
    return lookup_join(totals, weekly_totals, ["week"]).select(*totals.columns, share)
