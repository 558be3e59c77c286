"""Data quality checks: invalid model calls, payload drift, late-arriving entries and source completeness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from promptmeter.catalog import Route, routes_table
from promptmeter.frames import sum_columns
from promptmeter.functions.times import to_micros, micros_between, utc_date
from promptmeter.scaling.ordered import cumulative_histogram, exact_percentile
from promptmeter.sources.scratch import measure


def model_call_quality(calls: DataFrame) -> DataFrame:
    """Count duplicate and invalid model calls per date, and the tokens excluded from totals over complete calls."""
    missing_input = col("input_tokens").isNull()
    missing_output = col("output_tokens").isNull()
    per_span = calls.groupBy(
        utc_date("start_time").alias("event_date"), "trace_id", "span_id"
    ).agg(
        count("*").alias("calls"),
        (count("*") - 1).alias("repeated_calls"),
        count_if(missing_input).alias("bad_input"),
        count_if(missing_output).alias("no_output"),
        count_if(coalesce("model", lit("")) == "").alias("no_model"),
        F.sum(when(missing_input != missing_output, col("tokens")).otherwise(0)).alias(
            "uncounted_tokens"
        ),
    )
    return per_span.groupBy("event_date").agg(*sum_columns(*per_span.columns[3:]))


def delivery_lag_daily(
    routed: DataFrame, lag_sla: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Count late (lag above `lag_sla`) and early deliveries per date and product, with exact lag percentiles."""
    lag = micros_between("entry_time", "receive_time").alias("lag")
    histogram = (
        routed.dropna(subset="entry_time").groupBy("event_date", "product", lag).count()
    )
    return (
        cumulative_histogram(histogram, ["event_date", "product"], "lag", "count")
        .groupBy("event_date", "product")
        .agg(
            F.sum("count").alias("entries"),
            expr(f"sum(if(lag > {to_micros(lag_sla)}, count, 0)) AS late_entries"),
            expr("sum(if(lag < 0, count, 0)) AS early_entries"),
            *[
                exact_percentile("lag", percent).alias(f"p{percent}_lag_us")
                for percent in (50, 99)
            ],
            F.max("lag").alias("max_lag_us"),
        )
    )


def source_availability(warehouse: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Report whether each route's dataset has entries, its date range, and the number of missing days in that range."""
    daily_counts = warehouse.groupBy(
        "dataset_name", utc_date("entry_time").alias("event_date")
    ).count()
    dataset_stats = daily_counts.groupBy("dataset_name").agg(
        F.sum("count").alias("entries"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        count("event_date").alias("dates"),
    )
    return (
        routes_table(warehouse.sparkSession, routes)
        .join(dataset_stats, "dataset_name", "left")
        .selectExpr(
            "dataset_name",
            "product",
            "entries IS NOT NULL AS available",
            "zeroifnull(entries) AS entries",
            "first_date",
            "last_date",
            "int(zeroifnull(datediff(last_date, first_date) + 1 - dates)) AS missing_days",
        )
    )


def reconcile(archive: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return entries whose row counts differ between the two sources, on dates present in both."""
    entry_keys = ["insert_id", "entry_time"]
    sum_exprs = sum_columns("archive_copies", "warehouse_copies")
    entry_counts = (
        archive.selectExpr(*entry_keys, "1 AS archive_copies", "0 AS warehouse_copies")
        .unionByName(
            warehouse.selectExpr(
                *entry_keys, "0 AS archive_copies", "1 AS warehouse_copies"
            )
        )
        .dropna(subset="entry_time")
        .groupBy(*entry_keys)
        .agg(*sum_exprs)
    )
    # Matching entries collapse to one row per date, which is enough to determine date coverage.
    mismatch_key = when(
        col("archive_copies") != col("warehouse_copies"), struct(*entry_keys)
    ).alias("entry")
    findings = measure(
        entry_counts.groupBy(
            utc_date("entry_time").alias("event_date"), mismatch_key
        ).agg(*sum_exprs),
        archive_dates=expr("collect_set(if(archive_copies > 0, event_date, NULL))"),
        warehouse_dates=expr("collect_set(if(warehouse_copies > 0, event_date, NULL))"),
    )
    common_dates = sorted(
        set(findings.metrics["archive_dates"])
        & set(findings.metrics["warehouse_dates"])
    )
    finding = (
        when(col("warehouse_copies") == 0, "only_archive")
        .when(col("archive_copies") == 0, "only_warehouse")
        .otherwise("copies_differ")
    )
    return findings.table.filter(
        col("event_date").isin(common_dates) & col("entry").isNotNull()
    ).select("entry.*", "archive_copies", "warehouse_copies", finding.alias("finding"))
