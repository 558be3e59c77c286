"""Approximate reports computed from bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    zeroifnull,
)

from promptmeter.catalog import UI_EVENT_METHOD
from promptmeter.functions import fields
from promptmeter.functions.documents import evaluate_once
from promptmeter.functions.text import is_reportable
from promptmeter.scaling.joins import lookup_join
from promptmeter.sources.scratch import measure

SKETCH_COLUMNS = ("users", "sessions", "engines")
DAILY_SKETCH_SCHEMA = (
    "event_date date, entries bigint, users binary, sessions binary, engines binary"
)

# With 2**14 buckets a distinct count has a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

# Frequency sketches are pre-aggregated into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 512


def daily_sketches(routed: DataFrame) -> DataFrame:
    """Compute the entry count and HyperLogLog sketches of users, sessions and engines for each date.

    A sketch takes at most 16 KB, so the streaming state per date stays bounded regardless of user cardinality.
    """
    columns = dict(
        zip(SKETCH_COLUMNS, (fields.principal(), fields.session(), fields.engine()))
    )
    # Sketches ignore empty strings, which are valid values here. Add a constant prefix so they are counted.
    prefixed = routed.dropna(subset="entry_time").select(
        "event_date",
        *[concat(lit("="), column).alias(name) for name, column in columns.items()],
    )
    return prefixed.groupBy("event_date").agg(
        count("*").alias("entries"),
        *[
            hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name)
            for name in SKETCH_COLUMNS
        ],
    )


def with_estimates(sketches: DataFrame) -> DataFrame:
    """Replace each sketch column with its estimated distinct count."""
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in SKETCH_COLUMNS}
    )


def kpis_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up `daily_sketches` output into entry counts and distinct-count estimates by day, week, month and all time."""
    periods = sketches.selectExpr(
        "*",
        "stack(4, 'day', event_date, 'week', trunc(event_date, 'week'), 'month', trunc(event_date, 'month'), "
        "'all', NULL) AS (period, period_start)",
    )
    merged = periods.groupBy("period", "period_start").agg(
        F.sum("entries").alias("entries"),
        *[hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS],
    )
    return with_estimates(merged)


def token_quantiles(calls: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of input and output token counts per model."""
    token_counts = calls.selectExpr(
        "model", "input_tokens AS input", "output_tokens AS output"
    ).unpivot("model", ["input", "output"], "measure", "size")
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "size", [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    return (
        token_counts.dropna(subset="size")
        .groupBy("model", "measure")
        .agg(
            count("*").alias("calls"),
            *[
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
            F.max("size").alias("max_tokens"),
        )
    )


def frequent_queries(entries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every query with at least `min_share` of reportable queries, and none below half of that.

    Frequent-item sketches are built in a single pass, so the long tail of queries is never shuffled. A sketch that
    tracks m items has an error of at most 3.5 / m of the total; m is chosen to keep this within `min_share` / 4.
    """
    max_items_tracked = math.ceil(14 / min_share)
    k = math.ceil(2 / min_share)
    queries = entries.filter(col("method_name") != UI_EVENT_METHOD).select(
        evaluate_once(fields.user_query()).alias("query")
    )
    partial_sketches = (
        queries.filter(is_reportable(col("query")))
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(query, {max_items_tracked}) AS sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant key so that empty partitions emit nothing: Spark cannot serialize an empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("total").alias("total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {k})) AS (query, estimated_count)",
        "total",
    )
    return estimates.filter(col("estimated_count") >= 0.75 * min_share * col("total"))


def engine_overlap(entries: DataFrame, min_percent: int = 1) -> DataFrame:
    """Estimate the user union and intersection for pairs of engines that each have at least `min_percent` of entries.

    At most 100 / `min_percent` engines qualify. Pairing their theta sketches avoids a user-level self-join.
    """
    user_counts = entries.groupBy(
        fields.engine().alias("engine"), fields.principal().alias("principal")
    ).count()
    usage = measure(user_counts.dropna(), entries=zeroifnull(F.sum("count")))
    per_engine = usage.table.groupBy("engine").agg(F.sum("count").alias("entries"))
    major_engines = per_engine.filter(
        col("entries") * 100 >= min_percent * usage.metrics["entries"]
    ).select("engine")
    sketches = (
        lookup_join(usage.table, major_engines, ["engine"], "semi")
        .groupBy("engine")
        .agg(theta_sketch_agg(xxhash64("principal"), _HLL_LG_CONFIG_K).alias("users"))
    )
    pairs = (
        sketches.agg(
            sort_array(collect_list(struct("engine", "users"))).alias("engines")
        )
        .selectExpr("engines", "posexplode(engines) AS (index, b)")
        .selectExpr("explode(slice(engines, 1, index)) AS a", "b")
    )
    union_size = theta_sketch_estimate(
        theta_union("a.users", "b.users", _HLL_LG_CONFIG_K)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return pairs.select(
        col("a.engine").alias("engine_a"),
        col("b.engine").alias("engine_b"),
        union_size.alias("users_either"),
        least(intersection_size, union_size).alias("users_both"),
    )
