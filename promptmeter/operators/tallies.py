"""Pre-aggregated counts (tallies) that produce the same dashboard results as the underlying entries.

A tally keeps only the grouping columns for its `kind` and stores its entry count in `weight`. Counts are also
grouped by engine because the agent name join fans out: an entry counts once per agent name of its engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from promptmeter.functions.text import is_reportable
from promptmeter.functions.times import utc_midnight, utc_second_of_day
from promptmeter.operators import dashboard
from promptmeter.operators.agents import CREATION_COLUMNS

_GROUP_COLUMNS_BY_KIND = {
    "user": ("engine_id", "userIamPrincipal"),
    "query": ("engine_id", "userQuery"),
    "day": ("engine_id",),
    "minute": (),
    "session": ("session_id",),
    "name": CREATION_COLUMNS,
}
_TEXT_KEYS = (
    "kind",
    "methodName",
    "userIamPrincipal",
    "userQuery",
    "session_id",
    "engine_id",
    *CREATION_COLUMNS,
)

TALLY_KEYS = (*_TEXT_KEYS, "timestamp")
TALLY_SCHEMA = ", ".join(
    [*[f"{key} string" for key in _TEXT_KEYS], "timestamp timestamp", "weight bigint"]
)


def compute_tallies(activity: DataFrame) -> DataFrame:
    """Compute every kind of tally from `dashboard_rows` in a single aggregation."""
    kind, query = col("kind"), col("userQuery")
    exploded = activity.withColumn("userQuery", when(is_reportable(query), query))
    exploded = exploded.withColumn("kind", explode(lit(list(_GROUP_COLUMNS_BY_KIND))))
    time_bucket = when(kind == "day", utc_midnight("timestamp")).when(
        kind == "minute", _minute_of_day("timestamp")
    )
    group_keys = [
        "kind",
        *map(_group_column_or_null, _TEXT_KEYS[1:]),
        time_bucket.alias("timestamp"),
    ]
    return exploded.groupBy(*group_keys).agg(count("*").alias("weight"))


def feed_tallies(activity: DataFrame, by_instant: bool = False) -> DataFrame:
    """Return the few `dashboard_rows` that can appear in the feed as unaggregated tallies of kind `feed`."""
    candidates = dashboard.recent_activity_candidates(activity, by_instant=by_instant)
    return candidates.withColumn("kind", lit("feed")).select(
        *TALLY_KEYS, lit(1).cast("bigint").alias("weight")
    )


def prefilter_feed_entries(
    entries: DataFrame, tallies: DataFrame, by_instant: bool = False
) -> DataFrame:
    """Filter entries to the latest non-empty minutes of the day (dates if `by_instant`) to avoid parsing the rest."""
    buckets = tallies.filter(col("kind") == ("day" if by_instant else "minute")).select(
        unix_micros("timestamp")
    )
    latest_buckets = (
        buckets.toDF("start")
        .distinct()
        .orderBy(desc("start"))
        .take(dashboard.FEED_LENGTH)
    )
    if not latest_buckets or latest_buckets[-1].start is None:
        return entries
    sort_time = col("entry_time") if by_instant else _minute_of_day("entry_time")
    return entries.filter(sort_time >= timestamp_micros(lit(latest_buckets[-1].start)))


def metrics_from_tallies(
    tallies: DataFrame, usage: DataFrame | None, as_captioned: bool = False
) -> dict[str, DataFrame]:
    """Run `compute_dashboard_metrics` on tallies of all kinds. Weights must already include the agent name fan-out."""

    def filter_by_kind(*kinds: str) -> DataFrame:
        return tallies.filter(col("kind").isin(*kinds))

    sources = {
        # Every entry is in both a user tally and a session tally, so zero the session weights to avoid double counting.
        "kpis": filter_by_kind("user", "session").withColumn(
            "weight", expr("if(kind = 'user', weight, 0)")
        ),
        "daily_volume": filter_by_kind("day"),
        "top_users": filter_by_kind("user"),
        "top_queries": filter_by_kind("query"),
        "recent_activity": filter_by_kind("feed"),
    }
    return dashboard.compute_dashboard_metrics(sources, usage, as_captioned)


def _minute_of_day(time_column: str) -> Column:
    return timestamp_seconds(
        utc_second_of_day(time_column) - utc_second_of_day(time_column) % 60
    )


def _group_column_or_null(column: str) -> Column:
    kinds = [
        kind for kind, columns in _GROUP_COLUMNS_BY_KIND.items() if column in columns
    ]
    return when(col("kind").isin(kinds), col(column)).alias(column)
