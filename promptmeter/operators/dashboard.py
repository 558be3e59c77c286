"""The seven result tables of the usage dashboard.

`activity` is the activity view and `usage` is the token view. Either can be any DataFrame with the required columns.
An optional `weight` column in `activity` holds the number of rows that each row represents. This lets a job count an
entry once per agent name of its engine, as the view does, without the join fan-out.

Every result has a `position` column with the row number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from promptmeter.frames import empty_dataframe, union_all
from promptmeter.functions.text import is_reportable, default_if_empty, user_label
from promptmeter.functions.times import format_time_of_day, utc_date, utc_second_of_day
from promptmeter.operators.agents import creation_columns
from promptmeter.operators.views import ACTIVITY_PROFILE, view_columns
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ranking import order_by_date, top_k

ACTIVITY_COLUMNS = (
    "methodName",
    "userIamPrincipal",
    "userQuery",
    "session_id",
    "engine_id",
    "timestamp",
)
FEED_COLUMNS = ("timestamp", "userIamPrincipal", "userQuery", "methodName")
FEED_LENGTH = 5
TOP_USERS = 5
TOP_QUERIES = 8

# Display placeholders for missing values.
DEFAULT_MODEL = "default-model"
UNKNOWN_MODEL = "Unknown"
ANONYMOUS_IN_RANKING = "Anonymous / Service"
ANONYMOUS_IN_FEED = "Anonymous"
UNNAMED_ACTION = "Method Action"

USAGE_TOTALS_SCHEMA = (
    "start_time timestamp, model string, input_tokens bigint, output_tokens bigint"
)


def dashboard_rows(entries: DataFrame) -> DataFrame:
    """Select the activity view columns used by the dashboard, plus the two used by `created_names`."""
    columns = (
        view_columns(ACTIVITY_PROFILE.in_any_case(), ACTIVITY_COLUMNS)
        | creation_columns()
    )
    return entries.select(
        col("entry_time").alias("timestamp"),
        *[columns[name].alias(name) for name in columns],
    )


def weight_by_name_count(activity: DataFrame, agent_names: DataFrame) -> DataFrame:
    """Multiply each row's `weight` by its engine's agent name count, or by 1 if the engine has no names."""
    return _apply_name_counts(
        lookup_join(activity, _name_counts(agent_names), ["engine_id"])
    )


def weighted_counts(
    activity: DataFrame, agent_names: DataFrame, *keys: Column | str
) -> DataFrame:
    """Pre-aggregate the activity view to one weighted row per engine and key, for results that read only `keys`.

    Both sides of the join are aggregates, so they are computed in parallel without being materialized first. Adaptive
    query execution then broadcasts the name counts if they are small, and otherwise splits skewed engine partitions.
    """
    counts = activity.groupBy("engine_id", *keys).agg(count("*").alias("weight"))
    return _apply_name_counts(
        counts.join(_name_counts(agent_names), "engine_id", "left")
    )


def _name_counts(agent_names: DataFrame) -> DataFrame:
    return agent_names.groupBy("engine_id").agg(count("*").alias("names"))


def _apply_name_counts(df: DataFrame) -> DataFrame:
    return df.withColumn("weight", _weight_column(df) * coalesce("names", lit(1))).drop(
        "names"
    )


def kpis(activity: DataFrame) -> DataFrame:
    """Compute the weighted row count and exact distinct counts of users, sessions and engines."""
    return activity.agg(
        zeroifnull(F.sum(_weight_column(activity))).alias("total_queries"),
        count_distinct("userIamPrincipal").alias("unique_users"),
        count_distinct("session_id").alias("total_sessions"),
        count_distinct("engine_id").alias("active_engines"),
        lit(1).alias("position"),
    )


def tokens_by_model(
    usage: DataFrame, k: int = 5, null_as_zero: bool = False
) -> DataFrame:
    """Return the top `k` models by total tokens. The total excludes calls with a null count unless `null_as_zero`."""
    totals = usage.groupBy(coalesce("model", lit(DEFAULT_MODEL)).alias("model")).agg(
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.sum(_total_tokens(null_as_zero)).alias("total_tokens"),
    )
    return top_k(totals, [desc_nulls_last("total_tokens"), "model"], k).fillna(0)


def daily_tokens(usage: DataFrame, null_as_zero: bool = False) -> DataFrame:
    """Sum tokens for each date that has calls. See `tokens_by_model` for `null_as_zero`."""
    by_date = usage.dropna(subset="start_time").groupBy(
        utc_date("start_time").alias("date")
    )
    totals = by_date.agg(
        zeroifnull(F.sum(_total_tokens(null_as_zero))).alias("total_tokens")
    )
    return order_by_date(totals).withColumn("date", col("date").cast("string"))


def daily_volume(
    activity: DataFrame, days: int = 30, latest: bool = False
) -> DataFrame:
    """Count rows per date for the earliest `days` dates with activity, or the most recent if `latest` is set."""
    by_date = activity.dropna(subset="timestamp").groupBy(
        utc_date("timestamp").alias("date")
    )
    counts = by_date.agg(F.sum(_weight_column(activity)).alias("count"))
    return order_by_date(counts, days, latest).withColumn(
        "date", col("date").cast("string")
    )


def top_users(activity: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top `k` principals by row count. Rows with a null principal are ranked as one group."""
    by_user = activity.groupBy(
        coalesce("userIamPrincipal", lit(ANONYMOUS_IN_RANKING)).alias("user")
    )
    return top_k(
        by_user.agg(F.sum(_weight_column(activity)).alias("count")),
        [desc("count"), "user"],
        k,
    )


def reportable_queries(activity: DataFrame) -> DataFrame:
    """Filter out rows whose `userQuery` is null, empty or a JSON command."""
    return activity.filter(is_reportable(col("userQuery")))


def top_queries(activity: DataFrame, k: int = TOP_QUERIES) -> DataFrame:
    """Return the `k` most frequent reportable queries, grouped by exact text."""
    by_query = reportable_queries(activity).groupBy(col("userQuery").alias("query"))
    return top_k(
        by_query.agg(F.sum(_weight_column(activity)).alias("count")),
        [desc("count"), "query"],
        k,
    )


def recent_activity_candidates(
    activity: DataFrame, k: int = FEED_LENGTH, by_instant: bool = False
) -> DataFrame:
    """Return the only `k` rows that can appear in `recent_activity`, regardless of their weights."""
    return activity.orderBy(*_recent_activity_order(by_instant)).limit(k)


def recent_activity(
    activity: DataFrame, k: int = FEED_LENGTH, by_instant: bool = False
) -> DataFrame:
    """Build the activity feed: the latest `k` rows by time of day across all dates, or by timestamp if `by_instant`."""
    copy_indices = sequence(lit(1), least(_weight_column(activity), lit(k)))
    repeated = recent_activity_candidates(activity, k, by_instant).withColumn(
        "place", explode(copy_indices)
    )
    _, user, query = sort_keys = _recent_activity_order(by_instant)
    display_time = format_time_of_day(utc_second_of_day("timestamp"))
    return top_k(repeated, sort_keys, k).select(
        user.alias("user"),
        query.alias("query"),
        display_time.alias("timestamp"),
        "position",
    )


def _recent_activity_order(by_instant: bool) -> list[Column]:
    time = col("timestamp") if by_instant else utc_second_of_day("timestamp")
    user = coalesce("userIamPrincipal", lit(ANONYMOUS_IN_FEED))
    return [time.desc_nulls_last(), user, coalesce("userQuery", "methodName")]


def usage_totals(usage: DataFrame) -> DataFrame:
    """Pre-aggregate `usage` to a few rows per model and date without affecting either token result.

    Calls are also grouped by which token counts are null, to preserve null handling.
    """
    grouped = usage.groupBy(
        "model",
        utc_date("start_time").alias("date"),
        col("input_tokens").isNull().alias("no_input"),
        col("output_tokens").isNull().alias("no_output"),
    )
    return grouped.agg(
        F.min("start_time").alias("start_time"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
    ).select("start_time", "model", "input_tokens", "output_tokens")


def compute_dashboard_metrics(
    activity: DataFrame | Mapping[str, DataFrame],
    usage: DataFrame | None = None,
    as_captioned: bool = False,
) -> dict[str, DataFrame]:
    """Compute all seven results, keyed by name. The two token results are empty if `usage` is omitted.

    `activity` is either one DataFrame or a mapping from each of the other five result names to its own input.
    With `as_captioned`, the results match the dashboard captions: the most recent dates and calls, token totals that
    include calls with one null count, and display labels.
    """
    sources = (
        activity if isinstance(activity, Mapping) else defaultdict(lambda: activity)
    )
    if usage is None:
        usage = empty_dataframe(sources["kpis"].sparkSession, USAGE_TOTALS_SCHEMA)
    results = {
        "kpis": kpis(sources["kpis"]),
        "tokens_by_model": tokens_by_model(usage, null_as_zero=as_captioned),
        "daily_tokens": daily_tokens(usage, null_as_zero=as_captioned),
        "daily_volume": daily_volume(sources["daily_volume"], latest=as_captioned),
        "top_users": top_users(sources["top_users"]),
        "top_queries": top_queries(sources["top_queries"]),
        "recent_activity": recent_activity(
            sources["recent_activity"], by_instant=as_captioned
        ),
    }
    return with_labels(results) if as_captioned else results


def with_labels(results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply display labels after grouping and ranking, so that groups with the same label are not merged."""
    return {
        **results,
        "tokens_by_model": results["tokens_by_model"].withColumn(
            "model", default_if_empty("model", UNKNOWN_MODEL)
        ),
        "top_users": results["top_users"].withColumn("user", user_label("user")),
        "recent_activity": results["recent_activity"].withColumn(
            "query", default_if_empty("query", UNNAMED_ACTION)
        ),
    }


def unpivot_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all results into one long-format table of `section`, `position`, `field` and a string `value`."""
    sections = []
    for section, result in results.items():
        columns = [name for name in result.columns if name != "position"]
        wide = result.selectExpr(
            f"'{section}' AS section",
            "position",
            *[f"string(`{n}`) AS `{n}`" for n in columns],
        )
        sections.append(
            wide.unpivot(["section", "position"], columns, "field", "value")
        )
    return union_all(sections)


def method_counts(view: DataFrame) -> DataFrame:
    """Count rows per `methodName` in any log view. Nulls form their own group."""
    return view.groupBy("methodName").count()


def _weight_column(activity: DataFrame) -> Column:
    return col("weight") if "weight" in activity.columns else lit(1).cast("bigint")


def _total_tokens(null_as_zero: bool) -> Column:
    to_column = zeroifnull if null_as_zero else col
    return to_column("input_tokens") + to_column("output_tokens")
