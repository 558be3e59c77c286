"""Token usage reports by user, prompt, engine and week.

To avoid join skew, every report pre-aggregates calls by trace before joining the owner, so even a trace with a third
of all calls contributes only a few rows to the join. `owners` is the output of `attribution.trace_owners`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
    trunc,
    try_divide,
    unix_date,
    when,
)

from promptmeter.frames import sum_columns
from promptmeter.functions import fields
from promptmeter.functions.text import user_domain
from promptmeter.functions.times import utc_date, utc_week
from promptmeter.operators.attribution import OWNER_METHODS, distinct_calls
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ranking import top_k_per_group
from promptmeter.sources.scratch import materialize, measure

# Reasons a call's tokens are or are not attributed to a user, ordered from best to worst.
_ATTRIBUTION_CAUSES = ("attributed", "no_principal", "other_method", "no_entry")


def _aggregate_by_trace(calls: DataFrame, *keys: Column | str) -> DataFrame:
    return calls.groupBy("trace_id", *keys).agg(
        count("*").alias("calls"), *sum_columns("tokens")
    )


def _aggregate_distinct_by_trace_and_date(calls: DataFrame) -> DataFrame:
    deduped = distinct_calls(
        calls.dropna(subset="start_time"),
        utc_date("start_time").alias("event_date"),
        "tokens",
    )
    return _aggregate_by_trace(deduped, "event_date")


def tokens_by_user_model(calls: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate calls and tokens per user and model. Calls without an owner or a model are grouped under null."""
    per_trace = calls.groupBy("trace_id", "model").agg(
        count("*").alias("calls"), *sum_columns("input_tokens", "output_tokens")
    )
    with_owners = per_trace.join(owners, "trace_id", "left")
    return with_owners.groupBy("user_principal", "model").agg(
        *sum_columns("calls", "input_tokens", "output_tokens")
    )


def tokens_per_prompt(calls: DataFrame, owners: DataFrame) -> DataFrame:
    """Return distinct call and model counts, token totals and the first call's start time for each attributed trace."""
    per_model = (
        distinct_calls(calls, "model", "start_time", "input_tokens", "output_tokens")
        .groupBy("trace_id", "model")
        .agg(
            count("*").alias("calls"),
            *sum_columns("input_tokens", "output_tokens"),
            F.min("start_time").alias("first_call"),
        )
    )
    per_trace = per_model.groupBy("trace_id").agg(
        *sum_columns("calls"),
        count("model").alias("models"),
        *sum_columns("input_tokens", "output_tokens"),
        F.min("first_call").alias("first_call"),
    )
    return owners.join(per_trace, "trace_id")


def attribution_gaps(calls: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate calls and tokens per date and `cause`, which is `attributed` or the reason user attribution failed."""
    is_owner_method = col("method_name").isin(list(OWNER_METHODS))
    cause_index = (
        when(is_owner_method & fields.principal().isNotNull(), 0)
        .when(is_owner_method, 1)
        .otherwise(2)
    )
    trace_causes = entries.groupBy(fields.trace_id().alias("trace_id")).agg(
        F.min(cause_index).alias("cause_index")
    )
    per_trace = _aggregate_by_trace(
        calls, utc_date("start_time").alias("event_date")
    ).join(trace_causes, "trace_id", "left")
    cause = get(lit(list(_ATTRIBUTION_CAUSES)), coalesce("cause_index", lit(3)))
    return per_trace.groupBy("event_date", cause.alias("cause")).agg(
        *sum_columns("calls", "tokens")
    )


def tokens_by_engine_day(calls: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate distinct calls, tokens and users per date and engine, with daily token share and month-to-date total."""
    with_owners = _aggregate_distinct_by_trace_and_date(calls).join(
        owners, "trace_id", "left"
    )
    engine_usage = materialize(
        with_owners.groupBy("event_date", "engine_id").agg(
            *sum_columns("calls", "tokens"),
            count_distinct("user_principal").alias("users"),
        )
    )
    daily_totals = engine_usage.groupBy("event_date").agg(
        F.sum("tokens").alias("day_tokens")
    )
    month_window = Window.partitionBy(
        "engine_id", trunc("event_date", "month")
    ).orderBy("event_date")
    return lookup_join(engine_usage, daily_totals, ["event_date"]).select(
        *engine_usage.columns,
        try_divide("tokens", "day_tokens").alias("day_share"),
        F.sum("tokens").over(month_window).alias("month_to_date"),
    )


def token_subtotals(calls: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate calls, tokens and distinct users over a cube of week, user domain and model.

    `level` is the grouping ID: bits 4, 2 and 1 are set when week, domain and model, respectively, are rolled up.
    """
    with_owners = _aggregate_by_trace(
        calls, utc_week("start_time").alias("week"), "model"
    ).join(owners, "trace_id", "left")
    per_user = with_owners.groupBy("week", "user_principal", "model").agg(
        *sum_columns("calls", "tokens")
    )
    return (
        per_user.withColumn("domain", user_domain(col("user_principal")))
        .cube("week", "domain", "model")
        .agg(
            grouping_id().cast("int").alias("level"),
            *sum_columns("calls", "tokens"),
            count_distinct("user_principal").alias("users"),
        )
        .select("level", "week", "domain", "model", "calls", "tokens", "users")
    )


def weekly_token_changes(calls: DataFrame, owners: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top `k` models, engines and principals by absolute week-over-week change in tokens."""
    deduped = distinct_calls(
        calls.dropna(subset="start_time"),
        utc_week("start_time").alias("week"),
        "model",
        "tokens",
    )
    with_owners = _aggregate_by_trace(deduped, "week", "model").join(
        owners, "trace_id", "left"
    )
    members = with_owners.selectExpr(
        "week", "tokens", "model", "engine_id AS engine", "user_principal AS principal"
    ).unpivot(
        ["week", "tokens"], ["model", "engine", "principal"], "dimension", "member"
    )
    weekly = measure(
        members.groupBy("week", "dimension", "member").agg(*sum_columns("tokens")),
        weeks=collect_set("week"),
    )
    weeks = set(weekly.metrics["weeks"])
    has_previous_week = col("week").isin(
        sorted(week for week in weeks if week - timedelta(weeks=1) in weeks)
    )

    # Emit each total for its own week and as the next week's baseline, so members that drop to zero are still reported.
    stacked = weekly.table.selectExpr(
        "dimension",
        "member",
        "stack(2, week, tokens, 0L, week + 7, 0L, tokens) AS (week, tokens, previous_tokens)",
    )
    changes = (
        stacked.filter(has_previous_week)
        .groupBy("week", "dimension", "member")
        .agg(*sum_columns("tokens", "previous_tokens"))
        .withColumn("change", col("tokens") - col("previous_tokens"))
        .filter("change != 0")
    )
    top_k = top_k_per_group(
        changes, ["week", "dimension"], [F.abs("change").desc(), "member"], k
    )
    return top_k.select(
        "week", "dimension", "position", "member", "tokens", "previous_tokens", "change"
    )


def token_spike_days(
    calls: DataFrame,
    owners: DataFrame,
    lookback_days: int = 14,
    min_history_days: int = 3,
    factor: int = 3,
) -> DataFrame:
    """Find dates on which a user's token usage exceeds `factor` times their median over recent active days."""
    with_owners = _aggregate_distinct_by_trace_and_date(calls).join(owners, "trace_id")
    daily = with_owners.groupBy(
        col("user_principal").alias("principal"), "event_date"
    ).agg(*sum_columns("tokens"))
    lookback_window = (
        Window.partitionBy("principal")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily.withColumn(
        "history", collect_list("tokens").over(lookback_window)
    ).selectExpr(
        *daily.columns,
        "get(sort_array(history), int((size(history) - 1) div 2)) AS usual_tokens",
        "size(history) AS history_days",
    )
    return with_baseline.filter(
        (col("history_days") >= min_history_days)
        & (col("tokens") > factor * col("usual_tokens"))
    )
