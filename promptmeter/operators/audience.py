"""User activity, session and retention metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from promptmeter.catalog import ASSISTANT, NOTEBOOK
from promptmeter.frames import sum_columns
from promptmeter.functions import events, fields
from promptmeter.functions.documents import evaluate_once
from promptmeter.functions.text import user_label
from promptmeter.functions.times import utc_date
from promptmeter.operators.attribution import (
    OWNER_METHODS,
    choose_owners,
    distinct_calls,
)
from promptmeter.operators.dashboard import ANONYMOUS_IN_RANKING
from promptmeter.operators.routing import filter_dates
from promptmeter.scaling.ordered import with_window_columns
from promptmeter.sources.scratch import materialize, measure


def user_actions(routed: DataFrame) -> DataFrame:
    """Select `principal`, `product`, `entry_time` and `event_date` from entries with a principal and a timestamp."""
    return _with_principal(routed.dropna(subset="entry_time")).select(
        "principal", "product", "entry_time", "event_date"
    )


def daily_sessions(
    routed: DataFrame, days: int = 30, unparsed: DataFrame | None = None
) -> DataFrame:
    """Count entries, distinct sessions and distinct users per date for the last `days` days of data, zero-filling gaps.

    The latest date is computed first so that only this range is scanned. If `unparsed` (the source of `routed`) is
    given, its latest date is checked before falling back to a full scan.
    """
    candidate_date = None if unparsed is None else _last_date(unparsed)
    end_date = (
        candidate_date
        and _last_date(filter_dates(routed, "entry_time", candidate_date))
    ) or _last_date(routed)
    daily = (
        filter_dates(
            routed.dropna(subset="entry_time"),
            "entry_time",
            end_date and end_date - timedelta(days - 1),
        )
        .select(
            "event_date",
            fields.session().alias("session"),
            fields.principal().alias("principal"),
        )
        .groupBy("event_date")
        .agg(
            count("*").alias("queries"),
            count_distinct("session").alias("sessions"),
            count_distinct("principal").alias("users"),
        )
    )
    # Each date also emits zero-count rows for the preceding dates, which fills gaps without a second pass.
    padded = daily.withColumn("back", explode(sequence(lit(0), lit(days - 1))))
    filled = padded.groupBy(date_sub("event_date", "back").alias("event_date")).agg(
        *[
            expr(f"sum(if(back = 0, {name}, 0)) AS {name}")
            for name in ("queries", "sessions", "users")
        ]
    )
    return filled.orderBy(desc("event_date")).limit(days).orderBy("event_date")


def _last_date(entries: DataFrame) -> date | None:
    return entries.agg(utc_date(F.max("entry_time"))).first()[0]


def user_leaderboard(entries: DataFrame) -> DataFrame:
    """Rank users by entry count and compute the cumulative share of entries at each position."""
    by_user = entries.groupBy(
        coalesce(fields.principal(), lit(ANONYMOUS_IN_RANKING)).alias("user")
    )
    counts = by_user.agg(count("*").alias("entries")).selectExpr(
        "*", "-entries AS most_first", "1 AS users"
    )
    ranked = with_window_columns(
        counts,
        [],
        ["most_first", "user"],
        running={"position": "users", "entries_so_far": "entries"},
        overall={"all_entries": "entries"},
    )
    share = (col("entries_so_far") / col("all_entries")).alias("cumulative_share")
    return ranked.select(
        "user", user_label("user").alias("label"), "entries", "position", share
    )


def user_usage_profile(routed: DataFrame, calls: DataFrame) -> DataFrame:
    """Summarize usage per principal: entries per product, sessions, engines, active days, tokens and top method."""
    is_assistant = col("product") == ASSISTANT
    is_owner_method = col("method_name").isin(*OWNER_METHODS)
    actions = materialize(
        _with_principal(routed).select(
            "principal",
            "product",
            "method_name",
            "entry_time",
            "event_date",
            when(is_assistant, fields.session()).alias("session"),
            when(is_assistant, fields.engine()).alias("engine"),
            when(is_owner_method, fields.trace_id()).alias("trace_id"),
            # Trace attribution only needs to know whether a prompt exists, not its text.
            when(is_owner_method & fields.full_prompt().isNotNull(), "").alias(
                "query_text"
            ),
        )
    )
    per_method = actions.groupBy("principal", "product", "method_name").agg(
        count("*").alias("entries"),
        F.min("entry_time").alias("first"),
        F.max("entry_time").alias("last"),
    )
    entry_stats = per_method.groupBy("principal").agg(
        *[
            expr(f"sum(if(product = '{name}', entries, 0)) AS {name}_entries")
            for name in (ASSISTANT, NOTEBOOK)
        ],
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        min_by("method_name", struct(-col("entries"), "method_name")).alias(
            "top_method"
        ),
    )
    distinct_counts = actions.groupBy("principal").agg(
        count_distinct("session").alias("sessions"),
        count_distinct("engine").alias("engines"),
        count_distinct("event_date").alias("active_days"),
    )
    candidates = actions.dropna(subset="trace_id").withColumnRenamed(
        "principal", "user_principal"
    )
    per_trace = calls.groupBy("trace_id").agg(*sum_columns("tokens"))
    attributed = per_trace.join(
        choose_owners(candidates, through="user_principal"), "trace_id"
    )
    tokens = attributed.groupBy(col("user_principal").alias("principal")).agg(
        *sum_columns("tokens")
    )
    profiles = (
        entry_stats.join(distinct_counts, "principal")
        .join(tokens, "principal", "left")
        .fillna({"tokens": 0})
    )
    return profiles.select(
        "principal",
        "assistant_entries",
        "notebook_entries",
        "sessions",
        "engines",
        "active_days",
        "first_seen",
        "last_seen",
        "tokens",
        "top_method",
    )


def session_summaries(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Summarize each session: entry, answer and user counts, start and end times, first prompt, dislikes and tokens."""
    session_entries = entries.select(
        evaluate_once(fields.session()).alias("session_id"),
        "entry_time",
        fields.PAYLOAD.text("response.answer.name").alias("answer"),
        fields.principal().alias("principal"),
        fields.full_prompt().alias("prompt"),
        (events.is_vote() & (events.feedback_type() == events.DISLIKE)).alias(
            "is_dislike"
        ),
    )
    timestamped_prompt = expr(
        "if(entry_time IS NULL OR prompt IS NULL, NULL, struct(entry_time, prompt))"
    )
    sessions = (
        session_entries.dropna(subset="session_id")
        .groupBy("session_id")
        .agg(
            count("*").alias("entries"),
            count_distinct("answer").alias("answers"),
            count_distinct("principal").alias("users"),
            F.min("entry_time").alias("started"),
            F.max("entry_time").alias("ended"),
            F.min(timestamped_prompt)["prompt"].alias("opening_prompt"),
            count_if("is_dislike").alias("dislikes"),
        )
    )
    session_calls = distinct_calls(
        calls, col("conversation_id").alias("session_id"), "tokens"
    ).groupBy("session_id")
    return sessions.join(
        session_calls.agg(*sum_columns("tokens")), "session_id", "left"
    ).fillna({"tokens": 0})


def active_users_rolling(
    routed: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct user counts per product over rolling windows of `window_sizes` days.

    Covers every date from a product's first activity to its last. On each date a user is counted only through their
    most recent active date, which avoids a distinct count per window.
    """
    user_days = (
        user_actions(routed).select("product", "principal", "event_date").distinct()
    )
    next_active_date = lead("event_date").over(
        Window.partitionBy("product", "principal").orderBy("event_date")
    )
    interval_days = least(
        datediff(next_active_date, "event_date"), lit(max(window_sizes))
    )
    intervals = (
        user_days.withColumn("days", interval_days)
        .groupBy("product", "event_date", "days")
        .count()
    )

    # The row count is now bounded by the date range. Expand each row far enough to cover the product's inactive dates.
    product_window = Window.partitionBy("product").orderBy("event_date")
    last_date = F.max("event_date").over(Window.partitionBy("product"))
    gap_days = datediff(lead("event_date").over(product_window), "event_date")
    max_offset = least(
        greatest(col("days"), gap_days) - 1, datediff(last_date, "event_date")
    )
    expanded = intervals.withColumn("reach", max_offset).withColumn(
        "age", explode(sequence(lit(0), "reach"))
    )
    return expanded.groupBy(
        "product", date_add("event_date", "age").alias("event_date")
    ).agg(
        *[
            expr(f"sum(if(age < least(days, {days}), count, 0)) AS users_{days}d")
            for days in window_sizes
        ]
    )


def weekly_retention(routed: DataFrame) -> DataFrame:
    """Compute weekly retention per product and cohort (week of first use), including weeks with no active users."""
    active = (
        user_actions(routed)
        .select("product", "principal", trunc("event_date", "week").alias("week"))
        .distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy("product", "principal"))
    cohorts = measure(
        active.withColumn("cohort_week", cohort_week)
        .groupBy("product", "cohort_week", "week")
        .count(),
        last_week=F.max("week"),
    )
    weeks = sequence(
        "cohort_week",
        lit(cohorts.metrics["last_week"]).cast("date"),
        expr("INTERVAL 7 DAYS"),
    )
    week_spine = cohorts.table.filter("week = cohort_week").select(
        "product",
        "cohort_week",
        col("count").alias("cohort_users"),
        explode(weeks).alias("week"),
    )
    return week_spine.join(
        cohorts.table, ["product", "cohort_week", "week"], "left"
    ).selectExpr(
        "product",
        "cohort_week",
        "int(datediff(week, cohort_week) div 7) AS weeks_later",
        "cohort_users",
        "zeroifnull(count) AS active_users",
        "zeroifnull(count) / cohort_users AS retention",
    )


def _with_principal(entries: DataFrame) -> DataFrame:
    return entries.withColumn("principal", evaluate_once(fields.principal())).dropna(
        subset="principal"
    )
