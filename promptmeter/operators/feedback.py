"""User feedback (likes and dislikes) joined to the rated answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from promptmeter.catalog import CHAT_METHODS, UI_EVENT_METHOD
from promptmeter.frames import sum_columns
from promptmeter.functions import events, fields
from promptmeter.functions.documents import evaluate_once
from promptmeter.functions.events import DISLIKE, LIKE
from promptmeter.functions.times import utc_date
from promptmeter.operators.routing import (
    filter_methods,
    payload_may_contain,
    parse_entries,
)
from promptmeter.operators.ui_events import user_events
from promptmeter.scaling.joins import lookup_join
from promptmeter.sources.scratch import materialize, measure

_ANSWER_ORDER = ("entry_time", "json_payload", "trace")


def vote_entries(entries: DataFrame) -> DataFrame:
    """Extract the referenced `assist_token` and a `vote` struct for each like or dislike."""
    candidates = filter_methods(entries, [UI_EVENT_METHOD]).filter(
        payload_may_contain([events.FEEDBACK])
    )
    vote = struct(
        col("entry_time").alias("time"),
        (events.feedback_type() == DISLIKE).alias("disliked"),
    )
    token = evaluate_once(when(events.is_vote(), events.feedback_answer_token()))
    return candidates.select(token.alias("assist_token"), vote.alias("vote")).dropna(
        subset="assist_token"
    )


def final_vote_aggs() -> list[Column]:
    """Return aggregates over `vote_entries`: the latest vote (dislike on a tie), its timestamp and the vote count."""
    latest_vote = F.max("vote")
    return [
        when(latest_vote["disliked"], DISLIKE)
        .when(~latest_vote["disliked"], LIKE)
        .alias("feedback_type"),
        latest_vote["time"].alias("voted_at"),
        count("vote").alias("votes"),
    ]


def final_votes(entries: DataFrame) -> DataFrame:
    """Aggregate votes per assist token using `final_vote_aggs`."""
    return vote_entries(entries).groupBy("assist_token").agg(*final_vote_aggs())


def answer_entries(entries: DataFrame, *columns: Column) -> DataFrame:
    """Return chat entries that have an `assist_token`, with `columns` and the three sort keys for deduplication."""
    chats = filter_methods(entries, CHAT_METHODS).withColumn(
        "assist_token", evaluate_once(fields.answer_token())
    )
    return chats.dropna(subset="assist_token").select(
        "assist_token", *_ANSWER_ORDER, *columns
    )


def earliest_answers(entries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `columns` from the first chat entry per assist token, ordered by timestamp, payload and trace.

    Payloads are hashed to avoid shuffling them. They are re-read only for tokens that have different payloads at their
    earliest timestamp.
    """
    answers = answer_entries(entries, struct(*columns).alias("answer"))
    digest = xxhash64("json_payload")
    min_hash, min_inv = (
        F.min(struct("entry_time", key.alias("digest")))["digest"]
        for key in (digest, -1 - digest)
    )
    earliest = answers.groupBy("assist_token").agg(
        min_by("answer", struct("entry_time", "trace")).alias("answer"),
        (min_hash != -1 - min_inv).alias("tied"),
    )
    measured = measure(earliest, ties=count_if("tied"))
    resolved = measured.table.filter("NOT tied").drop("tied")
    if measured.metrics["ties"]:
        tied = lookup_join(
            answers,
            measured.table.filter("tied").select("assist_token"),
            ["assist_token"],
            "semi",
        )
        resolved = resolved.union(
            tied.groupBy("assist_token").agg(min_by("answer", struct(*_ANSWER_ORDER)))
        )
    return resolved.select("assist_token", "answer.*")


def with_answers(votes: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join `final_votes` to `answer_entries`, adding an `answered` flag and the user, engine, prompt and reply.

    Most answers are never rated, so unrated answers are filtered out before any payload is sorted.
    """
    measured = measure(votes)
    rated = lookup_join(
        answers,
        measured.table.select("assist_token"),
        ["assist_token"],
        "semi",
        measured.size_bytes,
    )
    earliest = rated.groupBy("assist_token").agg(
        F.min(struct(*_ANSWER_ORDER))["json_payload"].alias("json_payload")
    )
    return parse_entries(measured.table.join(earliest, "assist_token", "left")).select(
        *votes.columns,
        col("json_payload").isNotNull().alias("answered"),
        fields.principal().alias("principal"),
        fields.engine().alias("engine_id"),
        fields.full_prompt().alias("prompt"),
        fields.reply().alias("reply"),
    )


def rated_answers(entries: DataFrame) -> DataFrame:
    """Return the final vote per assist token, with the user, engine, prompt and reply of its answer if logged."""
    return with_answers(final_votes(entries), answer_entries(entries))


def latest_calls_per_trace(calls: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each trace's latest model call, which is the one that generated the answer."""
    latest = calls.groupBy("trace_id").agg(
        max_by(struct(*columns), struct("start_time", "span_id")).alias("call")
    )
    return latest.select("trace_id", "call.*")


def satisfaction_by_model(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the answer count, final likes, final dislikes and dislike rate per model that generated the answer."""
    answer_traces = earliest_answers(entries, fields.trace_id().alias("trace_id"))
    answers = answer_traces.join(final_votes(entries), "assist_token", "left")
    per_trace = answers.groupBy("trace_id").agg(
        count("*").alias("answers"),
        count_if(col("feedback_type") == LIKE).alias("likes"),
        count_if(col("feedback_type") == DISLIKE).alias("dislikes"),
    )
    return (
        per_trace.join(latest_calls_per_trace(calls, "model"), "trace_id", "left")
        .groupBy("model")
        .agg(*sum_columns("answers", "likes", "dislikes"))
        .withColumn(
            "dislike_rate", try_divide("dislikes", col("likes") + col("dislikes"))
        )
    )


def dislikes(entries: DataFrame) -> DataFrame:
    """Return the dislikes in `user_events` that have an assist token, including votes that were later changed."""
    return (
        user_events(entries, events.FEEDBACK)
        .filter(col("feedback_type") == DISLIKE)
        .dropna(subset="assist_token")
    )


def dislike_reasons(entries: DataFrame) -> DataFrame:
    """Count disliked answers per engine and reason (null if none given), with their share of the engine's total."""
    votes = materialize(
        dislikes(entries).select(
            "engine_id", "assist_token", array_compact("reasons").alias("reasons")
        )
    )
    per_reason = (
        votes.withColumn("reason", explode_outer("reasons"))
        .groupBy("engine_id", "reason")
        .agg(count_distinct("assist_token").alias("answers"))
    )
    # A struct key makes the join null-safe, so votes with a null engine also match their total.
    join_key = struct("engine_id").alias("engine")
    per_engine = votes.groupBy(join_key).agg(
        count_distinct("assist_token").alias("disliked")
    )
    joined = lookup_join(per_reason.select("*", join_key), per_engine, ["engine"])
    return joined.select(
        "engine_id",
        "reason",
        "answers",
        (col("answers") / col("disliked")).alias("share"),
    )


def prompt_feedback_funnel(entries: DataFrame) -> DataFrame:
    """Count users per date at each step of the same-day funnel: page view, then prompt, then vote.

    A user completes the funnel if any of their prompts falls between their first view and their last vote. This avoids
    sorting each user's entries.
    """
    step = (
        when(col("method_name") != UI_EVENT_METHOD, "prompt")
        .when(events.is_event(events.PAGE_VIEW), "view")
        .when(events.is_vote(), "vote")
    )
    user_day_keys = ["principal", "event_date"]
    steps = filter_methods(entries, [*CHAT_METHODS, UI_EVENT_METHOD]).select(
        fields.principal().alias("principal"),
        utc_date("entry_time").alias("event_date"),
        "entry_time",
        step.alias("step"),
    )
    steps = materialize(steps.dropna(subset=user_day_keys))
    time_bounds = steps.groupBy(*user_day_keys).agg(
        expr("min(entry_time) FILTER (WHERE step = 'view') AS first_view"),
        expr("max(entry_time) FILTER (WHERE step = 'vote') AS last_vote"),
    )
    prompted = expr("step = 'prompt' AND entry_time >= first_view")
    progress = (
        lookup_join(
            steps, time_bounds.dropna(subset="first_view"), user_day_keys, "inner"
        )
        .groupBy(*user_day_keys)
        .agg(
            bool_or(prompted).alias("prompted"),
            bool_or(prompted & expr("entry_time <= last_vote")).alias("voted"),
        )
    )
    return progress.groupBy("event_date").agg(
        count("*").alias("viewed"),
        count_if("prompted").alias("prompted"),
        count_if("voted").alias("voted"),
    )
