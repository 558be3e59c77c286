"""Reports on users and their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators import audience, transcripts, visits
from promptmeter.plans.inputs import Inputs
from promptmeter.sources.refreshes import replace_table
from promptmeter.sources.scratch import scratch_path


def daily_sessions_last_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count assistant entries, sessions and users for each of the last 30 calendar days, including inactive days."""
    inputs = Inputs(spark, folder)
    return audience.daily_sessions(inputs.assistant(), unparsed=inputs.unparsed())


def user_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all assistant users by activity, with display label and cumulative share."""
    return audience.user_leaderboard(Inputs(spark, folder).assistant())


def user_usage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per user summarizing assistant, notebook and model token usage."""
    inputs = Inputs(spark, folder)
    return audience.user_usage_profile(inputs.routed(), inputs.calls())


def session_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per assistant session with its length, first prompt, dislikes and token usage."""
    inputs = Inputs(spark, folder)
    return audience.session_summaries(inputs.assistant(), inputs.calls())


def session_transcripts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each session's ordered transcript of uploads, prompts, replies and votes, overwriting previous output."""
    messages = transcripts.session_transcripts(Inputs(spark, folder).activity())
    return replace_table(messages, output or scratch_path(spark, "transcripts"))


def active_users_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily and rolling 7-day and 30-day active user counts per product."""
    return audience.active_users_rolling(Inputs(spark, folder).routed())


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention per product, with cohorts defined by week of first use."""
    return audience.weekly_retention(Inputs(spark, folder).routed())


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's activity across both products into visits, splitting on gaps of over 30 minutes."""
    return visits.user_visits(Inputs(spark, folder).routed())
