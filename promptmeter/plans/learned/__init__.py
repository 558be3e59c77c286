"""Machine learning jobs. Those that take `cut` train on logs before that cutoff and report on the remaining data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from promptmeter.learning import answers, prompts, tokens, users
from promptmeter.operators.ui_events import page_views
from promptmeter.plans.inputs import Inputs

TRAINING_CUTOFF = datetime(2025, 3, 31, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2025, 4, 7, tzinfo=UTC)


def predict_dislikes(
    spark: SparkSession, folder: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the dislike probability of each new answer, including unrated ones."""
    inputs = Inputs(spark, folder)
    return answers.predict_dislikes(inputs.activity(), inputs.calls(), cut)


def dislike_comment_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Group dislike comments into labeled themes per engine, with counts and representative examples."""
    return answers.dislike_comment_themes(Inputs(spark, folder).activity())


def impute_output_tokens(
    spark: SparkSession, folder: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate each model call's output token count to impute missing values."""
    return tokens.impute_output_tokens(Inputs(spark, folder).calls(), cut)


def forecast_daily_tokens(
    spark: SparkSession, folder: str, cut: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast daily token usage per model for the week starting at `cut`."""
    return tokens.forecast_daily_tokens(Inputs(spark, folder).calls(), cut)


def cluster_prompt_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster distinct chat prompts into twelve topics."""
    return prompts.cluster_prompt_topics(Inputs(spark, folder).activity())


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by activity mix."""
    return users.segment_users(Inputs(spark, folder).routed())


def predict_user_lapse(
    spark: SparkSession, folder: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each user's probability of churn: no activity in either product for the two weeks starting at `cut`."""
    return users.predict_user_lapse(Inputs(spark, folder).routed(), cut)


def recommend_agents(
    spark: SparkSession, folder: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five previously unvisited agents to each user."""
    return users.recommend_agents(page_views(Inputs(spark, folder).activity()), cut)
