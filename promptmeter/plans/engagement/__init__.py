"""Reports on page views, searches and answer feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators import feedback, search, ui_events
from promptmeter.plans.inputs import Inputs


def ui_events_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten page views, search impressions and feedback into one typed table."""
    return ui_events.user_events(Inputs(spark, folder).activity())


def ui_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count UI events by event type and feedback type."""
    return ui_events.user_event_types(ui_events_flatten(spark, folder))


def page_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views and distinct visitors per page type."""
    return ui_events.page_visits(ui_events.page_views(Inputs(spark, folder).activity()))


def agent_page_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views and distinct visitors per agent, with names from the agent directory where available."""
    inputs = Inputs(spark, folder)
    return ui_events.agent_page_visits(
        ui_events.page_views(inputs.activity()), inputs.agent_directory()
    )


def rated_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Join each final like or dislike to the prompt and reply it rates."""
    return feedback.rated_answers(Inputs(spark, folder).activity())


def satisfaction_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare answer ratings across models."""
    inputs = Inputs(spark, folder)
    return feedback.satisfaction_by_model(inputs.activity(), inputs.calls())


def dislike_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize dislike reasons per engine."""
    return feedback.dislike_reasons(Inputs(spark, folder).activity())


def prompt_feedback_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily funnel from page view to prompt to answer rating."""
    return feedback.prompt_feedback_funnel(Inputs(spark, folder).activity())


def top_queries_per_engine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most frequent queries per engine, normalizing case and whitespace."""
    return search.top_queries_per_engine(Inputs(spark, folder).assistant())


def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often results were displayed, empty or paginated for each search query."""
    return search.search_outcomes(Inputs(spark, folder).activity())


def top_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents per data store by search impressions."""
    return search.top_documents(Inputs(spark, folder).activity())
