"""Flatten UI events into a typed table and aggregate page views by page type and agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct

from promptmeter.catalog import UI_EVENT_METHOD
from promptmeter.functions import events, fields
from promptmeter.functions.fields import PAYLOAD
from promptmeter.operators.agents import latest_names
from promptmeter.operators.routing import filter_methods, payload_may_contain


def user_events(entries: DataFrame, event_type: str | None = None) -> DataFrame:
    """Return one row per UI event with page, search and feedback columns, optionally filtered by `event_type`."""
    ui_entries = filter_methods(entries, [UI_EVENT_METHOD])
    if event_type is not None:
        ui_entries = ui_entries.filter(
            payload_may_contain([event_type]) & events.is_event(event_type)
        )
    columns = {
        "timestamp": col("entry_time"),
        "userIamPrincipal": fields.principal(),
        "event_type": events.text("eventType"),
        "event_time": PAYLOAD.instant(events.path("eventTime")),
        "engine_id": PAYLOAD.resource_id("engines", events.path("engine")),
        "user_pseudo_id": events.text("userPseudoId"),
        "user_agent": events.text("userInfo.userAgent"),
        "page_type": events.text("agentspaceInfo.agentspacePageType"),
        "agent_id": events.visited_agent(),
        "search_query": events.text("searchInfo.searchQuery"),
        "search_offset": events.search_offset(),
        "attribution_token": events.text("attributionToken"),
        "documents": PAYLOAD.texts(events.path("documents"), "name"),
        "feedback_type": events.feedback_type(),
        "feedback_source": events.text("feedback.feedbackSource"),
        "model_version": events.text("feedback.llmModelVersion"),
        "reasons": PAYLOAD.texts(events.path("feedback.reasons")),
        "comment": events.text("feedback.comment"),
        "session_id": PAYLOAD.resource_id(
            "sessions", events.path("feedback.conversationInfo.session")
        ),
        "assist_token": events.feedback_answer_token(),
    }
    return ui_entries.select(*[expr.alias(name) for name, expr in columns.items()])


def page_views(entries: DataFrame) -> DataFrame:
    """Return `user_events` filtered to page views."""
    return user_events(entries, events.PAGE_VIEW)


def user_event_types(ui_events: DataFrame) -> DataFrame:
    """Count events by event type and feedback type, including unknown and null values."""
    return ui_events.groupBy("event_type", "feedback_type").count()


def page_visits(page_view_events: DataFrame) -> DataFrame:
    """Count page views and distinct visitors per page type."""
    return page_view_events.groupBy("page_type").agg(*_visit_count_aggs())


def agent_page_visits(
    page_view_events: DataFrame, directory: DataFrame | None = None
) -> DataFrame:
    """Count page views and distinct visitors per agent.

    `agent_name` is the agent's latest name in `directory`, falling back to its ID.
    """
    visits = (
        page_view_events.dropna(subset="agent_id")
        .groupBy("agent_id")
        .agg(*_visit_count_aggs())
    )
    name = col("agent_id")
    if directory is not None:
        visits = visits.join(
            latest_names(directory, ["agent_id"], "display_name", "update_time"),
            "agent_id",
            "left",
        )
        name = coalesce("display_name", name)
    return visits.select("agent_id", name.alias("agent_name"), "visits", "visitors")


def _visit_count_aggs() -> list[Column]:
    return [
        count("*").alias("visits"),
        count_distinct("userIamPrincipal").alias("visitors"),
    ]
