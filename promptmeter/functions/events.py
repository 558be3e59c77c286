"""Column expressions that extract UI event fields from the parsed payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from promptmeter.catalog import UI_EVENT_METHOD
from promptmeter.functions.fields import PAYLOAD

# Event types and feedback types emitted by the UI.
PAGE_VIEW = "view-category-page"
SEARCH_DISPLAY = "search"
FEEDBACK = "add-feedback"
LIKE = "LIKE"
DISLIKE = "DISLIKE"


def path(field_name: str) -> str:
    """Return the payload path of an event field."""
    return f"request.userEvent.{field_name}"


def text(field_name: str) -> Column:
    """Extract a scalar event field as a string."""
    return PAYLOAD.text(path(field_name))


def is_event(event_type: str) -> Column:
    """Check whether the entry is a UI event of the given type."""
    return (col("method_name") == UI_EVENT_METHOD) & (text("eventType") == event_type)


def visited_agent() -> Column:
    """Extract the id of the agent whose page was viewed."""
    return text("agentspaceInfo.agentInfo.agentId")


def feedback_type() -> Column:
    """Extract the feedback type, such as like or dislike."""
    return text("feedback.feedbackType")


def feedback_answer_token() -> Column:
    """Extract the token of the answer that the feedback refers to."""
    return text("feedback.conversationInfo.assistToken")


def is_vote() -> Column:
    """Check whether the entry is a like or dislike with a non-null answer token."""
    return (
        is_event(FEEDBACK)
        & feedback_type().isin(LIKE, DISLIKE)
        & feedback_answer_token().isNotNull()
    )


def search_offset() -> Column:
    """Extract the pagination offset of the displayed search results."""
    return PAYLOAD.whole_number(path("searchInfo.offset"))
