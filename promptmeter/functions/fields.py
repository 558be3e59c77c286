"""Column expressions that extract log entry fields from the parsed payload."""

from __future__ import annotations

from pyspark.sql import Column

from promptmeter.functions.documents import JsonDocument
from promptmeter.functions.text import last_segment, prompt_text

PAYLOAD = JsonDocument("payload")
METHOD_PATH = "logMetadata.methodName"


def method() -> Column:
    """Extract the API method name."""
    return PAYLOAD.text(METHOD_PATH)


def principal() -> Column:
    """Extract the IAM principal (user or service account) that made the call."""
    return PAYLOAD.text("userIamPrincipal")


def reply() -> Column:
    """Extract the service's reply text."""
    return PAYLOAD.text("serviceTextReply")


def trace_id() -> Column:
    """Extract the trace id, the join key between an entry and its spans."""
    return last_segment("trace")


def user_query() -> Column:
    """Extract the query for the activity view: the first prompt part, the search text or the UI event type."""
    return PAYLOAD.text(
        "request.query.parts[0].text", "request.query", "request.userEvent.eventType"
    )


def full_prompt() -> Column:
    """Extract the full prompt of a chat entry, concatenating multipart prompts."""
    return prompt_text(
        PAYLOAD.text("request.query.text"), PAYLOAD.texts("request.query.parts", "text")
    )


def engine() -> Column:
    """Extract the id of the engine (assistant app) that served the call."""
    return PAYLOAD.resource_id(
        "engines", "request.name", "request.parent", "logMetadata.name", "response.name"
    )


def session() -> Column:
    """Extract the session id of an answer, or of the answer that a vote refers to."""
    return PAYLOAD.resource_id(
        "sessions",
        "response.answer.name",
        "request.userEvent.feedback.conversationInfo.session",
    )


def answer_token() -> Column:
    """Extract the answer token, the join key between an answer and its votes."""
    return PAYLOAD.text("response.assistToken")


def agent() -> Column:
    """Extract the id of the agent created or updated by an admin call."""
    return PAYLOAD.resource_id("agents", "response.name", "request.agent.name")


def agent_name() -> Column:
    """Extract the agent display name set by an admin call."""
    return PAYLOAD.text("request.agent.displayName", "response.displayName")


def home_engine() -> Column:
    """Extract the engine id of a new agent. Unlike `engine`, this prefers `response.name` over `request.parent`."""
    return PAYLOAD.resource_id(
        "engines", "request.name", "response.name", "request.parent"
    )


def notebook() -> Column:
    """Extract the id of the notebook that the call refers to."""
    return PAYLOAD.resource_id("notebooks", "request.name", "response.name")
