"""Ordered session transcripts for usage audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from promptmeter.catalog import CHAT_METHODS, UI_EVENT_METHOD
from promptmeter.functions import events, fields
from promptmeter.functions.documents import evaluate_once
from promptmeter.functions.fields import PAYLOAD
from promptmeter.operators.routing import filter_methods
from promptmeter.scaling.ordered import with_window_columns

_PROMPT_METHODS = (*CHAT_METHODS, "AnswerQuery")
_UPLOAD_METHODS = ("AddContextFile", "UploadSessionFile")


def session_transcripts(entries: DataFrame) -> DataFrame:
    """Return each session's untruncated uploads, prompts, replies and votes with a 1-based chronological `position`.

    Messages without text are kept, redelivered messages are deduplicated, and entries without a session are dropped.
    Positions are computed in blocks, so this scales to sessions of any length.
    """
    method = col("method_name")
    prompt = coalesce(fields.full_prompt(), PAYLOAD.text("request.query"))
    message_array = (
        when(
            method.isin(*_PROMPT_METHODS),
            _build_message_array(prompt=prompt, reply=fields.reply()),
        )
        .when(
            method.isin(*_UPLOAD_METHODS),
            _build_message_array(upload=PAYLOAD.text("request.fileName")),
        )
        .when(events.is_vote(), _build_message_array(vote=events.feedback_type()))
    )
    session_id = coalesce(
        fields.session(), PAYLOAD.resource_id("sessions", "request.name")
    )
    messages = (
        filter_methods(entries, [*_PROMPT_METHODS, *_UPLOAD_METHODS, UI_EVENT_METHOD])
        .withColumn("session_id", evaluate_once(session_id))
        .dropna(subset="session_id")
        .select(
            "session_id",
            "entry_time",
            "insert_id",
            fields.principal().alias("principal"),
            message_array.alias("said"),
        )
        .selectExpr("* EXCEPT (said)", "inline(said)", "1 AS messages")
        .distinct()
    )
    sort_keys = ["entry_time", "insert_id", "kind", "text", "principal"]
    numbered = with_window_columns(
        messages, ["session_id"], sort_keys, running={"position": "messages"}
    )
    return numbered.select(
        "session_id", "position", "kind", "text", "principal", "entry_time", "insert_id"
    )


def _build_message_array(**text_by_kind: Column) -> Column:
    return array(
        *[
            struct(lit(kind).alias("kind"), text.alias("text"))
            for kind, text in text_by_kind.items()
        ]
    )
