"""Builders for log entries, spans and archive lines. All users, prompts and tokens are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from promptmeter.catalog import DEFAULT_ROUTES, activity_log_name

LOG_NAME = activity_log_name("demo-corp")
MONDAY = datetime(2025, 3, 3, tzinfo=UTC)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_id_counter = count()


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, _TEXT)


_COMMON_PAYLOAD_FIELDS = {
    "logmetadata": pa.struct(
        _string_fields("methodname", "servicelabel", "servicename", "name")
    ),
    "useriamprincipal": _TEXT,
}
_CHAT_QUERY = pa.struct(
    {"text": _TEXT, "parts": pa.list_(pa.struct(_string_fields("text", "mimetype")))}
)
_CHAT_PAYLOAD = {
    **_COMMON_PAYLOAD_FIELDS,
    "request": pa.struct({"name": _TEXT, "query": _CHAT_QUERY}),
    "response": pa.struct(
        {"answer": pa.struct(_string_fields("name")), "assisttoken": _TEXT}
    ),
    "servicetextreply": _TEXT,
}
_SEARCH_PAYLOAD = {
    **_COMMON_PAYLOAD_FIELDS,
    "request": pa.struct(
        {**_string_fields("query", "servingconfig"), "pagesize": pa.float64()}
    ),
    "response": pa.struct(
        {
            "attributiontoken": _TEXT,
            "results": pa.list_(pa.struct(_string_fields("id"))),
        }
    ),
}
_SCHEMAS = {
    "log_entries": {
        **_string_fields("insert_id", "log_name"),
        "entry_time": _TIME,
        "receive_time": _TIME,
        **_string_fields("trace", "json_payload"),
    },
    "trace_spans": {
        **_string_fields("span_id", "trace_id", "parent_span_id", "span_name"),
        "start_time": _TIME,
        "end_time": _TIME,
        "json_attributes": _TEXT,
    },
    "archive_lines": {"file_path": _TEXT, "line_no": pa.int64(), "line_text": _TEXT},
    "shard_rows": {
        **_string_fields(
            "insert_id", "dataset_name", "shard_name", "trace", "json_payload"
        ),
        "entry_time": _TIME,
    },
    "stream_assist_rows": {
        **_string_fields("insert_id", "shard_name", "trace"),
        "entry_time": _TIME,
        "payload": pa.struct(_CHAT_PAYLOAD),
    },
    "legacy_search_rows": {
        "insert_id": _TEXT,
        "entry_time": _TIME,
        "payload": pa.struct(_SEARCH_PAYLOAD),
    },
    "agent_directory": {
        **_string_fields("agent_id", "engine_id", "display_name"),
        "update_time": _TIME,
    },
    "method_routes": _string_fields("method_name", "product", "dataset_name"),
}


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Append one Parquet file to each table in `rows`. Create other missing tables empty or with default routes."""
    for name, fields in _SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            default_rows = (
                [route._asdict() for route in DEFAULT_ROUTES]
                if name == "method_routes"
                else []
            )
            table = pa.Table.from_pylist(
                rows.get(name, default_rows), pa.schema(fields)
            )
            # Write to a temporary name and rename atomically so a running stream never reads a partial file.
            pq.write_table(table, table_dir / "_arriving")
            (table_dir / "_arriving").rename(
                table_dir / f"part-{next(_id_counter)}.parquet"
            )
    return str(folder)


def timestamp_at(**offset: float) -> datetime:
    """Return `MONDAY` (midnight UTC) plus `offset`, given as `timedelta` keyword arguments."""
    return MONDAY + timedelta(**offset)


def lowercase_keys(value):
    """Recursively lowercase payload keys to match the warehouse's field names."""
    if isinstance(value, dict):
        return {key.lower(): lowercase_keys(item) for key, item in value.items()}
    return (
        [lowercase_keys(item) for item in value] if isinstance(value, list) else value
    )


def payload(
    method: str | None, user: str | None = "ann@example.com", **members
) -> dict:
    """Build a payload with camelCase keys."""
    return {"logMetadata": {"methodName": method}, "userIamPrincipal": user, **members}


def raw_entry(text: str | None, time: datetime | None = MONDAY, **columns) -> dict:
    """Build a log entry with `text` as its raw payload."""
    envelope = {
        "insert_id": f"id-{next(_id_counter)}",
        "log_name": LOG_NAME,
        "entry_time": time,
        "receive_time": time or MONDAY,
    }
    return {**envelope, "trace": None, "json_payload": text, **columns}


def make_entry(
    method: str,
    time: datetime | None = MONDAY,
    user="ann@example.com",
    trace=None,
    **members,
) -> dict:
    """Build a log entry whose JSON payload includes the fields in `members`."""
    return raw_entry(json.dumps(payload(method, user, **members)), time, trace=trace)


def chat(
    query,
    time=MONDAY,
    user="ann@example.com",
    trace=None,
    engine="e1",
    token=None,
    method="StreamAssist",
) -> dict:
    """Build a log entry for a prompt and its response. A string `query` is wrapped in a single part."""
    query = {"parts": [{"text": query}]} if isinstance(query, str) else query
    request = {
        "name": f"projects/p/engines/{engine}/assistants/default",
        "query": query,
    }
    return make_entry(
        method,
        time,
        user,
        trace,
        request=request,
        response={"assistToken": token},
        serviceTextReply="reply",
    )


def make_agent_name_entry(
    name: str | None, time=MONDAY, engine="e1", agent="a1", method="CreateAgent"
) -> dict:
    """Build a log entry for an agent creation or update."""
    parent = f"projects/p/engines/{engine}"
    request = {"parent": parent, "agent": {"displayName": name}}
    return make_entry(
        method, time, request=request, response={"name": f"{parent}/agents/{agent}"}
    )


def make_ui_event(
    event_type: str, time=MONDAY, user="ann@example.com", **members
) -> dict:
    """Build a log entry for a UI event with the fields in `members`."""
    return make_entry(
        "WriteUserEvent",
        time,
        user,
        request={"userEvent": {"eventType": event_type, **members}},
    )


def make_page_view(
    page_type: str, time=MONDAY, user="ann@example.com", agent: str | None = None
) -> dict:
    """Build a page view event."""
    info = {"agentspacePageType": page_type, "agentInfo": {"agentId": agent}}
    return make_ui_event("view-category-page", time, user, agentspaceInfo=info)


def make_vote(
    feedback_type: str,
    token: str,
    time=MONDAY,
    comment: str | None = None,
    engine: str | None = "e1",
) -> dict:
    """Build a like or dislike feedback event for the answer identified by `token`."""
    feedback = {
        "feedbackType": feedback_type,
        "comment": comment,
        "conversationInfo": {"assistToken": token},
    }
    return make_ui_event(
        "add-feedback",
        time,
        feedback=feedback,
        engine=engine and f"projects/p/engines/{engine}",
    )


def make_span(
    span_id: str,
    parent_id: str | None = None,
    name: str | None = "execute_tool",
    trace="t1",
    **columns,
) -> dict:
    """Build a trace span that is not a model call."""
    ids = {"span_id": span_id, "trace_id": trace, "parent_span_id": parent_id}
    return {
        **ids,
        "span_name": name,
        "start_time": MONDAY,
        "end_time": MONDAY,
        "json_attributes": "{}",
        **columns,
    }


def make_model_call(
    input_tokens="1",
    output_tokens="1",
    time=MONDAY,
    trace="t1",
    model="m1",
    conversation="c1",
    **columns,
) -> dict:
    """Build a model call span with the given token counts."""
    attributes = {
        "gen_ai.conversation.id": conversation,
        "gen_ai.request.model": model,
        "gen_ai.usage.input_tokens": input_tokens,
        "gen_ai.usage.output_tokens": output_tokens,
    }
    call_fields = {
        "start_time": time,
        "end_time": time,
        "json_attributes": json.dumps(attributes),
    }
    return {
        **make_span(f"span-{next(_id_counter)}", None, "generate_content", trace),
        **call_fields,
        **columns,
    }


def archive_line(logged: dict, **members) -> str:
    """Serialize a log entry as a JSON line in the archive format."""
    record = {
        "insertId": logged["insert_id"],
        "logName": logged["log_name"],
        "timestamp": logged["entry_time"] and logged["entry_time"].isoformat(),
        "trace": logged["trace"],
        "jsonPayload": json.loads(logged["json_payload"]),
    }
    return json.dumps({**record, **members})
