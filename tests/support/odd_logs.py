"""Generate tables from small pools of edge-case values, so that nulls, ties and boundary cases often coincide.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

import json
from datetime import timedelta, timezone
from random import Random

from promptmeter.catalog import ASSISTANT_METHODS, DEFAULT_ROUTES, NOTEBOOK_METHODS
from tests.support.logs import (
    LOG_NAME,
    archive_line,
    timestamp_at,
    make_model_call,
    lowercase_keys,
    raw_entry,
    make_span,
)

_DAYS = (-45, 13, 20, 21, 22, 27, 28, 29, 35, 36)
_SECONDS = (0, 30, 60, 1800, 3600.000001, 43_200, 86_370, 86_399.999999)
_TIMES = [
    timestamp_at(days=day, seconds=second) for day in _DAYS for second in _SECONDS
] + [None] * 5
_USERS = ["ann@a.example"] * 4 + [
    "Ann@a.example",
    "ann@b.example",
    "x@y@c.example",
    "@d",
    "é",
    "",
    None,
]
_USERS += ["Anonymous / Service", 7, {"email": "nested"}]
_TEXTS = [
    "budget plan",
    " Budget\tPLAN\n",
    "ΟΔΟΣ",
    "İzmir",
    "😕",
    "￿",
    "",
    " ",
    '{"a":1}',
    "{draft}",
    "[x]",
    None,
    42,
]
_ENGINES = [f"projects/p/engines/e{n}" for n in (1, 1, 1, 2, 3)] + [
    "projects/p",
    "projects/p/engines/",
]
_TRACE_IDS = (
    [f"projects/p/traces/t{n}" for n in range(24)]
    + ["t1"] * 8
    + ["projects/p/traces/t2/", "", None]
)
_TOKENS = [f"token-{n}" for n in range(25)] + ["", None]
_NAMES = ["Alpha", "Beta", "alpha", "", None]
_TOKEN_COUNTS = [
    "120",
    "7",
    4000,
    "15000",
    30_000,
    "0",
    "-90",
    "007",
    12.0,
    "12.5",
    "n/a",
    "",
    " 5",
    "9" * 20,
    None,
    [1],
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "42",
    "timeout",
    '{"logMetadata":{"methodName":"Search"',
    "{}",
    '{"a":{"b":[[1],[]]}}',
]
_MALFORMED_PAYLOADS += [
    '{"logMetadata":{"methodName":"Search"}} junk',
    ' {"logMetadata":\n{"methodName":"\\u0053earch"}} ',
]
_METHODS = [
    *ASSISTANT_METHODS,
    *NOTEBOOK_METHODS * 2,
    "ListSessions",
    "Search ",
    "streamassist",
    None,
]
_METHODS += (
    ["WriteUserEvent"] * 22
    + ["StreamAssist"] * 5
    + ["Assist", "Search", "SetIamPolicy", "UpdateAgent"] * 2
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for the input tables, keyed by table name."""
    rng = Random(seed)
    entries = _add_duplicates(
        rng, [_random_log_entry(rng, index) for index in range(900)]
    )
    parseable_entries = [
        entry for entry in entries if entry["json_payload"] not in _MALFORMED_PAYLOADS
    ]
    agent_rows = [
        {
            "agent_id": f"a{n % 3}",
            "display_name": rng.choice(_NAMES),
            "update_time": rng.choice(_TIMES[-7:]),
        }
        for n in range(12)
    ]
    return {
        "log_entries": entries,
        "trace_spans": _add_duplicates(
            rng, [_random_span(rng, index) for index in range(700)]
        ),
        "archive_lines": _random_archive_lines(rng, parseable_entries[:150]),
        "shard_rows": _add_duplicates(
            rng, [_random_shard_row(rng, entry) for entry in entries[60:300]]
        ),
        "stream_assist_rows": _add_duplicates(
            rng, [_random_typed_chat_row(rng, index) for index in range(60)]
        ),
        "legacy_search_rows": _add_duplicates(
            rng, [_random_legacy_search_row(rng, index) for index in range(20)]
        ),
        "agent_directory": agent_rows,
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _random_list_or_invalid(rng: Random, make_item):
    """Return a short list, or occasionally a non-list value."""
    return rng.choice(
        [[make_item() for _ in range(rng.randrange(4))]] * 6 + [None, "text"]
    )


def _random_log_entry(rng: Random, index: int) -> dict:
    payload = _random_payload(rng, rng.choice(_METHODS))
    case_variant = rng.choice(
        [payload] * 5
        + [lowercase_keys(payload), {**payload, "useriamprincipal": rng.choice(_USERS)}]
    )
    text = (
        rng.choice(_MALFORMED_PAYLOADS)
        if index % 20 == 0
        else json.dumps(case_variant, ensure_ascii=index % 2 == 0)
    )
    time = rng.choice(_TIMES)
    lag = timedelta(seconds=rng.choice([-2, 0, 1, 5, 120, 120.000001, 900_000]))
    log_name = rng.choice([LOG_NAME] * 30 + [LOG_NAME.lower(), None])
    columns = {
        "insert_id": f"e{index % 880}",
        "log_name": log_name,
        "trace": rng.choice(_TRACE_IDS),
    }
    return raw_entry(
        text,
        time,
        receive_time=max((time or timestamp_at()) + lag, timestamp_at(days=14)),
        **columns,
    )


def _random_payload(rng: Random, method: str | None) -> dict:
    choice = rng.choice
    payload = {
        "logMetadata": {
            "methodName": method,
            "serviceLabel": choice(["s", True, None]),
            "name": choice([*_ENGINES, None]),
        },
        "userIamPrincipal": choice(_USERS),
        "request": _random_request(rng, method),
        "response": choice([_random_response(rng)] * 8 + [None, "done"]),
        "serviceTextReply": choice(_TEXTS),
    }
    return {key: value for key, value in payload.items() if rng.random() < 0.97}


def _random_request(rng: Random, method: str | None) -> dict:
    choice = rng.choice
    if method == "WriteUserEvent":
        return {"userEvent": _random_user_event(rng)}
    if method in NOTEBOOK_METHODS:
        return {
            "name": _random_notebook_name(rng),
            "userQuery": choice(_TEXTS),
            "names": _random_list_or_invalid(rng, lambda: _random_notebook_name(rng)),
            "grants": _random_list_or_invalid(
                rng, lambda: choice([{"email": choice(_USERS)}] * 5 + [None, "ann"])
            ),
        }
    parts = _random_list_or_invalid(
        rng,
        lambda: choice(
            [{"text": choice(_TEXTS)}] * 5 + [{"text": {"a": 1}}, {}, "bare"]
        ),
    )
    bindings = _random_list_or_invalid(
        rng,
        lambda: {
            "role": choice(_NAMES),
            "members": _random_list_or_invalid(rng, lambda: choice(_USERS)),
        },
    )
    return {
        choice(["name", "name", "parent", "servingConfig"]): choice(_ENGINES),
        "query": choice(
            [
                choice(_TEXTS),
                {"text": choice(_TEXTS), "parts": parts},
                {"parts": parts},
                ["listed"],
            ]
        ),
        "agent": {
            "displayName": choice(_NAMES),
            "name": f"p/agents/a{rng.randrange(4)}",
        },
        "policy": {"bindings": bindings},
    }


def _random_notebook_name(rng: Random) -> str | None:
    return rng.choice(
        [f"projects/p/notebooks/n{n}" for n in range(5)] + ["projects/p", None]
    )


def _random_response(rng: Random) -> dict:
    choice = rng.choice
    answer_name = f"{choice(_ENGINES)}/sessions/c{rng.randrange(6)}/{choice(['assistAnswers', 'answers'])}/{choice('xyz')}"
    return {
        "name": choice(
            [
                f"{choice(_ENGINES)}/agents/a{rng.randrange(4)}",
                _random_notebook_name(rng),
                None,
            ]
        ),
        "displayName": choice(_NAMES),
        "answer": choice([{"name": answer_name}, None]),
        "assistToken": choice(_TOKENS),
        "attributionToken": choice(_TOKENS),
    }


def _random_user_event(rng: Random) -> dict:
    choice = rng.choice
    documents = [
        {"name": f"p/{store}/documents/{n}"}
        for store in ("dataStores/d1", "other")
        for n in range(13)
    ]
    return {
        "eventType": choice(
            ["view-category-page", "add-feedback", "search"] * 4 + ["Search", None]
        ),
        "eventTime": choice(
            [
                "2025-03-03T01:02:03.123456789-02:00",
                "2025-03-03t01:02:03z",
                "2025-02-30T00:00:00Z",
                "2025",
            ]
        ),
        "engine": choice(_ENGINES),
        "userPseudoId": choice(
            [f"device-{rng.randrange(400)}"] * 3 + ["", None] * 9 + ["é"]
        ),
        "agentspaceInfo": {
            "agentspacePageType": choice(["home", "agent", "Home", "", None]),
            "agentInfo": choice([{"agentId": f"a{rng.randrange(9)}"}, None]),
        },
        "attributionToken": choice(_TOKENS),
        "searchInfo": {
            "searchQuery": choice(_TEXTS),
            "offset": choice([0, 0, 0, 10, "20", -1, 2.5, None]),
        },
        "documents": _random_list_or_invalid(
            rng, lambda: choice([*documents, {"uri": "u"}, None])
        ),
        "feedback": {
            "feedbackType": choice(["LIKE", "DISLIKE", "DISLIKE", "like", None]),
            "reasons": _random_list_or_invalid(rng, lambda: choice(_NAMES)),
            "comment": choice(_TEXTS),
            "conversationInfo": {
                "session": f"p/sessions/c{rng.randrange(8)}",
                "assistToken": choice([*_TOKENS, "lost"]),
            },
        },
    }


def _random_span(rng: Random, index: int) -> dict:
    choice = rng.choice
    # The first 240 spans share one trace, whose parent links include chains, cycles and dangling references.
    trace_id = "t1" if index < 240 else f"t{index // 16 - 13}"
    parent_id = choice(
        [f"s{index - 1}"] * 14
        + [f"s{index - 5}", f"s{index + 2}", f"s{index}", "lost", None]
    )
    if index % 3 == 0:
        return make_span(
            f"s{index}",
            parent_id,
            choice(["invoke_agent planner"] * 3 + ["Invoke_agent", None]),
            trace_id,
        )
    start = choice(_TIMES)
    model = choice(["m1", "m1", "m2", "m3", "m4", "default-model", "", None])
    span = make_model_call(
        choice(_TOKEN_COUNTS),
        choice(_TOKEN_COUNTS),
        start,
        trace_id,
        model,
        choice(["c1", "c1", "c2", "c9", "", None]),
    )
    return span | {
        "span_id": f"s{index}",
        "parent_span_id": parent_id,
        "span_name": choice(
            ["generate_content m"] * 9
            + ["generate-content", "generatecontent", "Generate_content"]
        ),
        "end_time": start
        and choice(
            [start + timedelta(seconds=choice([-1, 0, 0.5, 2, 7]))] * 9 + [None]
        ),
        "json_attributes": choice(
            [span["json_attributes"]] * 20 + [span["json_attributes"][:-1], None]
        ),
    }


def _random_archive_lines(rng: Random, entries: list[dict]) -> list[dict]:
    lines = [
        "",
        "  ",
        "\t",
        "42",
        "[]",
        "export restarted",
        '{"insertId":"cut',
        "{}",
        '{"a":1}{"b":2}',
    ]
    for entry in _add_duplicates(rng, entries):
        local_time = (
            entry["entry_time"]
            and entry["entry_time"]
            .astimezone(timezone(timedelta(hours=-8)))
            .isoformat()
        )
        overrides = [
            {},
            {},
            {"timestamp": local_time, "severity": "INFO"},
            {"insertId": f"new-{rng.randrange(2)}"},
        ] * 3
        overrides += [
            {"insertId": None},
            {"jsonPayload": None},
            {"timestamp": "pending"},
            {"timestamp": {"seconds": 1}},
        ]
        lines.append(archive_line(entry, **rng.choice(overrides)))
    paths = [
        "2025/03/03/000000_S0.json",
        "2025/03/03/late + more%20.json",
        "2025/03/04/000000_S0.json",
        "2025/04/x.json",
    ]
    return [
        {"file_path": rng.choice(paths), "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]


def _random_shard_row(rng: Random, entry: dict) -> dict:
    dataset = rng.choice(
        [route.dataset_name for route in DEFAULT_ROUTES[:-1]] + ["unrouted"]
    )
    shard = rng.choice(
        ["activity_20250303"] * 5 + ["activity", "export_errors_20250303"]
    )
    return {**entry, "dataset_name": dataset, "shard_name": shard}


def _random_string(rng: Random, pool: list) -> str | None:
    return rng.choice(
        [value for value in pool if value is None or isinstance(value, str)]
    )


def _random_typed_chat_row(rng: Random, index: int) -> dict:
    choice = rng.choice
    parts = [
        choice([{"text": _random_string(rng, _TEXTS)}, None])
        for _ in range(rng.randrange(4))
    ]
    query = choice(
        [
            {"text": _random_string(rng, _TEXTS)},
            {"parts": parts},
            {"parts": parts},
            None,
        ]
    )
    payload = {
        "logmetadata": choice(
            [{"methodname": "StreamAssist", "name": choice(_ENGINES)}, None]
        ),
        "useriamprincipal": _random_string(rng, _USERS),
        "request": {"name": choice(_ENGINES), "query": query},
        "response": choice([{"assisttoken": choice(_TOKENS)}, None]),
    }
    envelope = {
        "insert_id": f"c{index}",
        "shard_name": "activity_20250303",
        "entry_time": choice(_TIMES),
    }
    return {
        **envelope,
        "trace": choice(_TRACE_IDS),
        "payload": choice([payload] * 9 + [None]),
    }


def _random_legacy_search_row(rng: Random, index: int) -> dict:
    payload = {
        "logmetadata": {"methodname": "Search"},
        "request": {"query": _random_string(rng, _TEXTS), "pagesize": 10.0},
        "response": {
            "attributiontoken": rng.choice(_TOKENS),
            "results": [{"id": "r"}, None],
        },
    }
    return {
        "insert_id": f"l{index}",
        "entry_time": rng.choice(_TIMES),
        "payload": rng.choice([payload, payload, None]),
    }
