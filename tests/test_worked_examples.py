"""Report tests using small synthetic datasets and hand-calculated expected results."""

from datetime import date

import pytest

from promptmeter.operators.costs import Rate
from promptmeter.plans.registry import JOBS
from tests.support.compare import sorted_rows
from tests.support.logs import (
    archive_line,
    timestamp_at,
    make_model_call,
    chat,
    make_entry,
    make_page_view,
    make_span,
    make_ui_event,
    make_vote,
    write_tables,
)

ANN, BOB = "ann@example.com", "bob@partner.test"
MON, TUE = date(2025, 3, 3), date(2025, 3, 4)


@pytest.fixture
def report(spark, deliver):
    """Return a function that runs a job on the given tables and returns its sorted rows."""
    return lambda name, **tables: sorted_rows(JOBS[name](spark, deliver(**tables)))


@pytest.fixture(scope="module")
def spending(tmp_path_factory) -> str:
    """Write the token usage test tables and return their directory.

    Trace t1 is a StreamAssist chat with a duplicate call, t2 is an Assist chat, t3 has no user,
    and t4 has no log entry.
    """
    duplicate_call = make_model_call(
        10, 5, span_id="a", end_time=timestamp_at(seconds=1)
    )
    spans = [
        duplicate_call,
        duplicate_call,
        make_model_call(
            20,
            None,
            timestamp_at(seconds=2),
            model="m2",
            span_id="b",
            end_time=timestamp_at(seconds=4),
        ),
        make_model_call(
            4,
            1,
            timestamp_at(seconds=3),
            "t2",
            span_id="c",
            end_time=timestamp_at(seconds=6),
        ),
        make_model_call(
            "junk", 7, timestamp_at(days=1), "t3", conversation="c2", span_id="d"
        ),
        make_model_call(
            3, 0, timestamp_at(days=1), "t4", None, None, span_id="e", end_time=None
        ),
    ]
    entries = [
        chat("first", trace="t1"),
        chat("second", timestamp_at(seconds=1), BOB, "t1"),
        chat("plain", user=BOB, trace="t2", engine="e2", method="Assist"),
        chat("nobody", user=None, trace="t3"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("spending"), log_entries=entries, trace_spans=spans
    )


EXPECTED_TOKEN_USAGE = {
    "token_attribution_gaps": [
        (MON, "attributed", 3, 50),
        (MON, "other_method", 1, 5),
        (TUE, "no_entry", 1, 3),
        (TUE, "no_principal", 1, 7),
    ],
    "tokens_per_prompt": [
        ("t1", ANN, "first", "e1", 2, 2, 30, 5, timestamp_at()),
        ("t2", BOB, "plain", "e2", 1, 1, 4, 1, timestamp_at(seconds=3)),
    ],
    "tokens_by_user_model": [
        (None, None, 1, 3, 0),
        (None, "m1", 2, 4, 8),
        (ANN, "m1", 2, 20, 10),
        (ANN, "m2", 1, 20, 0),
    ],
    "tokens_by_engine_day": [
        (MON, "e1", 2, 35, 1, 0.875, 35),
        (MON, "e2", 1, 5, 1, 0.125, 5),
        (TUE, None, 2, 10, 0, 1.0, 10),
    ],
    "conversation_token_growth": [
        ("c1", 1, "t1", "a", 10, None, 15),
        ("c1", 2, "t1", "b", 20, 10, 35),
        ("c1", 3, "t2", "c", 4, -16, 40),
        ("c2", 1, "t3", "d", None, None, 7),
    ],
    "model_latency": [
        ("m1", MON, 3, 10**6, 3 * 10**6, 3 * 10**6, 13 / 4),
        ("m2", MON, 1, *[2 * 10**6] * 3, None),
    ],
    "model_call_quality": [(MON, 4, 1, 0, 1, 0, 20), (TUE, 2, 0, 1, 0, 1, 7)],
    "user_leaderboard": [
        ("Anonymous / Service", "Anonymous / Service", 1, 2, 0.75),
        (ANN, "ann", 1, 3, 1.0),
        (BOB, "bob", 2, 1, 0.5),
    ],
    "user_usage_profile": [
        (ANN, 1, 0, 0, 1, 1, timestamp_at(), timestamp_at(), 50, "StreamAssist"),
        (BOB, 2, 0, 0, 2, 1, timestamp_at(), timestamp_at(seconds=1), 0, "Assist"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_TOKEN_USAGE)
def test_token_usage_report_matches_expected_rows(spark, spending, name):
    assert sorted_rows(JOBS[name](spark, spending)) == EXPECTED_TOKEN_USAGE[name]


def test_grouping_level_distinguishes_subtotals_from_null_groups(spark, spending):
    assert sorted_rows(
        JOBS["token_subtotals"](spark, spending).filter("level IN (0, 5, 7)")
    ) == [
        (0, MON, None, None, 1, 3, 0),
        (0, MON, None, "m1", 2, 12, 0),
        (0, MON, "example.com", "m1", 2, 30, 1),
        (0, MON, "example.com", "m2", 1, 20, 1),
        (5, None, None, None, 3, 15, 0),
        (5, None, "example.com", None, 3, 50, 1),
        (7, None, None, None, 6, 65, 1),
    ]


def test_cost_uses_rate_effective_on_call_date(spark, spending):
    rates = [Rate("m1", TUE, 0, 1e6), Rate("m1", MON, 1e5, 2e5), Rate("m2", TUE, 9, 9)]
    assert sorted_rows(
        JOBS["token_cost_statement"](spark, spending, rates).drop("month")
    ) == [
        (None, None, 1, 3, 1, 3, None),
        (None, "m1", 1, 7, 0, 0, 7.0),
        ("e1", "m1", 1, 15, 0, 0, 2.0),
        ("e1", "m2", 1, 20, 1, 20, None),
        ("e2", "m1", 1, 5, 0, 0, 0.6),
    ]
    with pytest.raises(ValueError, match="two rates"):
        JOBS["token_cost_statement"](spark, spending, [*rates, Rate("m1", MON, 1, 1)])


def test_span_self_time_handles_overlapping_and_overrunning_children(report):
    def make_timed_span(span_id, parent_id, name, start_us, end_us):
        return make_span(
            span_id,
            parent_id,
            name,
            start_time=timestamp_at(microseconds=start_us),
            end_time=timestamp_at(microseconds=end_us),
        )

    tool_spans = [
        make_timed_span("b", "a", "tool", 10, 40),
        make_timed_span("c", "a", "tool", 30, 50),
        make_timed_span("d", "a", "tool", 90, 190),
    ]
    spans = [
        make_timed_span("a", "a", "agent", 0, 100),
        *tool_spans,
        *tool_spans,
        make_timed_span("e", "a", "backwards", 80, 60),
    ]
    assert report("trace_time_breakdown", trace_spans=spans) == [
        (MON, "agent", 1, 100, 50, 50, 0.25),
        (MON, "tool", 3, 150, 150, 100, 0.75),
    ]


def test_session_summaries_transcripts_and_daily_counts(report):
    def make_assist_entry(prompt, time, user, answer_id):
        response = {"answer": {"name": f"e/sessions/s1/assistAnswers/{answer_id}"}}
        return make_entry(
            "Assist", time, user, request={"query": {"text": prompt}}, response=response
        )

    conversation_info = {"session": "e/sessions/s1", "assistToken": "t"}
    dislike = make_ui_event(
        "add-feedback",
        timestamp_at(days=2),
        feedback={"feedbackType": "DISLIKE", "conversationInfo": conversation_info},
    )
    upload = make_entry(
        "AddContextFile",
        None,
        request={"name": "e/sessions/s1", "fileName": "plan.pdf"},
    )
    entries = [
        make_assist_entry("later", timestamp_at(hours=1), BOB, 2),
        make_assist_entry("opening", timestamp_at(), ANN, 1),
        dislike,
        dislike,
        upload,
    ]
    summaries = report(
        "session_summaries",
        log_entries=entries,
        trace_spans=[make_model_call(2, 3, conversation="s1")] * 2,
    )
    assert summaries == [
        ("s1", 4, 2, 2, timestamp_at(), timestamp_at(days=2), "opening", 2, 5)
    ]
    assert [row[1:4] for row in report("session_transcripts")] == [
        (1, "upload", "plan.pdf"),
        (2, "prompt", "opening"),
        (3, "reply", None),
        (4, "prompt", "later"),
        (5, "reply", None),
        (6, "vote", "DISLIKE"),
    ]
    daily_counts = report(
        "daily_sessions_last_30_days",
        log_entries=[
            make_entry("Search", timestamp_at(days=day)) for day in (-27, -28)
        ],
    )
    assert len(daily_counts) == 30 and daily_counts[:2] == [
        (date(2025, 2, 4), 1, 0, 1),
        (date(2025, 2, 5), 0, 0, 0),
    ]
    assert daily_counts[-3:] == [
        (MON, 2, 1, 2),
        (TUE, 0, 0, 0),
        (date(2025, 3, 5), 2, 1, 1),
    ]


def test_weekly_retention_counts_users_returning_after_inactive_week(report):
    entries = [
        make_entry("Search"),
        make_entry("Search", timestamp_at(days=6), BOB),
        make_entry("Search", timestamp_at(days=14), BOB),
    ]
    assert report(
        "weekly_retention",
        log_entries=[*entries, make_entry("GetNotebook", timestamp_at(days=7))],
    ) == [
        ("assistant", MON, 0, 2, 2, 1.0),
        ("assistant", MON, 1, 2, 0, 0.0),
        ("assistant", MON, 2, 2, 1, 0.5),
        ("notebook", date(2025, 3, 10), 0, 1, 1, 1.0),
        ("notebook", date(2025, 3, 10), 1, 1, 0, 0.0),
    ]


def test_flattens_all_ui_event_fields(report):
    event = make_ui_event(
        "search",
        eventTime="2025-03-03T02:00:00+01:00",
        engine="p/engines/e1",
        userPseudoId="browser",
        userInfo={"userAgent": "agent/1"},
        agentspaceInfo={"agentspacePageType": "home", "agentInfo": {"agentId": "a1"}},
        searchInfo={"searchQuery": "budget", "offset": "10"},
        attributionToken="s",
        documents=[{"name": "d"}, {}],
        feedback={
            "feedbackType": "LIKE",
            "feedbackSource": "web",
            "llmModelVersion": "v2",
            "reasons": [],
            "comment": "fine",
            "conversationInfo": {"session": "e/sessions/s1", "assistToken": "t"},
        },
    )
    assert report("ui_events_flatten", log_entries=[event, make_entry("Search")]) == [
        (
            timestamp_at(),
            ANN,
            "search",
            timestamp_at(hours=1),
            "e1",
            "browser",
            "agent/1",
            "home",
            "a1",
            "budget",
            10,
            "s",
            ["d", None],
        )
        + ("LIKE", "web", "v2", [], "fine", "s1", "t")
    ]


def test_counts_ui_events_by_type_and_visits_by_page_and_agent(report):
    page_views = [
        make_page_view("agent", user=user, agent="a1") for user in (ANN, ANN, None)
    ] + [make_page_view(None, agent="a2")]
    other_events = [
        make_vote("LIKE", "t"),
        make_ui_event("search", agentspaceInfo={"agentspacePageType": "agent"}),
    ]
    versions = [("Old", None), ("New", timestamp_at()), (None, timestamp_at(days=1))]
    directory = [
        {"agent_id": "a1", "display_name": name, "update_time": time}
        for name, time in versions
    ]
    event_type_counts = report(
        "ui_event_types",
        log_entries=page_views + other_events,
        agent_directory=directory,
    )
    assert event_type_counts == [
        ("add-feedback", "LIKE", 1),
        ("search", None, 1),
        ("view-category-page", None, 4),
    ]
    assert report("page_visits") == [(None, 1, 1), ("agent", 3, 1)]
    assert report("agent_page_visits") == [("a1", "New", 3, 1), ("a2", "a2", 1, 1)]


def test_latest_vote_is_attributed_to_last_model_call_in_answer_trace(report):
    # Token x has two answers with the same timestamp. The smaller payload, on trace t2, breaks the tie.
    answers = [chat("b", trace="t1", token="x"), chat("a", trace="t2", token="x")]
    answers += [
        chat("q", trace="t2", token="y"),
        chat("q", trace="t2", token="z"),
        chat("q", token="untraced"),
    ]
    votes = [
        make_vote("LIKE", "x"),
        make_vote("DISLIKE", "x", timestamp_at(hours=1)),
        make_vote("LIKE", "y"),
        make_vote("LIKE", "unanswered"),
    ]
    calls = [
        make_model_call(model="other"),
        make_model_call(trace="t2", model="planner"),
        make_model_call(time=timestamp_at(seconds=1), trace="t2"),
    ]
    satisfaction_rows = report(
        "satisfaction_by_model", log_entries=answers + votes, trace_spans=calls
    )
    assert satisfaction_rows == [(None, 1, 0, 0, None), ("m1", 3, 1, 1, 0.5)]


def test_counts_each_answer_once_per_dislike_reason(report):
    def make_dislike(token, *reasons):
        feedback = {
            "feedbackType": "DISLIKE",
            "reasons": reasons,
            "conversationInfo": {"assistToken": token},
        }
        return make_ui_event("add-feedback", engine="p/engines/e1", feedback=feedback)

    votes = [
        make_dislike("x", "slow", "wrong"),
        make_dislike("x", "slow"),
        make_dislike("y", None),
        make_vote("LIKE", "z"),
    ]
    assert report("dislike_reasons", log_entries=votes) == [
        ("e1", reason, 1, 0.5) for reason in (None, "slow", "wrong")
    ]


def test_search_outcomes_top_documents_and_top_queries(report):
    def make_search_entry(query_text, token):
        return make_entry(
            "Search",
            request={"query": query_text},
            response={"attributionToken": token},
        )

    def make_impression(token, offset, *names):
        documents = [{"name": name and f"p/dataStores/wiki/{name}"} for name in names]
        return make_ui_event(
            "search",
            attributionToken=token,
            searchInfo={"offset": offset},
            documents=documents,
        )

    searches = [make_search_entry("tax form", token) for token in "aabc"] + [
        make_search_entry(" Tax\tFORM", "d")
    ]
    impressions = [
        make_impression("a", None, "one", "two"),
        make_impression("a", 10, None, "two"),
        make_impression("b", 0),
    ]
    outcomes = report(
        "search_outcomes",
        log_entries=[*searches, *impressions, chat("Hello"), chat('{"tool":1}')],
    )
    assert outcomes == [(" Tax\tFORM", 1, 0, 0, 0), ("tax form", 3, 2, 1, 1)]
    assert report("top_documents") == [
        ("wiki", 1, "p/dataStores/wiki/two", 2, 1, 7.0),
        ("wiki", 2, "p/dataStores/wiki/one", 1, 1, 1.0),
    ]
    assert report("top_queries_per_engine") == [
        (None, 1, "tax form", 5, 1),
        ("e1", 1, "hello", 1, 1),
    ]


def test_notebook_lifecycle_from_creation_to_deletion(report):
    notebook_ref = {"name": "p/notebooks/n1"}
    entries = [
        make_entry("CreateNotebook", response=notebook_ref),
        make_entry(
            "ShareNotebook",
            request=notebook_ref
            | {"grants": [{"email": BOB}, {"email": BOB}, {"role": "reader"}]},
        ),
        make_entry("InteractSources", timestamp_at(hours=1), BOB, request=notebook_ref),
        make_entry(
            "BatchDeleteNotebooks",
            timestamp_at(hours=2),
            "admin",
            request={"names": ["p/notebooks/n1", "p/notebooks/n2"]},
        ),
    ]
    assert report("notebook_lifecycle", log_entries=entries) == [
        ("n1", timestamp_at(), timestamp_at(hours=2), timestamp_at(hours=1), 1, 2, 1),
        ("n2", None, timestamp_at(hours=2), None, 0, 0, 0),
    ]


def test_archive_warehouse_reconciliation_and_source_availability(report):
    matched, duplicated, archive_only, warehouse_only = (
        make_entry("Search") | {"insert_id": insert_id}
        for insert_id in ("same", "twice", "a", "w")
    )
    shard_metadata = {"dataset_name": "assistant_raw_search", "shard_name": "activity"}
    shard_rows = [
        entry | shard_metadata
        for entry in (
            matched,
            duplicated,
            duplicated,
            warehouse_only,
            make_entry("Search", timestamp_at(days=3)),
        )
    ]
    shard_rows.append(
        make_entry("Search", timestamp_at(days=1))
        | shard_metadata
        | {"shard_name": "export_errors_20250304"}
    )
    json_lines = map(archive_line, (matched, duplicated, archive_only))
    archive_rows = [
        {"file_path": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(json_lines)
    ]
    assert report(
        "reconcile_archive_warehouse", shard_rows=shard_rows, archive_lines=archive_rows
    ) == [
        ("a", timestamp_at(), 1, 0, "only_archive"),
        ("twice", timestamp_at(), 1, 2, "copies_differ"),
        ("w", timestamp_at(), 0, 1, "only_warehouse"),
    ]
    datasets = {row[0]: row[1:] for row in report("source_availability")}
    assert datasets.pop("assistant_raw_search") == (
        "assistant",
        True,
        5,
        MON,
        date(2025, 3, 6),
        2,
    )
    assert [row[1:] for row in datasets.values()] == [(False, 0, None, None, 0)] * 20


def test_delivery_lag_of_exactly_two_minutes_is_on_time(report):
    entries = [
        make_entry("Search") | {"receive_time": timestamp_at(seconds=lag)}
        for lag in (-1, 5, 120, 121)
    ]
    lag_stats = report(
        "delivery_lag_daily", log_entries=[*entries, make_entry("Search", None)]
    )
    assert lag_stats == [
        (MON, "assistant", 4, 1, 1, 5 * 10**6, 121 * 10**6, 121 * 10**6)
    ]


def test_warehouse_trace_owners_prefers_chat_with_prompt_over_earlier_chat_without(
    report,
):
    def make_stream_assist_row(trace, time, user, *texts):
        payload = {
            "useriamprincipal": user,
            "request": {"query": {"parts": [{"text": text} for text in texts]}},
        }
        return {"trace": trace, "entry_time": time, "payload": payload}

    chats = [
        make_stream_assist_row("p/t1", timestamp_at(), ANN),
        make_stream_assist_row("t1", timestamp_at(hours=1), BOB, "a", None, "b"),
        make_stream_assist_row("t1", None, None, "c"),
    ]
    owners = report(
        "warehouse_trace_owners",
        stream_assist_rows=[*chats, make_stream_assist_row("p/", timestamp_at(), "")],
    )
    assert owners == [(None, "", None, 1), ("t1", BOB, "a\nb", 2)]
