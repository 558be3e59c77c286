"""Tests for the activity, notebook, archive and token usage views."""

import json

from promptmeter.catalog import CHAT_METHODS
from promptmeter.operators.agents import activity_view
from promptmeter.operators.attribution import (
    recent_token_usage,
    token_usage,
    trace_owners,
)
from promptmeter.operators.views import activity_logs, archive_logs, notebook_logs
from promptmeter.plans import views
from promptmeter.sources.archive import parse_lines
from tests.support.compare import rows, sorted_rows
from tests.support.logs import (
    archive_line,
    timestamp_at,
    make_model_call,
    chat,
    make_entry,
    lowercase_keys,
    make_agent_name_entry,
    payload,
    raw_entry,
)


def test_engine_with_two_agent_names_duplicates_entries(inputs):
    entries = [
        make_agent_name_entry("Old"),
        make_agent_name_entry("New", timestamp_at(days=1)),
        chat("hi"),
        chat("hi", engine="e2"),
    ]
    assistant_df = inputs(log_entries=entries).assistant()
    name_column = "agent_display_name"
    assert sorted_rows(activity_view(assistant_df), name_column) == [("New",)] * 3 + [
        ("Old",)
    ] * 3 + [("e2",)]
    assert sorted_rows(
        activity_view(assistant_df, one_per_engine=True), name_column
    ) == [("New",)] * 3 + [("e2",)]


def test_any_case_reads_camel_case_and_lowercase_keys(inputs):
    body = payload(
        "WriteUserEvent",
        request={"userEvent": {"eventType": "search"}},
        response={"attributionToken": "t"},
    )
    case_variants = [
        raw_entry(json.dumps(body)),
        raw_entry(json.dumps(lowercase_keys(body))),
    ]
    entries_df = inputs(log_entries=case_variants).assistant()
    columns = ("userQuery", "serviceAttributionToken")
    assert (
        rows(activity_logs(entries_df, any_case=True), *columns)
        == [("search", "t")] * 2
    )
    assert rows(activity_logs(entries_df), *columns) == [("search", None), (None, "t")]


def test_notebook_view_reads_camel_case_only_with_any_case(inputs):
    notebook_df = inputs(
        log_entries=[make_entry("GetNotebook", request={"userQuery": ""})]
    ).notebook()
    assert rows(notebook_logs(notebook_df), "methodName", "userQuery") == [(None, None)]
    assert rows(
        notebook_logs(notebook_df, any_case=True), "methodName", "userQuery"
    ) == [("GetNotebook", "")]


def test_only_archive_view_extracts_engine_id_from_serving_config(inputs):
    search = make_entry(
        "Search", request={"servingConfig": "p/engines/e1/servingConfigs/default"}
    )
    sources = inputs(
        log_entries=[search],
        archive_lines=[
            {"file_path": "a", "line_no": 1, "line_text": archive_line(search)}
        ],
    )
    assert rows(archive_logs(parse_lines(sources.archive_lines())), "engine_id") == [
        ("e1",)
    ]
    assert rows(activity_logs(sources.assistant()), "engine_id") == [(None,)]


def test_republishing_replaces_view_and_payloads_are_queryable(spark, deliver):
    long_prompt = "long " * 30_000
    views.activity_view(spark, deliver(log_entries=[chat("first")]))
    views.activity_view(spark, deliver(log_entries=[chat(long_prompt)]))
    prompts_df = spark.sql(
        "SELECT get_json_object(request, '$.query.parts[0].text') FROM activity"
    )
    assert sorted_rows(prompts_df) == [("first",), (long_prompt,)]


def test_keeps_calls_with_malformed_token_counts_and_drops_calls_without_counts(inputs):
    count_variants = [make_model_call(count) for count in ("12", 13, "x", None)] + [
        make_model_call(json_attributes="{}")
    ]
    name_variants = [
        make_model_call(14, span_name="generate-content"),
        make_model_call(15, span_name="tool_call"),
    ]
    assert sorted_rows(
        inputs(trace_spans=count_variants + name_variants).calls(), "input_tokens"
    ) == [(None,), (12,), (13,), (14,)]


def test_attribution_takes_user_and_prompt_from_same_entry_without_join_fanout(inputs):
    entries = [
        chat({}, timestamp_at(hours=0), "no-prompt", "p/t1"),
        chat("unowned", timestamp_at(hours=0), None, "p/t1"),
        chat("zeta", timestamp_at(hours=1), "zoe", "p/t1"),
        chat("alpha", timestamp_at(hours=2), "ann", "p/t1"),
        chat("plain", user="bob", trace="t2", method="Assist"),
    ]
    sources = inputs(
        log_entries=entries,
        trace_spans=[make_model_call(), make_model_call(), make_model_call(trace="t2")],
    )
    columns = ("user_principal", "query_text")
    stream_assist_owners_df = trace_owners(sources.activity())
    chat_owners_df = trace_owners(sources.activity(), CHAT_METHODS)
    assert (
        sorted_rows(token_usage(sources.calls(), stream_assist_owners_df), *columns)
        == [(None, None)] + [("zoe", "zeta")] * 2
    )
    assert (
        sorted_rows(token_usage(sources.calls(), chat_owners_df), *columns)
        == [("bob", "plain")] + [("zoe", "zeta")] * 2
    )


def test_recent_token_usage_breaks_timestamp_ties_by_owner(inputs):
    spans = [make_model_call(trace=trace) for trace in ("t1", "t2", "t3")] + [
        make_model_call(time=timestamp_at(days=1), trace="t1"),
        make_model_call(time=None),
    ]
    sources = inputs(
        log_entries=[
            chat("q", user="zoe", trace="t1"),
            chat("q", user="ann", trace="t3"),
        ],
        trace_spans=spans,
    )
    recent_df = recent_token_usage(sources.calls(), sources.activity(), 3)
    assert rows(recent_df, "user_principal") == [("zoe",), (None,), ("ann",)]
    assert rows(
        recent_token_usage(sources.calls(), sources.activity(), 9), "start_time"
    )[-1] == (None,)
