"""Tests for dashboard metrics, sort order and report options."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from promptmeter.maintenance.dashboard_store import DashboardStore
from promptmeter.operators import dashboard
from promptmeter.operators.agents import activity_view
from promptmeter.operators.views import activity_logs
from promptmeter.plans.dashboard import dashboard_refresh, reports_from_routed_storage
from promptmeter.plans.ingestion import route_entries_to_tables
from promptmeter.plans.inputs import Inputs, Selection
from promptmeter.plans.registry import JOBS
from promptmeter.plans.views import token_usage_view
from promptmeter.session import session_settings
from tests.support.compare import (
    assert_matches_statement,
    assert_same_table,
    rows,
    sorted_rows,
)
from tests.support.faults import unreadable
from tests.support.logs import (
    timestamp_at,
    make_model_call,
    chat,
    make_entry,
    make_agent_name_entry,
    make_vote,
)

SINGLE_REPORTS = (
    "dashboard_kpis",
    "daily_volume",
    "top_users",
    "top_queries",
    "recent_activity",
)


def test_metrics_from_views_match_preaggregated_refresh(spark, odd_folder):
    activity = activity_view(Inputs(spark, odd_folder).assistant(), any_case=True)
    results = dashboard.compute_dashboard_metrics(
        activity, token_usage_view(spark, odd_folder)
    )
    assert_matches_statement(
        dashboard.unpivot_results(results), "dashboard_refresh", odd_folder
    )


def test_daily_volume_returns_earliest_dates_unless_latest_is_set(inputs):
    activity = activity_logs(
        inputs(
            log_entries=[chat("q", timestamp_at(days=day)) for day in range(35)]
        ).assistant()
    )
    dates = [(timestamp_at(days=day).date().isoformat(),) for day in range(35)]
    assert rows(dashboard.daily_volume(activity), "date") == dates[:30]
    assert rows(dashboard.daily_volume(activity, latest=True), "date") == dates[5:]


def test_recent_activity_sorts_by_time_of_day_unless_by_instant_is_set(inputs):
    activity = activity_logs(
        inputs(
            log_entries=[chat("q", timestamp_at(hours=hours)) for hours in (25, 23)]
        ).assistant()
    )
    assert rows(dashboard.recent_activity(activity), "timestamp") == [
        ("23:00:00",),
        ("01:00:00",),
    ]
    assert rows(dashboard.recent_activity(activity, by_instant=True), "timestamp") == [
        ("01:00:00",),
        ("23:00:00",),
    ]
    weighted_df = dashboard.recent_activity(activity.withColumn("weight", lit(4)))
    assert rows(weighted_df, "timestamp") == [("23:00:00",)] * 4 + [("01:00:00",)]


def test_top_queries_includes_ui_events_and_excludes_json_commands(inputs):
    entries = [
        make_vote("LIKE", "t"),
        make_vote("LIKE", "t"),
        *map(chat, ("{draft}", " ", "", '{"tool":1}')),
    ]
    top_queries = dashboard.top_queries(
        activity_logs(inputs(log_entries=entries).assistant())
    )
    assert rows(top_queries, "query", "count") == [
        ("add-feedback", 2),
        (" ", 1),
        ("{draft}", 1),
    ]


def test_token_totals_exclude_incomplete_calls_unless_null_as_zero_is_set(inputs):
    spans = [
        make_model_call(1, 2, model=None),
        make_model_call(10, None, model="default-model"),
        make_model_call(-5, 1, model="b"),
        make_model_call(7, None, model="a"),
    ]
    calls = inputs(trace_spans=spans).calls()
    assert rows(dashboard.tokens_by_model(calls)) == [
        ("default-model", 11, 2, 3, 1),
        ("b", -5, 1, -4, 2),
        ("a", 7, 0, 0, 3),
    ]
    assert rows(
        dashboard.tokens_by_model(calls, null_as_zero=True), "total_tokens"
    ) == [(13,), (7,), (-4,)]


def test_rows_with_same_display_label_are_not_merged(inputs):
    sources = inputs(
        log_entries=[chat("", user="ann@a"), chat("", user="ann@b")],
        trace_spans=[make_model_call(model="")],
    )
    results = dashboard.compute_dashboard_metrics(
        activity_logs(sources.assistant()), sources.calls(), as_captioned=True
    )
    assert rows(results["top_users"], "user", "count") == [("ann", 1)] * 2
    assert rows(results["tokens_by_model"], "model") == [("Unknown",)]
    assert rows(results["recent_activity"], "query") == [("Method Action",)] * 2


def test_missing_span_table_empties_only_token_metrics(spark, deliver, tmp_path):
    folder = deliver(
        log_entries=[chat("q"), make_agent_name_entry("A")],
        trace_spans=[make_model_call()],
    )
    (tmp_path / "log_entries.parquet").symlink_to(Path(folder) / "log_entries.parquet")
    without_tokens = dashboard_refresh(spark, folder).filter(
        "section NOT LIKE '%tokens%'"
    )
    assert_same_table(dashboard_refresh(spark, str(tmp_path)), without_tokens)


def test_refresh_replaces_previous_results_atomically(spark, inputs, output):
    store = DashboardStore(spark, output)
    assert rows(dashboard.unpivot_results(store.read())) == []
    for _ in range(2):
        assistant_entries = inputs(log_entries=[chat("q")]).assistant()
        store.refresh(assistant_entries, None)
    results = dashboard.compute_dashboard_metrics(
        activity_logs(assistant_entries).limit(1)
    )
    results["top_users"] = results["top_users"].withColumn(
        "user", raise_error("broken").cast("string")
    )
    with pytest.raises(Exception, match="broken"):
        store.write(results, store.latest() + 1)
    assert rows(store.read()["kpis"], "total_queries") == [(2,)]


@pytest.mark.parametrize(
    "name", [*SINGLE_REPORTS, "dashboard_refresh", "dashboard_as_captioned"]
)
def test_reports_do_not_materialize_unaggregated_entries(
    spark, deliver, monkeypatch, name
):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(pq.read_table(path.removeprefix("file:")).num_rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    entries = [
        chat(f"prompt {n % 7}", timestamp_at(seconds=n), f"user-{n % 5}")
        for n in range(1_000)
    ]
    assert rows(
        JOBS[name](
            spark,
            deliver(
                log_entries=[
                    *entries,
                    make_agent_name_entry("A"),
                    make_agent_name_entry("B"),
                ]
            ),
        )
    )
    assert not row_counts if name in SINGLE_REPORTS else 0 < sum(row_counts) < 100


@pytest.mark.parametrize("name", SINGLE_REPORTS)
def test_reports_are_correct_without_broadcasting_agent_names(spark, odd_folder, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_statement(JOBS[name](spark, odd_folder), name, odd_folder)


def test_selection_reads_only_matching_and_agent_creation_partitions(
    spark, deliver, output
):
    excluded = [
        chat("q", timestamp_at(days=0.99)),
        chat("q", timestamp_at(days=3)),
        chat("q", None),
        make_entry("Search", timestamp_at(days=1)),
    ]
    selected = [chat("q", timestamp_at(days=1)), chat("q", timestamp_at(days=2.99))]
    spans = [make_model_call(1, 2, timestamp_at(days=1)), make_model_call(50, 0)]
    folder = deliver(
        log_entries=[
            *selected,
            *excluded,
            make_agent_name_entry("A"),
            make_agent_name_entry("B"),
        ],
        trace_spans=spans,
    )
    route_entries_to_tables(spark, folder, output)
    required_files = {
        *Path(output).rglob("*streamassist/*-0[45]/*.parquet"),
        *Path(output).rglob("*createagent/*/*.parquet"),
    }
    selections = {
        "chats": Selection(
            "", date(2025, 3, 4), date(2025, 3, 5), ("StreamAssist", "Assist")
        )
    }
    with unreadable(
        {*Path(output).rglob("*.parquet"), *Path(folder).glob("log_entries.parquet/*")}
        - required_files
    ):
        metrics = reports_from_routed_storage(spark, folder, output, selections)
    totals = metrics.filter("field IN ('total_queries', 'input_tokens')")
    assert sorted_rows(totals, "selection", "value") == [("chats", "1"), ("chats", "4")]
