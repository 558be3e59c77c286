"""Tests for routing, archiving, migration, backfill and incremental loads. Malformed lines are synthetic test data."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from promptmeter.catalog import DEFAULT_ROUTES, MAX_ROUTES, load_routes
from promptmeter.maintenance.history import MigrationError
from promptmeter.operators.agents import activity_view
from promptmeter.operators.routing import parse_entries
from promptmeter.plans import approximate, ingestion, live, views
from promptmeter.plans.inputs import FIRST_DATE_SETTING, LAST_DATE_SETTING
from promptmeter.plans.registry import JOBS
from promptmeter.session import session_settings
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.archive import bad_line_table, filter_valid_lines, read_archive
from promptmeter.sources.folders import Folder
from promptmeter.sources.routed import read_routed
from promptmeter.sources.tables import Tables
from promptmeter.sources.warehouse import read_warehouse, shard_folders
from promptmeter.streaming.aggregates import LiveApproxKpis
from promptmeter.streaming.daily_usage import DailyUsage
from tests.support.compare import (
    assert_matches_statement,
    assert_same_table,
    rows,
    sorted_rows,
)
from tests.support.faults import stopping_after, unreadable
from tests.support.logs import archive_line, timestamp_at, chat, make_entry, raw_entry


def make_line_rows(*lines: str, path: str = "2025/03/03/a.json") -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def test_default_routes_match_sample_tables(spark, sample_root, tmp_path):
    assert (
        Tables(spark, str(sample_root / "sf0.001")).routes
        == Tables(spark, str(tmp_path)).routes
        == DEFAULT_ROUTES
    )


def test_oversized_routing_table_is_rejected(spark):
    routes = spark.range(MAX_ROUTES + 1).selectExpr(
        "id AS method_name", "id AS product", "id AS dataset_name"
    )
    with pytest.raises(ValueError, match="at most"):
        load_routes(routes)


def test_union_of_routed_and_quarantined_entries_equals_input(spark, odd_folder):
    columns = ["insert_id", "entry_time", "json_payload"]
    routed_df = ingestion.route_entries_to_tables(spark, odd_folder).select(*columns)
    quarantined_df = ingestion.quarantine_unrouted_entries(spark, odd_folder).select(
        *columns
    )
    assert_same_table(
        routed_df.unionByName(quarantined_df),
        Tables(spark, odd_folder).entries().select(*columns),
    )


def test_routing_partitions_by_product_method_and_event_date(spark, deliver, output):
    late_entry = make_entry("Search") | {"receive_time": timestamp_at(days=3)}
    folder = deliver(
        log_entries=[late_entry, late_entry, make_entry("GetNotebook", None)]
    )
    ingestion.route_entries_to_tables(spark, folder, output)
    assert ingestion.route_entries_to_tables(spark, folder, output).count() == 3
    assert {
        str(file.parent.relative_to(output)) for file in Path(output).rglob("*.parquet")
    } == {
        "load=batch-0/product=assistant/method=search/event_date=2025-03-03",
        "load=batch-0/product=notebook/method=getnotebook/event_date=__HIVE_DEFAULT_PARTITION__",
    }


def test_archive_round_trips_nested_payloads(spark, deliver, output):
    entry = chat("two\nlines 😕", timestamp_at(hours=5, microseconds=1))
    folder = deliver(log_entries=[entry, raw_entry("[]", None)])
    for _ in range(2):
        ingestion.archive_entries_hourly(spark, folder, output)
    (file,) = Path(output).glob("load=*/event_date=2025-03-03/event_hour=5/part-*")
    assert json.loads(file.read_text("utf-8"))["jsonPayload"] == json.loads(
        entry["json_payload"]
    )
    archive_df = views.archive_view(spark, output)
    assert sorted_rows(archive_df, "userQuery", "timestamp") == [
        (None, None),
        ("two\nlines 😕", entry["entry_time"]),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "route_entries_to_tables",
        "archive_entries_hourly",
        "quarantine_unrouted_entries",
    ],
)
def test_incremental_run_matches_full_rebuild(spark, deliver, output, name):
    redelivered = [make_entry("Search"), make_entry("Unlisted")]
    JOBS[name](spark, deliver(log_entries=redelivered), output)
    folder = deliver(
        log_entries=[
            *redelivered,
            make_entry("Search", timestamp_at(days=-9)),
            raw_entry("{"),
        ]
    )
    assert_matches_statement(JOBS[name](spark, folder, output), name, folder)


def test_incremental_run_keeps_one_sketch_row_per_date(spark, deliver, output):
    for user in ("ann@example.com", "bob@example.com"):
        folder = deliver(log_entries=[chat("q"), chat("q", user=user)])
        kpis = approximate.approx_kpis_by_period(spark, folder, output)
    assert rows(kpis, "entries", "users") == [(4, 2)] * 4
    assert LiveApproxKpis(spark, output).sketches().count() == 1


def test_routing_quarantine_and_archive_preserve_edge_case_payloads(spark, deliver):
    payload_prefix = '{"logMetadata":{"methodName":"Search"}'
    valid = [
        payload_prefix + ',"request":{"x":1,"x":2}}',
        payload_prefix + ',\r\n"n":1e400,"fine":0.10,"s":"\\u00e9"}',
    ]
    malformed = payload_prefix + '},"end of text"] junk'
    folder = deliver(log_entries=[*map(raw_entry, [*valid, malformed])])
    new_session = spark.newSession()
    assert sorted_rows(
        ingestion.route_entries_to_tables(new_session, folder), "json_payload"
    ) == sorted(zip(valid))
    quarantined_df = ingestion.quarantine_unrouted_entries(new_session, folder)
    assert rows(quarantined_df, "json_payload", "reason") == [
        (malformed, "bad_payload")
    ]
    archived_rows = rows(
        ingestion.archive_entries_hourly(new_session, folder), "method", "json_payload"
    )
    assert set(archived_rows) == {
        (None, None),
        *(("Search", payload.replace("\r\n", "  ")) for payload in valid),
    }


def test_archive_view_reads_only_new_files_and_selected_dates(spark, tmp_path, output):
    archive = tmp_path / "archive"
    excluded_files = [
        archive / "2025/03/02/a.json",
        archive / "load=x/event_date=2025-03-05/event_hour=0/a.json",
    ]
    for file in (*excluded_files, archive / "2025/03/03/a.json"):
        write_file(file, archive_line(make_entry("Search")))
    views.archive_view(spark, str(archive), output)
    write_file(
        archive / "load=x/event_date=2025-03-04/event_hour=0/a.json",
        archive_line(make_entry("Assist")),
    )
    date_settings = {FIRST_DATE_SETTING: "2025-03-03", LAST_DATE_SETTING: "2025-03-04"}
    with unreadable(excluded_files), session_settings(spark, date_settings):
        archive_df = views.archive_view(spark, str(archive), output, strict=True)
        assert sorted_rows(archive_df, "methodName") == [("Assist",), ("Search",)]
    assert rows(bad_line_table(spark, output).read()) == []
    assert read_archive(spark, str(archive), date(2030, 1, 1)).count() == 0


def test_malformed_archive_lines_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, output
):
    archive = tmp_path / "the archive"
    valid_line = archive_line(make_entry("Search"), unknown={"field": 1})
    write_file(
        archive / "2025/03/03/00:00+b %41.json",
        valid_line,
        "",
        "  ",
        valid_line[:-1],
        "42",
        "42",
    )
    for _ in range(2):
        assert rows(views.archive_view(spark, str(archive), output), "methodName") == [
            ("Search",)
        ]
    assert rows(spark.sql("SELECT count(*) FROM archive")) == [(1,)]
    quarantined_rows = sorted_rows(bad_line_table(spark, output).read())
    assert quarantined_rows == [
        ("2025/03/03/00:00+b %41.json", line) for line in ("42", "42", valid_line[:-1])
    ]
    with pytest.raises(Exception, match="Bad archive line in 2025/03/03"):
        filter_valid_lines(read_archive(spark, str(archive)), strict=True).count()


def test_archive_method_counts_group_by_exact_name(spark, tmp_path):
    lines = [
        archive_line(make_entry(method))
        for method in ("Search", "Search", "Search ", "Unlisted")
    ]
    write_file(
        tmp_path / "2025/a.json",
        *lines,
        '{"jsonPayload":{"logmetadata":{"methodname":"Search"}}}',
        "broken",
    )
    counts = sorted_rows(views.archive_method_counts(spark, str(tmp_path)))
    assert counts == [(None, 1), ("Search", 2), ("Search ", 1), ("Unlisted", 1)]


def test_shards_with_different_schemas_are_each_read_once(spark, tmp_path):
    shards = {
        "assistant_raw_search/activity_20250303": {
            "request": {"query": "new"},
            "useriamprincipal": "ann",
        },
        "assistant_raw_search/activity_legacy": {
            "request": {"query": "old", "pagesize": 1.0}
        },
        "assistant_raw_search/export_errors_20250303": {"request": {"query": "failed"}},
        "assistant_raw_assist/activity": '{"request":{"query":{"parts":[{"text":"asked"}]}}}',
        "unrouted/activity": '{"request":{"query":"elsewhere"}}',
    }
    for name, payload in shards.items():
        (tmp_path / name).mkdir(parents=True)
        shard_table = pa.Table.from_pylist(
            [{"insert_id": name, "entry_time": timestamp_at(), "payload": payload}]
        )
        pq.write_table(shard_table, tmp_path / name / "part.parquet")
    entries = parse_entries(
        read_warehouse(
            spark, shard_folders(str(tmp_path), DEFAULT_ROUTES), DEFAULT_ROUTES
        )
    )
    activity_rows = sorted_rows(activity_view(entries), "userQuery", "userIamPrincipal")
    assert activity_rows == [("asked", None), ("new", "ann"), ("old", None)]


def test_warehouse_views_without_sources_are_empty_with_full_schema(spark, tmp_path):
    for job, column_count in (
        (views.warehouse_activity_view, 14),
        (views.warehouse_notebook_view, 10),
    ):
        view = job(spark, str(tmp_path))
        assert (len(view.columns), view.count()) == (column_count, 0)


def test_migration_is_idempotent_and_detects_missing_rows(spark, deliver, output):
    shard_row = make_entry("Assist") | {
        "dataset_name": "assistant_raw_search",
        "shard_name": "activity_20250101",
    }
    folder = deliver(shard_rows=[shard_row, shard_row])
    with stopping_after(Folder, "move_to"):
        ingestion.migrate_warehouse_history(spark, folder, output)
    migrated_df = ingestion.migrate_warehouse_history(spark, folder, output)
    assert (
        rows(migrated_df, "method", "event_date") == [("search", date(2025, 3, 3))] * 2
    )
    with pytest.raises(MigrationError, match="'search': 1"):
        ingestion.migrate_warehouse_history(
            spark, deliver(shard_rows=[shard_row]), output
        )


def test_backfill_into_streaming_table_inserts_missing_entries_once_after_failure(
    spark, deliver, output
):
    existing = make_entry("Search")
    undated = make_entry("Search", None)
    missing = make_entry("Assist", trace="t1")
    duplicate_id_line = archive_line(
        make_entry("Assist", user="bob@example.com"), insertId=missing["insert_id"]
    )
    lines = [
        *map(archive_line, (existing, undated, missing, make_entry("GetNotebook"))),
        duplicate_id_line,
        "broken",
    ]
    folder = deliver(
        log_entries=[existing, existing, undated], archive_lines=make_line_rows(*lines)
    )
    live.stream_route_entries(spark, folder, output)
    # The first write stores malformed lines; the second stores the missing entries.
    with stopping_after(AppendTable, "_write", 2):
        ingestion.backfill_from_archive(spark, folder, output)
    assert read_routed(spark, output).count() == 3
    for _ in range(2):
        assert_matches_statement(
            ingestion.backfill_from_archive(spark, folder, output),
            "backfill_from_archive",
            folder,
        )
    ((trace, payload),) = rows(
        read_routed(spark, output).filter("method = 'assist'"), "trace", "json_payload"
    )
    assert (trace, json.loads(payload)) == ("t1", json.loads(missing["json_payload"]))


def test_weekly_loads_rewrite_only_partitions_affected_by_late_data(
    spark, deliver, output
):
    late_entries = [
        make_entry("Search", user=user) | {"receive_time": timestamp_at(days=8)}
        for user in ("ann@example.com", "bob@example.com")
    ]
    folder = deliver(
        log_entries=[
            make_entry("Search"),
            make_entry("Search", timestamp_at(days=1)),
            *late_entries,
        ]
    )
    with stopping_after(AppendTable, "append", 2):
        ingestion.refresh_daily_usage(spark, folder, output)
    first_week = date(2025, 3, 3)
    second_week = date(2025, 3, 10)
    assert (
        rows(DailyUsage(spark, output).read(), "entries", "last_load")
        == [(1, first_week)] * 2
    )
    for _ in range(2):
        usage = sorted_rows(
            ingestion.refresh_daily_usage(spark, folder, output),
            "event_date",
            "entries",
            "users",
            "last_load",
        )
        assert usage == [
            (first_week, 3, 2, second_week),
            (date(2025, 3, 4), 1, 1, first_week),
        ]
    rewritten_partitions = Path(output).glob("usage/version=1/event_date=*")
    assert [path.name for path in rewritten_partitions] == ["event_date=2025-03-03"]


def test_partially_loaded_week_is_completed_by_later_runs(spark, deliver, output):
    def deliver_on_day(day):
        return deliver(
            log_entries=[
                make_entry("Search", user=f"user-{day % 2}")
                | {"receive_time": timestamp_at(days=day)}
            ]
        )

    ingestion.refresh_daily_usage(spark, deliver_on_day(1), output)
    with stopping_after(AppendTable, "append"):
        ingestion.refresh_daily_usage(spark, deliver_on_day(2), output)
    assert rows(
        ingestion.refresh_daily_usage(spark, deliver_on_day(3), output),
        "entries",
        "users",
    ) == [(3, 2)]


def test_out_of_order_arrivals_are_counted_within_and_across_weeks(
    spark, deliver, output
):
    for receive_times in (
        [timestamp_at(hours=5)],
        [timestamp_at(hours=4.9), timestamp_at(days=7)],
        [timestamp_at(days=7, minutes=-1)],
    ):
        folder = deliver(
            log_entries=[
                make_entry("Search", user=str(time)) | {"receive_time": time}
                for time in receive_times
            ]
        )
        usage = ingestion.refresh_daily_usage(spark, folder, output)
    assert rows(usage, "entries", "users", "last_load") == [(4, 4, date(2025, 3, 10))]
    assert_matches_statement(usage, "refresh_daily_usage", folder)
