"""Streaming results match the batch SQL statements regardless of input batching, ordering and restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from promptmeter.plans import live
from promptmeter.plans.inputs import Inputs
from promptmeter.plans.registry import JOBS
from promptmeter.plans.statements import load_statements
from promptmeter.session import session_settings
from promptmeter.sources.folders import Folder
from promptmeter.streaming.aggregates import LiveDailySeries
from promptmeter.streaming.live import ROCKSDB_STATE_SETTINGS
from promptmeter.streaming.views import LiveNotebook, attribute_tokens_append_only
from tests.support.compare import assert_matches_statement, rows, sorted_rows
from tests.support.faults import stopping_after, unreadable
from tests.support.logs import (
    LOG_NAME,
    archive_line,
    timestamp_at,
    make_model_call,
    chat,
    make_entry,
    make_agent_name_entry,
    make_vote,
)
from tests.support.odd_logs import generate_edge_case_tables


def generate_edge_case_batches(num_batches: int = 3) -> list[dict[str, list[dict]]]:
    tables = generate_edge_case_tables()
    shuffled = {
        name: Random(5).sample(tables[name], len(tables[name]))
        for name in ("log_entries", "trace_spans")
    }
    return [
        {name: records[i::num_batches] for name, records in shuffled.items()}
        for i in range(num_batches)
    ]


@pytest.mark.parametrize(
    "name", [name for name in load_statements() if name.startswith("stream_")]
)
def test_stream_matches_batch_on_edge_cases_after_mid_batch_failure(
    spark, deliver, output, name
):
    first, second, third = generate_edge_case_batches()
    input_dir = deliver(**first)
    assert_matches_statement(JOBS[name](spark, input_dir, output), name, input_dir)
    with stopping_after(Folder, "write_once"):
        JOBS[name](spark, deliver(**second), output)
    assert_matches_statement(
        JOBS[name](spark, deliver(**third), output), name, input_dir
    )


def test_deduplicates_redeliveries_across_batches_and_restarts(spark, deliver, output):
    batches = [batch["log_entries"] for batch in generate_edge_case_batches()]
    batches[2] += [
        entry | {"receive_time": timestamp_at(days=400), "trace": "again"}
        for entry in batches[0]
    ]
    live.stream_drop_redeliveries(spark, deliver(log_entries=batches[0]), output)
    with stopping_after(Folder, "move_to"):
        live.stream_drop_redeliveries(spark, deliver(log_entries=batches[1]), output)
    deduplicated_df = live.stream_drop_redeliveries(
        spark, deliver(log_entries=batches[2]), output
    )
    input_rows = {
        tuple(entry[c] for c in deduplicated_df.columns)
        for batch in batches
        for entry in batch
        if entry["log_name"] == LOG_NAME
    }
    output_rows = rows(deduplicated_df)
    assert set(output_rows) <= input_rows
    assert (
        len(output_rows)
        == len({row[:2] for row in output_rows})
        == len({row[:2] for row in input_rows})
    )


def test_late_entries_merge_visits_and_update_start_time(spark, deliver, output):
    def process_batch(*minutes):
        input_dir = deliver(
            log_entries=[
                make_entry("Search", timestamp_at(minutes=minute)) for minute in minutes
            ]
        )
        return sorted_rows(
            live.stream_user_visits(spark, input_dir, output),
            "visit_start",
            "visit_end",
            "entries",
        )

    assert len(process_batch(10, 70, 500)) == 3
    assert process_batch(40, 0) == [
        (timestamp_at(), timestamp_at(minutes=70), 4),
        (timestamp_at(minutes=500), timestamp_at(minutes=500), 1),
    ]
    assert process_batch(100)[0] == (timestamp_at(), timestamp_at(minutes=100), 5)


def test_visits_batch_reads_only_adjacent_date_partitions_and_long_visits(
    spark, deliver, output
):
    long_visit_entries = [
        make_entry("Search", timestamp_at(minutes=30 * step), "service")
        for step in range(48 * 9)
    ]
    history = [make_entry("Search", timestamp_at(days=day)) for day in range(20)]
    live.stream_user_visits(
        spark, deliver(log_entries=history + long_visit_entries), output
    )
    late_entries = [
        make_entry("Search", timestamp_at(days=8, minutes=-1), user)
        for user in ("ann@example.com", "service")
    ]
    input_dir = deliver(
        log_entries=[*late_entries, make_entry("Search", timestamp_at(days=20))]
    )
    with unreadable(Path(output).glob("version=0/shelf=2025-03-1[3-9]/*.parquet")):
        visits_df = live.stream_user_visits(spark, input_dir, output)
    assert_matches_statement(visits_df, "stream_user_visits", input_dir)


def test_vote_reads_only_its_answer_partition_and_state_excludes_payload(
    spark, deliver, output
):
    answers = [
        chat(f"prompt {day}", timestamp_at(days=day), token=f"t{day}")
        for day in range(7)
    ]
    live.stream_rated_answers(spark, deliver(log_entries=answers), output)
    with unreadable(Path(output).glob("answers/*/event_date=2025-03-0[4-9]/*.parquet")):
        rated_df = live.stream_rated_answers(
            spark,
            deliver(log_entries=[make_vote("LIKE", "t0", timestamp_at(days=300))]),
            output,
        )
    assert rows(rated_df, "assist_token", "prompt") == [("t0", "prompt 0")]
    with session_settings(spark, ROCKSDB_STATE_SETTINGS):
        state_df = (
            spark.read.format("statestore")
            .load(f"{output}/_checkpoint")
            .select("value")
        )
    assert "string" not in state_df.schema.simpleString()


def test_small_dashboard_batch_reads_only_counts_for_affected_keys(
    spark, deliver, output
):
    history = [chat(f"prompt {n:02}", user=f"user-{n:02}") for n in range(40)]
    live.stream_dashboard(
        spark,
        deliver(
            log_entries=[
                *history,
                make_agent_name_entry("A"),
                make_agent_name_entry("B"),
            ]
        ),
        output,
    )
    input_dir = deliver(log_entries=history[-1:])
    count_files = [
        file
        for kind in ("user", "query")
        for file in Path(output).glob(f"tallies/*/kind={kind}/*/*.parquet")
    ]
    unaffected_files = [
        file
        for file in count_files
        if "39'" not in str(pq.ParquetFile(file).read().to_pydict())
    ]
    with unreadable(unaffected_files):
        dashboard_df = live.stream_dashboard(spark, input_dir, output)
    assert len(unaffected_files) == len(count_files) - 2
    assert_matches_statement(dashboard_df, "stream_dashboard", input_dir)


def test_token_alert_includes_late_calls_ignores_duplicates_and_can_be_retracted(
    spark, deliver, output
):
    def process_batch(*spans):
        return sorted_rows(
            live.stream_token_alerts(spark, deliver(trace_spans=list(spans)), output)
        )

    call_after_midnight = make_model_call(15_000, 0, timestamp_at(minutes=20))
    assert process_batch(call_after_midnight, call_after_midnight) == []
    assert process_batch(
        call_after_midnight, make_model_call(5_000, 0, timestamp_at(minutes=-30))
    ) == [("c1", timestamp_at(minutes=-30), 2, 20_000)]
    assert process_batch(make_model_call(-1, 0)) == []


def test_late_arriving_rows_do_not_overwrite_newer_values(spark, deliver, tmp_path):
    names_path = str(tmp_path / "names")
    rated_path = str(tmp_path / "rated")
    input_dir = deliver(
        log_entries=[
            make_agent_name_entry("New", timestamp_at(days=1), method="UpdateAgent"),
            make_vote("LIKE", "t", timestamp_at(days=1)),
        ]
    )
    live.stream_agent_names(spark, input_dir, names_path)
    assert rows(
        live.stream_rated_answers(spark, input_dir, rated_path), "answered"
    ) == [(False,)]
    deliver(
        log_entries=[
            make_agent_name_entry("Old"),
            make_agent_name_entry(None, timestamp_at(days=2)),
            make_vote("DISLIKE", "t"),
            chat("q", token="t"),
        ]
    )
    assert rows(live.stream_agent_names(spark, input_dir, names_path)) == [
        ("a1", "New", timestamp_at(days=1))
    ]
    rated_df = live.stream_rated_answers(spark, input_dir, rated_path)
    assert rows(rated_df, "feedback_type", "votes", "prompt") == [("LIKE", 2, "q")]


def test_archive_files_load_exactly_once_including_late_files_in_old_directories(
    spark, tmp_path, output
):
    month_dir = tmp_path / "archive" / "2025" / "03"
    month_dir.mkdir(parents=True)
    # The truncated JSON line is synthetic test data.
    (month_dir / "first.json").write_text(
        archive_line(make_entry("Search")) + '\n\n{"cut\n'
    )
    (month_dir / "blank.json").write_text("  \n")
    with stopping_after(Folder, "move_to"):
        live.stream_archive_load(spark, str(tmp_path / "archive"), output)
    (month_dir / "late 00:59.json").write_text(archive_line(make_entry("Search", None)))
    loaded_df = live.stream_archive_load(spark, str(tmp_path / "archive"), output)
    assert sorted_rows(loaded_df) == [
        ("2025/03/first.json", 1, 1, timestamp_at(), timestamp_at()),
        ("2025/03/late 00:59.json", 1, 0, None, None),
    ]


def test_query_with_trigger_interval_keeps_running(spark, deliver, output):
    table = LiveNotebook(spark, output)
    query = table.start(
        Inputs(spark, deliver(), live=True).notebook(), interval="100 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            deliver(log_entries=[make_entry("GetNotebook")])
            query.processAllAvailable()
            assert table.read().count() == expected_count
    finally:
        query.stop()


def test_watermark_drops_late_rows_from_daily_series(spark, deliver, output):
    table = LiveDailySeries(spark, output, delay="2 days")
    for days in ([0, 9], [10], [0, 9]):
        streams = Inputs(
            spark,
            deliver(log_entries=[chat("q", timestamp_at(days=day)) for day in days]),
            live=True,
        )
        series_df = table.catch_up(streams.assistant(), streams.calls())
    assert sorted_rows(series_df, "date", "count") == [
        ("2025-03-03", 1),
        ("2025-03-12", 2),
        ("2025-03-13", 1),
    ]


def test_interval_join_attributes_calls_in_range_and_emits_unmatched_calls(
    spark, deliver, output
):
    def make_watermark_batch(time):
        return {
            "log_entries": [chat("later", time, trace=f"e{time}")],
            "trace_spans": [make_model_call(0, time=time, trace="none")],
        }

    batches = [
        {"trace_spans": [make_model_call(1), make_model_call(2, trace="unlogged")]},
        {"log_entries": [chat("q", timestamp_at(minutes=1), trace="t1")] * 2},
        make_watermark_batch(timestamp_at(days=1)),
        make_watermark_batch(timestamp_at(days=2)),
    ]
    for batch in batches:
        streams = Inputs(spark, deliver(**batch), live=True)
        writer = attribute_tokens_append_only(
            streams.calls(), streams.activity()
        ).writeStream.trigger(availableNow=True)
        writer.start(
            output, "parquet", checkpointLocation=f"{output}-checkpoint"
        ).awaitTermination()
    emitted_df = spark.read.parquet(output).filter("input_tokens > 0")
    assert sorted_rows(emitted_df, "input_tokens", "query_text") == [
        (1, "q"),
        (2, None),
    ]
