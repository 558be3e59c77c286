"""Tests for appends, upserts and scratch storage, including idempotency and crash recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from promptmeter.session import session_settings
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.folders import Folder
from promptmeter.sources.scratch import (
    materialize,
    measure,
    scratch_path,
    scratch_scope,
)
from promptmeter.sources.tables import read_spans
from promptmeter.sources.upserts import UpsertTable
from tests.support.compare import rows, sorted_rows
from tests.support.faults import stopping_after


@pytest.fixture
def values(spark):
    return lambda values_sql, columns="key, n": spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS t({columns})"
    )


@pytest.fixture
def appended(spark, output):
    return AppendTable(spark, output, "key string, n int", ("key",))


@pytest.fixture
def upserted(spark, output):
    return UpsertTable(spark, output, "key string, n int", ("key",))


def test_empty_tables_preserve_schema(appended, upserted):
    for table in (appended, upserted):
        assert table.read().dtypes == [("key", "string"), ("n", "int")]
        assert rows(table.read()) == []


def test_read_dates_filters_nested_date_partitions(spark, values, output):
    table = AppendTable(
        spark, output, "key string, event_date date, n int", ("key", "event_date")
    )
    assert rows(table.read_dates([None])) == []
    table.append(
        values(
            "('a', DATE'2025-03-03', 1), ('b', NULL, 2), ('b', DATE'2025-03-04', 3)",
            "key, event_date, n",
        ),
        "x",
    )
    assert sorted_rows(
        table.read_dates([date(2025, 3, 3), None, date(2030, 1, 1)]), "n"
    ) == [(1,), (2,)]
    assert rows(table.read_dates([])) == []


def test_appends_are_idempotent_and_readable_as_plain_parquet(
    spark, appended, values, output
):
    appended.append(values("('a', 1), ('a', 1), (NULL, 2)"), "first")
    appended.append(values("('a', 3)"), "second")
    appended.append(values("('a', 99)"), "first")
    expected = [(None, 2), ("a", 1), ("a", 1), ("a", 3)]
    assert sorted_rows(appended.read()) == expected
    assert sorted_rows(spark.read.parquet(output), "key", "n") == expected
    assert len(list(Path(output).glob("load=*/key=a/*.parquet"))) == 2


def test_skewed_partition_is_written_by_multiple_tasks(spark, appended, output):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 1000 = 0, 'rare', 'hot') AS key", "hash(id) AS n"
    )
    small_file_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with session_settings(spark, small_file_conf):
        appended.append(skewed_df, "first")
    assert len(list(Path(output).glob("load=first/key=hot/*.parquet"))) >= 4
    assert appended.read().count() == 200_000


def test_multi_file_load_commits_atomically_on_first_rename(spark, appended, values):
    appended.append(values("('0', 0)"), "first")
    load_df = spark.range(20).selectExpr("string(id) AS key", "1 AS n")
    with stopping_after(Folder, "move_to"):
        appended.append(load_df, "second")
    assert appended.read().count() == 21
    appended.append(load_df, "second")
    assert appended.read().count() == 21


def test_load_interrupted_before_commit_is_not_visible(appended, values):
    with stopping_after(AppendTable, "_write"):
        appended.append(values("('a', 1)"), "first")
    assert rows(appended.read()) == []
    appended.append(values("('a', 1)"), "first")
    assert rows(appended.read()) == [("a", 1)]


def test_task_retries_do_not_duplicate_rows(spark, appended):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    input_df = spark.range(0, 60_000, 1, 2).selectExpr("'a' AS key", "int(id) AS n")
    flaky_df = input_df.mapInArrow(fail_first_attempt, input_df.schema)
    measured = measure(flaky_df)
    appended.append(flaky_df, "first")
    assert measured.rows == measured.table.count() == appended.read().count() == 60_000


@pytest.mark.parametrize("load_id", ["", "../up", "_hidden"])
def test_append_rejects_invalid_load_id(appended, values, load_id):
    with pytest.raises(ValueError, match="load id"):
        appended.append(values("('a', 1)"), load_id)


@pytest.mark.parametrize("fold_after", [None, 1, 2])
def test_upsert_applies_updates_and_deletes_and_ignores_replays(
    upserted, values, fold_after
):
    table = replace(upserted, fold_after=fold_after)
    table.upsert(values("('a', 1), ('b', 1), (NULL, 1)"), 0)
    table.upsert(values("('a', NULL, false), ('b', 1, true)", "key, n, removed"), 9)
    table.upsert(values("('a', 99)"), 9)
    assert sorted_rows(table.read()) == [(None, 1), ("a", None)]
    table.upsert(values("(NULL, 3), ('b', 3)"), 10)
    assert sorted_rows(table.read()) == [(None, 3), ("a", None), ("b", 3)]
    with pytest.raises(ValueError, match="older"):
        table.upsert(values("('a', 5)"), 5)


def test_reads_skip_versions_before_full_snapshot(upserted, values):
    table = replace(
        upserted,
        fold_after=2,
        merge=lambda df: df.groupBy("key").agg(F.max("n").alias("n")),
    )
    for version, n in enumerate([1, 7, 2, 3]):
        table.upsert(values(f"('a', {n})"), version)
    assert rows(table.read()) == [("a", 7)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=2",
        "version=3",
    }


def test_minor_compaction_preserves_snapshot_and_tombstones(upserted, values):
    table = replace(upserted, fold_after=1)
    for version, change in enumerate(
        ["'a', 0, false", "'b', 1, false"] * 2 + ["'a', 4, true", "'c', 5, false"]
    ):
        table.upsert(values(f"({change})", "key, n, removed"), version)
    assert sorted_rows(table.read()) == [("b", 1), ("c", 5)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=3",
        "version=5",
    }


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_dir = Folder(spark, scratch_path(spark)).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert outer_scope_df.count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ) in scratch_dir.path


def test_sizes_are_measured_before_compression(spark):
    measured = measure(
        spark.range(100).withColumn("text", repeat(lit("é"), 5_000)),
        largest=F.max("id"),
    )
    assert (measured.rows, measured.metrics) == (100, {"largest": 99})
    assert 1_000_000 < measured.size_bytes < 1_010_000


def test_reads_spans_from_json_with_nested_attributes(spark, tmp_path):
    (tmp_path / "spans.json").write_text(
        '{"span_id":"s","trace_id":"t","json_attributes":{"a.b":"1"},"other":1}\n'
    )
    assert rows(
        read_spans(spark, str(tmp_path), "json"), "trace_id", "json_attributes"
    ) == [("t", '{"a.b":"1"}')]
