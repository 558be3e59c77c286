"""Shard assignment is proportional to weights, stable when shards are added or removed, and has contiguous slots."""

import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from promptmeter.llm.jobs import document_shards
from promptmeter.llm.sharding import (
    assign_shards,
    rendezvous_shard,
    shard_moves,
    write_shards,
)
from promptmeter.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import rows, sorted_rows

NUM_KEYS = 20_000


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts_df = (
        spark.range(NUM_KEYS).groupBy(rendezvous_shard(col("id"), [1, 0, 2, 5])).count()
    )
    assert dict(rows(counts_df)) == pytest.approx(
        {0: NUM_KEYS / 8, 2: NUM_KEYS / 4, 3: NUM_KEYS * 5 / 8}, rel=0.05
    )


@pytest.mark.parametrize(
    "after, side, shard, share",
    [
        ([1, 1, 1, 1, 1], 1, 4, 1 / 5),
        ([1, 0, 1, 1], 0, 1, 1 / 4),
        ([1, 1, 3, 1], 1, 2, 1 / 2 - 1 / 4),
    ],
    ids=["added", "retired", "made heavier"],
)
def test_rebalancing_moves_minimal_keys_to_or_from_changed_shard(
    spark, after, side, shard, share
):
    moves = rows(
        shard_moves(spark.range(NUM_KEYS), "id", [1, 1, 1, 1], after),
        "from_shard",
        "to_shard",
    )
    assert {move[side] for move in moves} == {shard}
    assert len(moves) == pytest.approx(NUM_KEYS * share, rel=0.05)


def test_shard_is_independent_of_key_type(spark):
    shard_cols = [
        rendezvous_shard(col("id").cast(dtype), [1] * 7).alias(dtype)
        for dtype in ("int", "long", "string")
    ]
    assert all(len(set(row)) == 1 for row in rows(spark.range(100).select(*shard_cols)))


def test_slot_assignment_splits_skewed_key_across_tasks(spark):
    df = spark.range(0, 6_000, 1, 8).selectExpr("if(id % 3 = 0, NULL, id) AS id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned_df = assign_shards(df, "id", [1, 1])
    assert_contiguous_slots(rows(assigned_df, "shard", "slot"))
    block_counts_df = (
        spark.read.parquet(*assigned_df.inputFiles()).groupBy("block").count()
    )
    assert max(size for _, size in rows(block_counts_df)) < 2_000


def test_slot_assignment_is_independent_of_partitioning_and_preserves_columns(
    spark, output
):
    df = with_conflicting_columns(
        spark.range(300).selectExpr("id div 3 AS id", "id AS tie"), "shard", "slot"
    )
    single_partition_df, multi_partition_df = (
        assign_shards(df.repartition(n), "id", [1, 2, 1], ["tie"]) for n in (1, 5)
    )
    assert sorted_rows(single_partition_df) == sorted_rows(multi_partition_df)
    assert set(rows(single_partition_df, "row", "`odd.name`")) == {("mine", "mine")}
    write_shards(single_partition_df, output)
    assert {path.name for path in Path(output).glob("shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert_contiguous_slots(rows(spark.read.parquet(output), "shard", "slot"))


@pytest.mark.parametrize(
    "documents",
    [[*enumerate(EDGE_CASE_TEXTS), (None, "a"), (4, "one"), (-1, "é" * 10**6)], []],
)
def test_reports_every_document_without_python_udfs(spark, folder, plan, documents):
    report_df = document_shards(
        spark, folder(documents=(documents, "doc_id long, text string"))
    )
    expected = [
        (doc_id, len(data := (text or "").encode()) + 1, zlib.crc32(data))
        for doc_id, text in documents
    ]
    assert Counter(rows(report_df, "doc_id", "size", "text_crc32")) == Counter(expected)
    assert all(
        grown_shard in (shard, 16)
        for shard, grown_shard in rows(report_df, "shard", "grown_shard")
    )
    assert_contiguous_slots(rows(report_df, "shard", "slot"))
    assert "Python" not in plan(report_df)


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("id"), weights)
