"""Row numbering and filtering helpers that support arbitrary schemas and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    spark_partition_id,
    struct,
    xxhash64,
)

from promptmeter.scaling.joins import lookup_join
from promptmeter.sources.scratch import materialize


def number_rows(
    df: DataFrame, group_col: Column, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add or replace `output_col` with a zero-based row number per `group_col`, sorted by `order_by`.

    A single range-partitioned sort splits the rows evenly, so a large group or a large run of ties spans many tasks.
    The broadcast table has one row per partition plus one per group, so the number of groups must be bounded.
    """
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    keyed_df = df.select(
        struct("*").alias("row"),
        group_col.alias("group"),
        *[column.alias(key) for column, key in zip(order_by, sort_keys)],
        spark_partition_id().alias("origin"),
    )
    sorted_df = keyed_df.repartitionByRange(
        "group", *sort_keys, "origin"
    ).sortWithinPartitions("group", *sort_keys)
    position_exprs = [
        "spark_partition_id() AS block",
        "monotonically_increasing_id() AS at",
    ]
    indexed_df = materialize(sorted_df.selectExpr("row", "group", *position_exprs))
    partition_stats_df = indexed_df.groupBy("group", "block").agg(
        count("*").alias("rows"), F.min("at").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("group").orderBy("block")
    ) - col("rows")
    offsets_df = partition_stats_df.select(
        struct("group", "block").alias("run"),
        (preceding_rows - col("first")).alias("shift"),
    )
    joined_df = indexed_df.join(
        broadcast(offsets_df), struct("group", "block") == col("run")
    )
    passthrough_cols = [
        col("row")[column].alias(column)
        for column in df.columns
        if column.lower() != output_col.lower()
    ]
    return joined_df.select(
        *passthrough_cols, (col("at") + col("shift")).alias(output_col)
    )


def document_key() -> Column:
    """Build a key that distinguishes documents with a null or duplicate `doc_id`. Equal ids and texts share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `documents` on `document_key` against the `key` column of `excluded_keys`, preserving all columns."""
    keyed_df = documents.select(struct("*").alias("row"), document_key())
    return lookup_join(
        keyed_df, excluded_keys.select("key").distinct(), ["key"], "anti"
    ).select("row.*")
