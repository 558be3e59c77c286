"""Weighted rendezvous hashing using only native Spark expressions.

Each shard is scored from a hash of the record's key, and the record goes to the highest-scoring shard. Scores are
independent across shards, so adding a shard only moves records into it, and removing one only moves its own records
(Thaler and Ravishankar, 1998; weighting follows Schindelhauer and Schomaker, 2005).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from promptmeter.llm.rows import number_rows

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for `key` as an index into `weights`. Keys are distributed in proportion to the weights.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so widening their type
    does not change assignments. Null is treated as a regular key.
    """
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights) or not any(
        weights
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )
    key_hash = xxhash64(key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform_hash = (
            shiftrightunsigned(xxhash64(key_hash, shard), 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS
        return struct((weight / -ln(uniform_hash)).alias("score"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, key_col: str, weights: Sequence[float], ties: Sequence[str] = ()
) -> DataFrame:
    """Add each record's `shard` and `slot`, a consecutive zero-based row number within the shard.

    Slots are ordered by key hash, giving a deterministic pseudorandom order. Records with equal keys, including null,
    share a shard and get consecutive slots ordered by the tiebreaker columns `ties`. All rows and columns are kept,
    except that existing `shard` or `slot` columns are replaced. Empty input produces empty output.
    """
    order_by = [xxhash64(col(key_col).cast("string")), col(key_col), *map(col, ties)]
    sharded_df = df.withColumn("shard", rendezvous_shard(col(key_col), weights))
    return number_rows(sharded_df, col("shard"), order_by, "slot")


def shard_moves(
    df: DataFrame,
    key_col: str,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
) -> DataFrame:
    """Return the records whose shard differs between the two weightings, with `from_shard` and `to_shard`."""
    shard_cols = {
        "from_shard": rendezvous_shard(col(key_col), old_weights),
        "to_shard": rendezvous_shard(col(key_col), new_weights),
    }
    return df.withColumns(shard_cols).filter("from_shard != to_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
