"""Skew-resistant joins between a large DataFrame and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, struct

from promptmeter.sources.scratch import MaterializedTable, materialize, measure

BROADCAST_BYTES_SETTING = "spark.promptmeter.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

# With this value as N, a key is hot if it holds more than 1/N of the rows, so there are fewer than N hot keys.
_HOT_KEY_SHARE_DENOMINATOR = 2_000

JoinType = Literal["inner", "left", "semi", "anti"]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Equi-join `df` to `lookup` on `keys` without sending all rows of a hot key to one task.

    The lookup is materialized and measured first. If it fits the broadcast limit, `df` is not shuffled.
    Otherwise this falls back to `salted_join`.

    If an upper bound on the lookup's size is already known, pass it as `lookup_bytes` to skip the measurement.
    """
    keys = list(keys)
    if lookup_bytes is None:
        materialized = measure(lookup)
        lookup = materialized.table
        lookup_bytes = materialized.size_bytes
    if lookup_bytes <= _broadcast_limit(lookup):
        return df.join(broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run one shuffle join that reads each side once, salting hot keys (including null) in proportion to row count.

    Keys are counted first. If `df` is expensive, pass a cheaper DataFrame with a similar key distribution as `counted`.
    """
    hot_keys = broadcast(_find_hot_keys(df if counted is None else counted, keys))

    def with_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.join(hot_keys, struct(*keys) == col("_hot_key"), "left")
        return joined.withColumn("_salt", expr(salt_expr)).drop("_hot_key", "_salts")

    # Salt by input partition ID: it also spreads exact duplicates and is reproducible on task retry.
    salted_df = with_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_lookup = with_salt(
        lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def prefilter_if_broadcastable(
    df: DataFrame, lookup: MaterializedTable, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to `lookup` if the lookup can be broadcast. Otherwise return `df` unchanged to avoid a shuffle."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup.table), list(keys), "semi")
    return df


def fits_broadcast(materialized: MaterializedTable) -> bool:
    """Return whether the table is small enough to broadcast."""
    return materialized.size_bytes <= _broadcast_limit(materialized.table)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    num_salts = ceil(
        col("_rows")
        * _HOT_KEY_SHARE_DENOMINATOR
        / key_counts.agg(F.sum("_rows")).scalar()
    ).cast("int")
    return materialize(
        key_counts.select(
            struct(*keys).alias("_hot_key"), num_salts.alias("_salts")
        ).filter("_salts > 1")
    )
