"""Running totals, lagged values and exact percentiles within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from promptmeter.sources.scratch import materialize


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    running: Mapping[str, str] | None = None,
    overall: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns per `keys` group, sorted ascending by `order_by`, without forcing a group into one task.

    Each mapping is from output column to source column: `running` computes a cumulative sum through the current row,
    `overall` the group total, and `previous` a one-row lag. Summed columns must not be null, and ties in `order_by`
    are broken arbitrarily. Null keys form their own group.

    Rows are range-partitioned into evenly sized blocks, and the window is evaluated within each block. Groups that
    span multiple blocks are then corrected with carryover values from their other blocks. Only the first and last
    group of a block can cross its boundaries, so the broadcast carryover has at most two rows per block.
    """
    running = running or {}
    overall = overall or {}
    previous = previous or {}
    sum_columns = sorted({*running.values(), *overall.values()})
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    if not keys:
        partitioned_df = partitioned_df.withColumn("_one_group", lit(True))
        keys = ["_one_group"]
    blocks = materialize(partitioned_df)
    carryover = _compute_block_carryover(
        blocks, keys, order_by, sum_columns, sorted(set(previous.values()))
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = []
    for name, source in running.items():
        window_columns.append(
            (
                F.sum(source).over(running_window) + zeroifnull(f"_earlier_{source}")
            ).alias(name)
        )
    for name, source in overall.items():
        window_columns.append(
            coalesce(f"_all_{source}", F.sum(source).over(full_window)).alias(name)
        )
    for name, source in previous.items():
        boundary_lag = when(
            row_number().over(block_window) == 1, col(f"_before_{source}")
        )
        window_columns.append(
            boundary_lag.otherwise(lag(source).over(block_window)).alias(name)
        )
    joined = blocks.join(
        broadcast(carryover), struct(*keys, "_block") == col("_piece"), "left"
    )
    return joined.select(*df.columns, *window_columns)


def _compute_block_carryover(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: list[str],
    lag_columns: list[str],
) -> DataFrame:
    block_aggregates = blocks.groupBy(*keys, "_block").agg(
        *[F.sum(source).alias(f"_sum_{source}") for source in sum_columns],
        *[
            max_by(source, struct(*order_by)).alias(f"_last_{source}")
            for source in lag_columns
        ],
    )
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return block_aggregates.select(
        struct(*keys, "_block").alias("_piece"),
        count("*").over(full_window).alias("_pieces"),
        *[
            F.sum(f"_sum_{source}").over(preceding_window).alias(f"_earlier_{source}")
            for source in sum_columns
        ],
        *[
            F.sum(f"_sum_{source}").over(full_window).alias(f"_all_{source}")
            for source in sum_columns
        ],
        *[
            lag(f"_last_{source}").over(group_window).alias(f"_before_{source}")
            for source in lag_columns
        ],
    ).filter("_pieces > 1")


def cumulative_histogram(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add the cumulative and total counts for `exact_percentile`. Expects one row per group and distinct value."""
    return with_window_columns(
        histogram,
        keys,
        [value_column],
        running={"_at_or_below": count_column},
        overall={"_in_group": count_column},
    )


def exact_percentile(value_column: str, percent: int) -> Column:
    """Aggregate a `cumulative_histogram` to the smallest value with at least `percent`% of its group at or below it."""
    return F.min(
        when(col("_at_or_below") * 100 >= col("_in_group") * percent, col(value_column))
    )
