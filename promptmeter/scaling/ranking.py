"""Top-k rankings. Each task computes a local top-k, so no task sorts an entire table or group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, monotonically_increasing_id, row_number


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, with a 1-based `position` column."""
    return _with_position(df.orderBy(*order_by).limit(k), order_by)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position` column.

    Spark also applies the `row_number` limit before the shuffle, so a skewed group shuffles `k` rows per input task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def order_by_date(
    series: DataFrame, limit: int | None = None, latest: bool = False
) -> DataFrame:
    """Sort a time series with one row per `date` in ascending order and add a `position` column.

    `limit` keeps the earliest dates, or the most recent ones if `latest` is set.
    """
    if limit is not None:
        series = series.orderBy(desc("date") if latest else "date").limit(limit)
    return _with_position(series, ["date"])


def _with_position(small_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and number rows in one partition, where IDs count up from 0. A limit or date range must bound the input."""
    sorted_df = small_df.repartition(1).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(
        "position", (monotonically_increasing_id() + 1).cast("int")
    )
