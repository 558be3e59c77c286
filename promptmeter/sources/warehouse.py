"""Readers for historical exports from a warehouse with one dataset per method and one table (shard) per day.

The warehouse infers each table's schema from its first rows, so some payloads are JSON strings and others are structs
with varying schemas. These readers normalize all payloads to JSON strings so the exports can be unioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, element_at, lit, split, to_json
from pyspark.sql.types import StringType, StructField

from promptmeter.catalog import Route
from promptmeter.frames import empty_dataframe, union_all
from promptmeter.sources.folders import Folder
from promptmeter.sources.schemas import WAREHOUSE_ROWS

ACTIVITY_SHARDS = "activity"
LEGACY_SHARDS = "activity_legacy"


@dataclass(frozen=True)
class Export:
    """A set of Parquet files with mergeable schemas and a `json_payload` or `payload` column.

    If set, `dataset_name` and `shard_name` apply to every row. Otherwise each is read from the column of the same
    name. If there is no `shard_name` column, the shard name defaults to the file's parent directory name.
    """

    patterns: tuple[str, ...]
    dataset_name: str | None = None
    shard_name: str | None = None


def shard_folders(root: str, routes: Sequence[Route]) -> list[Export]:
    """Return one export per routed dataset for a warehouse with the layout `<root>/<dataset>/<shard>/`."""
    datasets = dict.fromkeys(route.dataset_name for route in routes)
    return [
        Export(
            (f"{root}/{name}/{ACTIVITY_SHARDS}*", f"{root}/{name}/{LEGACY_SHARDS}*"),
            name,
        )
        for name in datasets
    ]


def read_shards(spark: SparkSession, export: Export) -> DataFrame | None:
    """Read an export, or return `None` if it has no files yet. Paths matched by multiple patterns are read once."""
    paths = sorted(
        {
            path
            for pattern in export.patterns
            for path in Folder(spark, pattern).matches()
        }
    )
    if not paths:
        return None
    df = spark.read.parquet(*paths, mergeSchema=True)
    if "trace" not in df.columns:
        df = df.withColumn("trace", lit(None).cast("string"))
    if export.dataset_name:
        df = df.withColumn("dataset_name", lit(export.dataset_name))
    if export.shard_name:
        df = df.withColumn("shard_name", lit(export.shard_name))
    elif "shard_name" not in df.columns:
        df = df.withColumn(
            "shard_name", element_at(split("_metadata.file_path", "/"), -2)
        )
    payload_cols = [
        _payload_to_json(field)
        for field in df.schema
        if field.name in ("json_payload", "payload")
    ]
    json_payload = coalesce(*payload_cols).alias("json_payload")
    return df.select(
        "insert_id", "dataset_name", "shard_name", "entry_time", "trace", json_payload
    )


def _payload_to_json(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return col(field.name)
    return to_json(field.name, {"ignoreNullFields": "false"})


def read_available_exports(spark: SparkSession, exports: Iterable[Export]) -> DataFrame:
    """Union the existing exports without deduplicating. If none exist, return an empty DataFrame with the schema."""
    export_dfs = [
        df for export in exports if (df := read_shards(spark, export)) is not None
    ]
    return union_all(export_dfs or [empty_dataframe(spark, WAREHOUSE_ROWS)])


def read_warehouse(
    spark: SparkSession, exports: Iterable[Export], routes: Sequence[Route]
) -> DataFrame:
    """Read raw entries from the activity shards of the routed datasets, excluding export error shards."""
    datasets = [route.dataset_name for route in routes]
    df = read_available_exports(
        spark,
        [export for export in exports if export.dataset_name in (None, *datasets)],
    )
    return df.filter(
        col("dataset_name").isin(datasets)
        & col("shard_name").startswith(ACTIVITY_SHARDS)
    )
