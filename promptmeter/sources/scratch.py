"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss, and lets multiple consumers share a
single scan of the raw JSON. Each table gets its own directory, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from promptmeter.session import is_local
from promptmeter.sources.folders import Folder

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table and the metrics collected while writing it."""

    table: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """A path under `spark.checkpoint.dir` that nothing else uses and that lasts until the application ends."""
    folder = (
        Folder(spark, _get_checkpoint_root(spark))
        / f"promptmeter-{label}-{uuid.uuid4().hex}"
    )
    folder.create()
    scope = _scoped_folders.get()
    if scope is None:
        folder.file_system.deleteOnExit(folder.location)
    else:
        scope.append(folder)
    return (folder / "data").path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this block on exit, so they do not accumulate in a streaming job."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.file_system.delete(folder.location, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame backed by the written files."""
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def measure(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize `rows`, collecting the row count, estimated uncompressed size and `metrics` in the same pass."""
    row_size_sql = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, rows.schema)]
    )
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            expr("count(1) AS _rows"),
            expr(f"coalesce(sum({row_size_sql}), 0) AS _bytes"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    observed = dict(observation.get)
    return MaterializedTable(
        materialized_df, observed.pop("_rows"), observed.pop("_bytes"), observed
    )


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{_FIELD_BYTES} + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return str(_FIELD_BYTES)
    return f"{_FIELD_BYTES} + coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="promptmeter-"))
    return spark.sparkContext.getCheckpointDir()
