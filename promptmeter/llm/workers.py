"""Helpers for running this package's Python code on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from promptmeter.llm.batches import StringBuffer, chunk_slices
from promptmeter.sources.folders import Folder
from promptmeter.sources.scratch import scratch_path

_ARCHIVE_NAME = "promptmeter-for-workers.zip"

# Worker memory usage scales with Arrow batch size, so use 1/16 of Spark's default.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable in Python workers, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors once per application, so it does not need to be installed there."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("promptmeter", resources.files("promptmeter"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    target = Folder(spark, scratch_path(spark, "library")) / _ARCHIVE_NAME
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def map_texts(
    text: Column,
    func: Callable[[StringBuffer], pa.Array],
    return_type: str,
    chunk_bytes: int = 2**20,
    chunk_rows: int | None = None,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, in bounded chunks of whole strings. Nulls are passed as empty strings."""
    prepare_workers(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        texts = StringBuffer.of(batch)
        return pa.concat_arrays(
            [
                func(texts.part(chunk))
                for chunk in chunk_slices(texts.sizes, chunk_bytes, chunk_rows)
            ]
        )

    return arrow_udf(apply, return_type)(text.cast("string"))
