"""Compact the small loads of a routed table into a replacement table.

The source is never modified. Once readers and the routing job switch to the compacted table, a retention policy can
clean up the source.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, input_file_name, lit

from promptmeter.frames import sum_columns, union_all
from promptmeter.sources.folders import Folder
from promptmeter.sources.routed import read_routed, routed_table

_GROUP = ("product", "method", "event_date")
_STREAM_LOAD = re.compile(r"load=batch-(\d+)")

# The routing stream's checkpoint of processed files, and the backfill quarantine.
_PRESERVED_SIDECAR_DIRS = ("_checkpoint", "_bad_lines")


class CompactionError(RuntimeError):
    """Raised when source and compacted row counts differ, e.g. because a load arrived during compaction."""


def compact_routed(spark: SparkSession, source: str, target: str) -> None:
    """Compact the routed table at `source` into one load in a new folder `target`. Stop routing to `source` first.

    A small (method, date) partition becomes one file, and a large one is split across tasks. Every row is rewritten,
    including duplicates. The output is committed atomically after validating row counts against the source, so an
    interrupted run can simply be restarted. Routing to `target` then resumes where it stopped in `source`.
    """
    source_dir = Folder(spark, source)
    target_dir = Folder(spark, target)
    if target_dir.exists():
        raise FileExistsError(target)

    def write_compacted(staging: Folder) -> None:
        for name in _PRESERVED_SIDECAR_DIRS:
            if (source_dir / name).exists():
                (source_dir / name).copy_to(staging / name)
        for name in _replayable_loads(source_dir.names()):
            (staging / name).create()
        routed_table(spark, staging.path).append(
            read_routed(spark, source), f"merged-{uuid.uuid4().hex}"
        )
        if (
            mismatches := compare_layouts(spark, source, staging.path)
            .filter("entries_before != entries_after")
            .take(3)
        ):
            raise CompactionError(
                f"The copy of {source} differs from it, for example in {mismatches}"
            )

    target_dir.write_once(write_compacted)


def compare_layouts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compare entry and file counts in `source` and `target` by product, method and date, without reading payloads."""

    def count_by_file(path: str, suffix: str) -> DataFrame:
        by_file = (
            read_routed(spark, path)
            .withColumn("file", input_file_name())
            .groupBy(*_GROUP, "file")
        )
        return by_file.agg(
            count("*").alias(f"entries_{suffix}"), lit(1).alias(f"files_{suffix}")
        )

    counts = union_all(
        [count_by_file(source, "before"), count_by_file(target, "after")]
    )
    return counts.groupBy(*_GROUP).agg(
        *sum_columns("entries_before", "entries_after", "files_before", "files_after")
    )


def _replayable_loads(names: list[str]) -> list[str]:
    """Return loads that may be replayed and so need an empty marker folder. A stream replays only its latest batch."""
    batches = {
        name: int(match[1]) for name in names if (match := _STREAM_LOAD.fullmatch(name))
    }
    latest = max(batches, key=batches.get, default=None)
    return [
        name
        for name in names
        if name == latest
        or not (name in batches or name.startswith(("load=merged-", "load=_")))
    ]
