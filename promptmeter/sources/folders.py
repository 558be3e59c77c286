"""Path and file I/O utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from promptmeter.frames import empty_dataframe
from promptmeter.session import TIMESTAMP_STATS_SETTINGS, is_local, session_settings

# Parallel partition discovery launches one task per folder, which pays off on a cluster but not in local mode.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
}

# AQE is needed to split skewed partitions. It must not coalesce small partitions into a few tasks, though, because the
# cost of a small load depends on its file count rather than its size.
_BALANCED_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@dataclass(frozen=True)
class Folder:
    """A file or folder accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.location.getName()

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, self._qualified.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._qualified.toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of segments in the absolute path."""
        return self._qualified.depth()

    @property
    def sql_name(self) -> str:
        """The Spark SQL identifier for the Parquet table at this path."""
        return f"parquet.`{self._qualified.toString().replace('`', '``')}`"

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self.file_system.mkdirs(self.location)

    def names(self) -> list[str]:
        """Return sorted child names, excluding those Spark treats as hidden. A missing folder gives an empty list."""
        if not self.exists():
            return []
        child_names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.location)
        )
        return sorted(name for name in child_names if not name.startswith(("_", ".")))

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the full matching paths."""
        return [
            status.getPath().toString()
            for status in self.file_system.globStatus(self.location) or []
        ]

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, which must not exist yet."""
        with closing(self.file_system.create(self.location, False)) as stream:
            stream.write(content)

    def copy_to(self, target: Folder) -> None:
        """Copy a small file or folder to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy_args = (
            self.file_system,
            self.location,
            target.file_system,
            target.location,
        )
        delete_source = False
        if not copy(*copy_args, delete_source, self.file_system.getConf()):
            raise OSError(f"Could not copy {self.path} to {target.path}")

    def move_to(self, target: Folder) -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.location, target.location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_once(self, write_fn: Callable[[Folder], None]) -> None:
        """Create the folder atomically using `write_fn`, unless it already exists.

        `write_fn` writes to a hidden sibling staging folder, which is then renamed. Failed attempts stay hidden.
        """
        if not self.exists():
            staging_folder = self.parent / f"_attempt-{uuid.uuid4().hex}"
            write_fn(staging_folder)
            staging_folder.move_to(self)

    @cached_property
    def location(self) -> JavaObject:
        """The Hadoop `Path` object."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop `FileSystem` for this path."""
        return self.location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def _qualified(self) -> JavaObject:
        return self.file_system.makeQualified(self.location)


def driver_side_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that makes Spark list files on the driver when in local mode."""
    return session_settings(spark, _DRIVER_LISTING_SETTINGS if is_local(spark) else {})


def read_files(
    table_root: Folder, paths: Sequence[str], schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read `paths`, which are `table_root` or partitions under it. Return an empty DataFrame if there are no paths."""
    if not paths:
        return empty_dataframe(table_root.spark, schema)
    with driver_side_listing(table_root.spark):
        return table_root.spark.read.load(
            list(paths), file_format, schema, basePath=table_root.path
        )


def write_files(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write `df` to a new folder, rebalanced so small partitions get one file and large ones are split across tasks."""
    with session_settings(
        df.sparkSession,
        TIMESTAMP_STATS_SETTINGS | (_BALANCED_WRITE_SETTINGS if partition_by else {}),
    ):
        df.hint("rebalance", *partition_by).write.save(
            folder.path, file_format, partitionBy=partition_by
        )
