"""Full-refresh tables stored as versioned snapshots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from promptmeter.sources.folders import Folder


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned snapshot folders under `path`, each committed atomically. Readers use the latest version."""

    spark: SparkSession
    path: str

    def latest(self) -> int:
        """Return the latest snapshot version, or -1 if there is none."""
        names = Folder(self.spark, self.path).names()
        return max((int(name.removeprefix("refresh=")) for name in names), default=-1)

    def folder(self, version: int) -> Folder:
        """Return the folder for the given snapshot version."""
        return Folder(self.spark, self.path) / f"refresh={version}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the next snapshot under `path` and return a DataFrame that reads from it."""
    store = SnapshotStore(df.sparkSession, path)
    folder = store.folder(store.latest() + 1)
    folder.write_once(lambda staging_folder: df.write.parquet(staging_folder.path))
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
