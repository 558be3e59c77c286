"""Upserts into plain Parquet, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from promptmeter.sources.folders import Folder, read_files, write_files

_COMPACTION_MARKER = "_folded"


class _CompactionInfo(NamedTuple):
    """A version's compaction level and the earliest batch it contains."""

    level: int
    first: int


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as versioned batches of changes.

    Each batch is committed atomically as `version=<n>`. Existing versions are skipped, so replaying a batch is
    idempotent. Reads return the latest row per key, or combine each key's rows with `merge` if provided.

    Compaction is tiered: once a level has `fold_after` versions, they are compacted into the next version to reach it
    and are no longer read. Both read and write amplification are logarithmic in the number of batches.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()
    fold_after: int | None = 15

    def has_version(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return self._folder(version).exists()

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot of the table.

        `predicate` is pushed below the merge, so if it matches a stored row it must match all later rows for that key.
        """
        versions = self._live_versions()
        df = self._read_versions(versions)
        if predicate is not None:
            df = df.filter(predicate)
        return (
            (self._combined(df) if len(versions) > 1 else df)
            .filter("NOT removed")
            .select(*self._columns)
        )

    def read_unmerged(self) -> DataFrame:
        """Read rows without applying `merge`, avoiding a redundant shuffle when the caller aggregates them anyway."""
        return self._read_versions(self._live_versions()).select(*self._columns)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert a batch with at most one row per key. Keys whose optional `removed` column is true are deleted."""
        if "removed" not in changes_df.columns:
            changes_df = changes_df.withColumn("removed", lit(False))
        batch_df = changes_df.select(*self._columns, "removed")
        self._folder(version).write_once(
            lambda folder: self._write(batch_df, version, folder)
        )

    def _write(self, df: DataFrame, version: int, folder: Folder) -> None:
        active_versions = self._live_versions()
        if active_versions and version < max(active_versions):
            raise ValueError(
                f"Version {version} is older than version {max(active_versions)} of {self.path}."
            )
        to_compact, level, threshold = [], 0, self.fold_after or math.inf
        while (
            len(
                level_versions := [
                    v for v in active_versions if active_versions[v].level == level
                ]
            )
            >= threshold
        ):
            to_compact, level = level_versions + to_compact, level + 1
        if to_compact:
            df = self._combined(
                self._read_versions(to_compact).unionByName(
                    df.withColumn("version", lit(version))
                )
            )
            # Tombstones must be retained while an older version may still contain the key.
            df = (
                df.filter("NOT removed")
                if len(to_compact) == len(active_versions)
                else df
            )
        write_files(df, folder, self.partition_by)
        if to_compact:
            (
                folder
                / _COMPACTION_MARKER
                / f"{level}-{active_versions[min(to_compact)].first}"
            ).create()

    def _combined(self, df: DataFrame) -> DataFrame:
        if self.merge is not None:
            return self.merge(df.select(*self._columns)).select(
                *self._columns, lit(False).alias("removed")
            )
        value_cols = [name for name in self._columns if name not in self.keys]
        latest_df = df.groupBy(*self.keys).agg(
            max_by(struct(*value_cols, "removed"), "version").alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*")

    def _live_versions(self) -> dict[int, _CompactionInfo]:
        """Return the versions that have not been compacted into a later version."""
        active_versions, compacted_from = {}, math.inf
        all_versions = [
            int(name.removeprefix("version="))
            for name in Folder(self.spark, self.path).names()
        ]
        for version in sorted(all_versions, reverse=True):
            if version < compacted_from:
                (marker,) = (self._folder(version) / _COMPACTION_MARKER).names() or [
                    f"0-{version}"
                ]
                active_versions[version] = _CompactionInfo(*map(int, marker.split("-")))
                compacted_from = active_versions[version].first
        return active_versions

    def _read_versions(self, versions: Iterable[int]) -> DataFrame:
        paths = [self._folder(version).path for version in versions]
        return read_files(
            Folder(self.spark, self.path),
            paths,
            f"{self.schema}, removed boolean, version bigint",
        )

    def _folder(self, version: int) -> Folder:
        return Folder(self.spark, self.path) / f"version={version}"

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
