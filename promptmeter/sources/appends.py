"""Idempotent appends to a partitioned table, so rerunning a load does not duplicate rows."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promptmeter.frames import empty_dataframe
from promptmeter.sources.folders import Folder, read_files, write_files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class AppendTable:
    """A Hive-style partitioned table with the load ID as its top-level partition.

    Each load is written to a hidden staging folder and committed atomically with one rename, regardless of file
    count. Readers never see a partial load, and an interrupted load is rewritten on retry.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame before the first load. Supports partition pruning."""
        return self._read([self.path] if self._root.exists() else [])

    def read_dates(self, dates: Iterable[date | None]) -> DataFrame:
        """Read the given `event_date` partitions without listing the files of other dates."""
        partition_values = ",".join(
            day.isoformat() if day else _NULL_PARTITION for day in dates
        )
        return self._read(self._partitions(event_date=f"{{{partition_values}}}"))

    def dates(self, **partition_filters: str) -> set[date]:
        """Return the non-null `event_date` partition values, filtered by `load` or other partition columns."""
        matches = (
            re.search(r"/event_date=(\d[^/]*)", path)
            for path in self._partitions(**partition_filters)
        )
        return {date.fromisoformat(match[1]) for match in matches if match}

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append `df`, unless `load_id` has already been committed."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id):
            raise ValueError(f"A load id must be a plain file name, not {load_id!r}.")
        (self._root / f"load={load_id}").write_once(
            lambda folder: self._write(df, folder)
        )

    def sql_name(self) -> str:
        """Return a path-based SQL identifier for this Parquet table, so each query picks up new loads.

        Spark SQL infers the schema from a data file, so a zero-row file is written first if the table has none.
        """
        if not self.read().inputFiles():
            null_partition_path = "/".join(
                f"{name}={_NULL_PARTITION}" for name in self.partition_by
            )
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
            (self._root / "load=_schema").write_once(
                lambda folder: write_files(empty_df, folder / null_partition_path)
            )
        return self._root.sql_name

    def _partitions(self, **patterns: str) -> list[str]:
        partition_columns = ("load", *self.partition_by)
        return (
            self._root
            / "/".join(
                f"{name}={patterns.get(name, '*')}" for name in partition_columns
            )
        ).matches()

    def _read(self, paths: list[str]) -> DataFrame:
        return read_files(
            self._root, paths, f"{self.schema}, load string", self.file_format
        ).select(*self._columns)

    def _write(self, df: DataFrame, folder: Folder) -> None:
        write_files(
            df.select(*self._columns), folder, self.partition_by, self.file_format
        )

    @property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
