"""Backfill the routed table with historical data from the warehouse and the archive."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from promptmeter.catalog import Route
from promptmeter.maintenance.merges import ENTRY_KEY_COLUMNS, find_missing_rows
from promptmeter.operators.routing import filter_log, filter_methods
from promptmeter.sources.archive import (
    bad_line_table,
    filter_invalid_lines,
    filter_valid_lines,
)
from promptmeter.sources.routed import (
    read_routed,
    routed_table,
    with_route,
    write_routed,
)
from promptmeter.sources.scratch import materialize, scratch_scope


class MigrationError(RuntimeError):
    """Raised when the migrated row counts in the routed table do not match the warehouse."""


def migrate_warehouse(
    warehouse: DataFrame, path: str, routes: Sequence[Route]
) -> DataFrame:
    """Copy warehouse entries to the routed table once, reconcile counts per dataset, and return the migrated rows.

    Entries are routed by dataset, regardless of their payload.
    """
    routed = with_route(warehouse, routes, by="dataset_name")
    write_routed(routed, path, "warehouse-history", origin="warehouse")
    migrated = read_routed(warehouse.sparkSession, path).filter("origin = 'warehouse'")
    count_diffs = (
        routed.selectExpr("method", "1 AS missing")
        .unionByName(migrated.selectExpr("method", "-1 AS missing"))
        .groupBy("method")
        .agg(F.sum("missing").alias("missing"))
    )
    if mismatches := dict(count_diffs.filter("missing != 0").collect()):
        raise MigrationError(f"Rows missing from {path}, by method: {mismatches}")
    return migrated


def routable_lines(
    lines: DataFrame, log_name: str, routes: Sequence[Route]
) -> DataFrame:
    """Return valid archive lines that have an `insert_id` and pass the routing filters, with route columns added."""
    lines_with_id = filter_log(filter_valid_lines(lines), log_name).dropna(
        subset="insert_id"
    )
    return with_route(
        filter_methods(lines_with_id, [route.method_name for route in routes]), routes
    )


def quarantine_bad_lines(lines: DataFrame, path: str) -> None:
    """Append invalid lines to the quarantine table at `path`, skipping those already present."""
    quarantine = bad_line_table(lines.sparkSession, path)
    quarantine.append(
        filter_invalid_lines(lines).exceptAll(quarantine.read()), _new_load_id()
    )


def backfill(
    lines: DataFrame,
    path: str,
    quarantine_path: str,
    log_name: str,
    routes: Sequence[Route],
) -> None:
    """Insert the first occurrence of each archived entry missing from the routed table, and quarantine invalid lines.

    The backfill is idempotent and never modifies existing rows.
    """
    with scratch_scope():
        # Downstream steps need the raw text only for invalid lines.
        invalid_text = when(col("quality") == "bad", col("line_text"))
        parsed = materialize(lines.drop("line").withColumn("line_text", invalid_text))
        quarantine_bad_lines(parsed, quarantine_path)
        candidates = routable_lines(parsed, log_name, routes).drop(
            "line_text", "log_name", "quality"
        )
        missing = find_missing_rows(
            candidates,
            routed_table(lines.sparkSession, path),
            ENTRY_KEY_COLUMNS,
            ["file_path", "line_no"],
        )
        write_routed(missing, path, _new_load_id(), origin="archive")


def _new_load_id() -> str:
    return f"archive-{uuid.uuid4().hex}"
