"""Log ingestion jobs: routing, archiving, migration, backfill and incremental loads.

Each `output` tracks which log files have been processed. A job can therefore be rerun as new files arrive, even with
out-of-order timestamps, without skipping or duplicating entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.deploy import Settings, deploy, describe_views
from promptmeter.functions import fields
from promptmeter.maintenance.compaction import compact_routed, compare_layouts
from promptmeter.maintenance.history import backfill, migrate_warehouse
from promptmeter.operators.routing import parse_entries, unrouted_entries
from promptmeter.operators.views import archive_listing
from promptmeter.plans.inputs import Inputs
from promptmeter.sources.archive import parse_lines
from promptmeter.sources.folders import Folder
from promptmeter.sources.routed import read_routed
from promptmeter.sources.scratch import scratch_path
from promptmeter.streaming.daily_usage import DailyUsage
from promptmeter.streaming.ingestion import LiveArchive, LiveQuarantine, LiveRouting


def route_entries_to_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write routed entries from new input files, partitioned by product, method and date, and return the table."""
    table = LiveRouting(spark, output or scratch_path(spark, "routed"))
    return table.catch_up(Inputs(spark, folder, live=True).routed()).drop("origin")


def archive_entries_hourly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive activity log entries from new input files as hourly JSON files and return the archive contents."""
    archive = LiveArchive(spark, output or scratch_path(spark, "archive"))
    return archive_listing(
        archive.catch_up(Inputs(spark, folder, live=True).activity())
    )


def quarantine_unrouted_entries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine every entry that routing would silently drop, recording the reason."""
    inputs = Inputs(spark, folder, live=True)
    quarantine = LiveQuarantine(spark, output or scratch_path(spark, "quarantine"))
    return quarantine.catch_up(
        unrouted_entries(inputs.entries(), inputs.log_name, inputs.routes)
    )


def deploy_end_to_end(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route the log, publish the activity, notebook and token views, and return a summary of each view."""
    settings = Settings(
        Inputs(spark, folder).project_id,
        folder,
        output or scratch_path(spark, "routed"),
    )
    deploy(spark, settings)
    return describe_views(spark, settings).drop("rows_with_principal")


def migrate_warehouse_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Migrate warehouse history to the routed table and return it with each entry's principal and query."""
    inputs = Inputs(spark, folder)
    output = output or scratch_path(spark, "routed")
    migrated = migrate_warehouse(inputs.warehouse(), output, inputs.routes).drop(
        "origin"
    )
    return parse_entries(migrated).select(
        *migrated.columns,
        fields.principal().alias("principal"),
        fields.user_query().alias("user_query"),
    )


def backfill_from_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write routed entries, backfill missing ones from the archive, and return all entries with their origin."""
    inputs = Inputs(spark, folder)
    output = output or scratch_path(spark, "routed")
    LiveRouting(spark, output).start(
        Inputs(spark, folder, live=True).routed()
    ).awaitTermination()
    backfill(
        parse_lines(inputs.archive_lines()),
        output,
        f"{output}/_bad_lines/archive",
        inputs.log_name,
        inputs.routes,
    )
    return parse_entries(read_routed(spark, output)).select(
        "insert_id",
        "entry_time",
        "product",
        "method",
        fields.principal().alias("principal"),
        "origin",
    )


def compacted_routed_copy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compact the routed table into a new table and compare their entry and file counts per method and date.

    The source is the routed path in the session config. If it is unset, the log is routed first.
    """
    source = Inputs(spark, folder).selected.routed_path
    output = output or scratch_path(spark, "compacted")
    if not source:
        source = scratch_path(spark, "routed")
        LiveRouting(spark, source).start(
            Inputs(spark, folder, live=True).routed()
        ).awaitTermination()
    elif not Folder(spark, source).exists():
        raise FileNotFoundError(source)
    compact_routed(spark, source, output)
    return compare_layouts(spark, source, output)


def refresh_daily_usage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load new input files into the daily usage table by arrival week, oldest first, and return the table."""
    usage = DailyUsage(spark, output or scratch_path(spark, "daily-usage"))
    return usage.catch_up(Inputs(spark, folder, live=True).routed())
