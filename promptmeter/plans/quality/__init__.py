"""Data quality reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from promptmeter.maintenance.history import routable_lines
from promptmeter.operators import payload_shapes, quality
from promptmeter.plans.inputs import Inputs, Selection
from promptmeter.sources.archive import parse_lines


def source_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Report which warehouse datasets contain data and how many dates each is missing."""
    inputs = Inputs(spark, folder)
    return quality.source_availability(inputs.warehouse(), inputs.routes)


def reconcile_archive_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Return entries whose row counts differ between the archive and the warehouse."""
    inputs = Inputs(spark, folder)
    archived_entries = routable_lines(
        parse_lines(inputs.archive_lines()), inputs.log_name, inputs.routes
    )
    return quality.reconcile(archived_entries, inputs.warehouse())


def model_call_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid model calls and tokens missing from the dashboard total, per date."""
    return quality.model_call_quality(Inputs(spark, folder).calls())


def payload_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile payload paths and JSON types per method to detect schema drift and type conflicts."""
    return payload_shapes.payload_schema_profile(Inputs(spark, folder).activity())


def delivery_lag_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report delivery lag against the two-minute SLA per date and product."""
    # Arrival timestamps are only available in the raw log.
    raw_log_selection = replace(Selection.of_session(spark), routed_path="")
    return quality.delivery_lag_daily(
        Inputs(spark, folder, selection=raw_log_selection).routed()
    )
