"""The routed table: raw entries in Parquet, partitioned by product, method and date."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from promptmeter.catalog import Route
from promptmeter.functions.text import map_lookup
from promptmeter.functions.times import utc_date
from promptmeter.sources.appends import AppendTable

Origin = Literal["live", "archive", "warehouse"]

_SCHEMA = (
    "insert_id string, product string, method string, event_date date, entry_time timestamp, "
    "trace string, json_payload string, origin string"
)


def with_route(
    entries: DataFrame, routes: Sequence[Route], by: str = "method_name"
) -> DataFrame:
    """Add the partition columns: `product`, lowercase `method`, and `event_date` derived from `entry_time`.

    `by` is the column used to look up the route, either `method_name` or `dataset_name`.
    """
    return entries.withColumns(
        {
            "product": map_lookup(
                by, {getattr(route, by): route.product for route in routes}
            ),
            "method": map_lookup(
                by, {getattr(route, by): route.method_name.lower() for route in routes}
            ),
            "event_date": utc_date("entry_time"),
        }
    )


def routed_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the routed table at `path`. Live ingestion, backfills and migrations all append using this layout."""
    return AppendTable(spark, path, _SCHEMA, ("product", "method", "event_date"))


def write_routed(
    routed_df: DataFrame, path: str, load_id: str, origin: Origin = "live"
) -> None:
    """Append routed entries. Idempotent per `load_id`."""
    routed_table(routed_df.sparkSession, path).append(
        routed_df.withColumn("origin", lit(origin)), load_id
    )


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read the unparsed entries. Methods without rows have no partition, and a table with no partitions is empty."""
    return routed_table(spark, path).read()


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the quarantine table for entries rejected by routing, partitioned by reason."""
    schema = "insert_id string, log_name string, entry_time timestamp, json_payload string, reason string"
    return AppendTable(spark, path, schema, ("reason",))
