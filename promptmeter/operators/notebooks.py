"""Notebook lifecycle and sharing metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    transform,
    when,
)

from promptmeter.functions import fields
from promptmeter.functions.fields import PAYLOAD
from promptmeter.functions.text import resource_id
from promptmeter.operators.routing import filter_methods
from promptmeter.scaling.graphs import shortest_path_lengths
from promptmeter.sources.scratch import materialize

_QUESTION_METHODS = ["InteractSources", "GenerateFreeFormStreamed"]


def _share_recipients() -> Column:
    return when(
        col("method_name") == "ShareNotebook", PAYLOAD.texts("request.grants", "email")
    )


def notebook_lifecycle(entries: DataFrame) -> DataFrame:
    """Summarize the creation, usage, sharing and deletion of each notebook referenced in the notebook entries."""
    is_delete = col("method_name") == "BatchDeleteNotebooks"
    deleted_ids = transform(
        PAYLOAD.texts("request.names"), lambda name: resource_id(name, "notebooks")
    )
    notebook_events = entries.select(
        explode(when(is_delete, deleted_ids).otherwise(array(fields.notebook()))).alias(
            "notebook_id"
        ),
        "method_name",
        "entry_time",
        fields.principal().alias("principal"),
        _share_recipients().alias("recipients"),
    )
    entry_time = col("entry_time")
    return (
        notebook_events.dropna(subset="notebook_id")
        .withColumn("recipient", explode_outer("recipients"))
        .groupBy("notebook_id")
        .agg(
            F.min(when(col("method_name") == "CreateNotebook", entry_time)).alias(
                "created_at"
            ),
            F.min(when(is_delete, entry_time)).alias("deleted_at"),
            F.max(when(~is_delete, entry_time)).alias("last_used"),
            count_if(col("method_name").isin(_QUESTION_METHODS)).alias("questions"),
            count_distinct(when(~is_delete, col("principal"))).alias("users"),
            count_distinct("recipient").alias("shared_with"),
        )
    )


def notebook_share_reach(entries: DataFrame) -> DataFrame:
    """Return the principals reachable from each notebook's creators through shares, with the minimum hop count."""
    calls = filter_methods(entries, ["CreateNotebook", "ShareNotebook"]).select(
        "method_name",
        fields.notebook().alias("notebook_id"),
        fields.principal().alias("principal"),
        explode_outer(_share_recipients()).alias("recipient"),
    )
    calls = materialize(calls.dropna(subset=["notebook_id", "principal"]).distinct())
    creators = calls.filter("method_name = 'CreateNotebook'").selectExpr(
        "notebook_id", "principal AS node"
    )
    shares = calls.dropna(subset="recipient").selectExpr(
        "notebook_id", "principal AS node", "recipient AS target"
    )
    return shortest_path_lengths(creators, shares, ["notebook_id"]).withColumnRenamed(
        "node", "principal"
    )
