"""Flattened views over the log, warehouse and archive. Each `*_view` job also publishes its result as a SQL view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from promptmeter.catalog import ASSISTANT, NOTEBOOK, filter_routes
from promptmeter.functions import fields
from promptmeter.operators import agents, attribution
from promptmeter.operators.dashboard import method_counts
from promptmeter.operators.routing import parse_entries
from promptmeter.operators.views import (
    activity_logs,
    archive_logs,
    notebook_logs,
    publish_view,
)
from promptmeter.plans.inputs import Inputs, Selection
from promptmeter.sources.archive import (
    filter_valid_lines,
    read_archive,
    read_archive_stream,
)
from promptmeter.sources.scratch import scratch_path
from promptmeter.sources.warehouse import read_warehouse, shard_folders
from promptmeter.streaming.ingestion import LiveBadLines


def activity_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish `activity`: assistant entries in 14 columns, with one row per entry and agent name in its engine."""
    inputs = Inputs(spark, folder)
    activity_df = activity_logs(inputs.assistant(), any_case=True)
    return publish_view(
        agents.with_agent_names(activity_df, inputs.agent_names()), "activity"
    )


def activity_latest_agent_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per assistant entry, with the name of the latest agent created in its engine."""
    inputs = Inputs(spark, folder)
    entries = inputs.assistant().select(
        "insert_id",
        "entry_time",
        col("method_name").alias("method"),
        fields.engine().alias("engine_id"),
    )
    return agents.with_agent_names(entries, inputs.agent_names(one_per_engine=True))


def engine_agent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct agent names created in each engine. These cause the join fan-out in the activity view."""
    return agents.agent_names(Inputs(spark, folder).assistant())


def notebook_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish `notebook`: notebook entries from the live log, flattened to 10 columns."""
    return publish_view(
        notebook_logs(Inputs(spark, folder).notebook(), any_case=True), "notebook"
    )


def model_call_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return model call spans with their conversation, model and token counts."""
    calls = Inputs(spark, folder).calls()
    return calls.select(
        "trace_id",
        "span_id",
        "start_time",
        "conversation_id",
        "model",
        "input_tokens",
        "output_tokens",
    )


def trace_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user and full prompt for each trace in the live log."""
    return Inputs(spark, folder).owners("query_text").dropna(subset="trace_id")


def token_usage_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish `token_usage`: every model call with the user and prompt of its trace."""
    inputs = Inputs(spark, folder)
    return publish_view(
        attribution.token_usage(
            inputs.calls(), inputs.owners("query_text"), inputs.spans()
        ),
        "token_usage",
    )


def recent_token_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest model calls with user and prompt, as a sanity check on attribution."""
    inputs = Inputs(spark, folder)
    return attribution.recent_token_usage(inputs.calls(), inputs.activity())


def warehouse_activity_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish `warehouse_activity`: the activity view over all assistant history in the warehouse."""
    entries = parse_entries(Inputs(spark, folder).warehouse(ASSISTANT))
    return publish_view(agents.activity_view(entries), "warehouse_activity")


def sharded_activity_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish `sharded_activity`: the activity view over a warehouse exported as `<dataset>/<shard>/` folders."""
    routes = filter_routes(Inputs(spark, folder).routes, ASSISTANT)
    entries = parse_entries(
        read_warehouse(spark, shard_folders(folder, routes), routes)
    )
    return publish_view(agents.activity_view(entries), "sharded_activity")


def warehouse_notebook_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish `warehouse_notebook`: the notebook view over the warehouse's notebook datasets."""
    return publish_view(
        notebook_logs(parse_entries(Inputs(spark, folder).warehouse(NOTEBOOK))),
        "warehouse_notebook",
    )


def warehouse_trace_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return one user and full prompt per trace in the warehouse's typed chat table, with the candidate count."""
    candidates = attribution.typed_owner_candidates(Inputs(spark, folder).typed_chats())
    return attribution.choose_owners(candidates).drop("entry_time")


def archive_view(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish `archive`: a 13-column view that queries the hourly JSON files under `folder` in place.

    Malformed lines are quarantined in `output`, skipping files already processed for that location. With `strict`,
    malformed lines also fail any query on the view.
    """
    quarantine = LiveBadLines(spark, output or scratch_path(spark, "bad-lines"))
    quarantine.start(read_archive_stream(spark, folder)).awaitTermination()
    return publish_view(
        archive_logs(filter_valid_lines(_read_selected_lines(spark, folder), strict)),
        "archive",
    )


def archive_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count archived calls per method directly from the hourly JSON files under `folder`."""
    return method_counts(
        archive_logs(filter_valid_lines(_read_selected_lines(spark, folder)))
    )


def _read_selected_lines(spark: SparkSession, folder: str) -> DataFrame:
    selection = Selection.of_session(spark)
    return read_archive(spark, folder, selection.first_date, selection.last_date)
