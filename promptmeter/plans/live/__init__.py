"""Streaming jobs. Each processes the files that arrived since its last run, writes to `output` and stops.

To run a job continuously, call `start` on its table with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators.routing import filter_log
from promptmeter.operators.views import archive_listing
from promptmeter.plans.inputs import Inputs
from promptmeter.sources.archive import read_archive_stream
from promptmeter.sources.scratch import scratch_path
from promptmeter.streaming.aggregates import (
    LiveAgentNames,
    LiveApproxKpis,
    LiveDailySeries,
)
from promptmeter.streaming.alerts import LiveTokenAlerts
from promptmeter.streaming.dashboard import LiveDashboard
from promptmeter.streaming.feedback import LiveRatedAnswers
from promptmeter.streaming.ingestion import (
    LiveArchive,
    LiveArchiveLoad,
    LiveRouting,
    LiveDeduplicatedEntries,
)
from promptmeter.streaming.views import LiveActivity, LiveNotebook, LiveTokenUsage
from promptmeter.streaming.visits import LiveVisits


def stream_route_entries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route entries to a table partitioned by product, method and date."""
    return (
        LiveRouting(spark, _resolve_output_path(spark, output))
        .catch_up(_streaming_inputs(spark, folder).routed())
        .drop("origin")
    )


def stream_archive_entries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive the activity log as JSON, partitioned by hour."""
    return archive_listing(
        LiveArchive(spark, _resolve_output_path(spark, output)).catch_up(
            _streaming_inputs(spark, folder).activity()
        )
    )


def stream_drop_redeliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once activity log into a table with one row per entry."""
    inputs = _streaming_inputs(spark, folder)
    return LiveDeduplicatedEntries(spark, _resolve_output_path(spark, output)).catch_up(
        filter_log(inputs.entries(), inputs.log_name)
    )


def stream_archive_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load each new archive file under `folder` into a flat table exactly once and list all loaded files."""
    table = LiveArchiveLoad(spark, _resolve_output_path(spark, output))
    table.start(read_archive_stream(spark, folder)).awaitTermination()
    return table.loaded_files()


def stream_activity_view(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the activity view, handling late-arriving agent names."""
    return LiveActivity(spark, _resolve_output_path(spark, output)).catch_up(
        _streaming_inputs(spark, folder).assistant()
    )


def stream_notebook_view(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten notebook calls into the notebook table."""
    return LiveNotebook(spark, _resolve_output_path(spark, output)).catch_up(
        _streaming_inputs(spark, folder).notebook()
    )


def stream_token_usage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Attribute tokens to users from separate span and entry streams, regardless of arrival order."""
    inputs = _streaming_inputs(spark, folder)
    return LiveTokenUsage(spark, _resolve_output_path(spark, output)).catch_up(
        inputs.calls(), inputs.activity()
    )


def stream_daily_series(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily counts of assistant entries and tokens."""
    inputs = _streaming_inputs(spark, folder)
    return LiveDailySeries(spark, _resolve_output_path(spark, output)).catch_up(
        inputs.assistant(), inputs.calls()
    )


def stream_dashboard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update all seven dashboard results with exact values and return them unpivoted."""
    inputs = _streaming_inputs(spark, folder)
    return LiveDashboard(spark, _resolve_output_path(spark, output)).catch_up(
        inputs.assistant(), inputs.calls()
    )


def stream_approx_kpis(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain approximate daily KPIs with state that does not grow with the number of users."""
    return LiveApproxKpis(spark, _resolve_output_path(spark, output)).catch_up(
        _streaming_inputs(spark, folder).assistant()
    )


def stream_agent_names(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each agent's latest name from out-of-order create and update events."""
    return LiveAgentNames(spark, _resolve_output_path(spark, output)).catch_up(
        _streaming_inputs(spark, folder).activity()
    )


def stream_user_visits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's activity into visits, extending or merging them as late entries arrive."""
    return LiveVisits(spark, _resolve_output_path(spark, output)).catch_up(
        _streaming_inputs(spark, folder).routed()
    )


def stream_token_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Alert on conversations that use at least 20,000 tokens within an hour."""
    return LiveTokenAlerts(spark, _resolve_output_path(spark, output)).catch_up(
        _streaming_inputs(spark, folder).calls()
    )


def stream_rated_answers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join votes to the answers they rate as both arrive."""
    return LiveRatedAnswers(spark, _resolve_output_path(spark, output)).catch_up(
        _streaming_inputs(spark, folder).activity()
    )


def _streaming_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder, live=True)


def _resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or scratch_path(spark, "stream")
