"""Jobs that compute the seven dashboard results individually or refresh them together."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from promptmeter.catalog import CHAT_METHODS
from promptmeter.frames import union_all
from promptmeter.functions.times import utc_midnight
from promptmeter.maintenance.dashboard_store import DashboardStore
from promptmeter.operators import dashboard
from promptmeter.plans.inputs import Inputs, Selection
from promptmeter.sources.scratch import scratch_path
from promptmeter.streaming.ingestion import LiveRouting

_PERIOD = Selection(first_date=date(2025, 3, 17), last_date=date(2025, 3, 30))
SELECTIONS = {
    "all": Selection(),
    "period": _PERIOD,
    "period_chat": replace(_PERIOD, methods=CHAT_METHODS),
}


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four all-time KPIs: counts of activity view rows, users, sessions and engines."""
    return dashboard.kpis(
        _weighted_counts(spark, folder, "userIamPrincipal", "session_id")
    ).drop("position")


def tokens_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five models by token usage."""
    return dashboard.tokens_by_model(Inputs(spark, folder).calls()).drop("position")


def daily_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily token usage."""
    return dashboard.daily_tokens(Inputs(spark, folder).calls()).drop("position")


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count activity view rows for each of the earliest 30 dates."""
    daily_counts = _weighted_counts(
        spark, folder, utc_midnight("timestamp").alias("timestamp")
    )
    return dashboard.daily_volume(daily_counts).drop("position")


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most active principals."""
    return dashboard.top_users(
        _weighted_counts(spark, folder, "userIamPrincipal")
    ).drop("position")


def top_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most frequent prompts and searches."""
    return dashboard.top_queries(_weighted_counts(spark, folder, "userQuery")).drop(
        "position"
    )


def recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five-row activity feed, ordered by time of day."""
    inputs = Inputs(spark, folder)
    candidates = dashboard.recent_activity_candidates(
        dashboard.dashboard_rows(inputs.assistant())
    )
    weighted_candidates = dashboard.weighted_counts(
        candidates, inputs.agent_names(), *dashboard.FEED_COLUMNS
    )
    return dashboard.recent_activity(weighted_candidates).drop("position")


def dashboard_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all seven results from a single input snapshot and return them unpivoted."""
    return _refresh_dashboard(Inputs(spark, folder), output)


def dashboard_as_captioned(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the dashboard so that its results match their captions.

    Counts each entry once, uses the latest dates and calls, and reports complete totals and labels.
    """
    return _refresh_dashboard(Inputs(spark, folder), output, as_captioned=True)


def reports_from_routed_storage(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    selections: Mapping[str, Selection] = SELECTIONS,
) -> DataFrame:
    """Route new entries to `output` and return unpivoted dashboard results per selection, using only that table."""
    output = output or scratch_path(spark, "routed")
    LiveRouting(spark, output).start(
        Inputs(spark, folder, live=True).routed()
    ).awaitTermination()
    return union_all(
        _refresh_dashboard(
            Inputs(spark, folder, selection=replace(selection, routed_path=output))
        ).select(lit(name).alias("selection"), "*")
        for name, selection in selections.items()
    )


def _weighted_counts(
    spark: SparkSession, folder: str, *keys: Column | str
) -> DataFrame:
    inputs = Inputs(spark, folder)
    return dashboard.weighted_counts(
        dashboard.dashboard_rows(inputs.assistant()), inputs.agent_names(), *keys
    )


def _refresh_dashboard(
    inputs: Inputs, output: str | None = None, as_captioned: bool = False
) -> DataFrame:
    store = DashboardStore(
        inputs.spark, output or scratch_path(inputs.spark, "dashboard")
    )
    agent_names = inputs.agent_names() if inputs.selected.is_partial else None
    store.refresh(
        inputs.assistant(),
        inputs.calls() if inputs.has("trace_spans") else None,
        as_captioned,
        agent_names,
    )
    return dashboard.unpivot_results(store.read())
