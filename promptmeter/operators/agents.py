"""Derive agent names from the administrative calls in the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from promptmeter.catalog import UI_EVENT_METHOD
from promptmeter.frames import union_all
from promptmeter.functions import events, fields
from promptmeter.functions.documents import evaluate_once
from promptmeter.operators.routing import filter_methods, payload_may_contain
from promptmeter.operators.views import ACTIVITY_PROFILE, activity_logs, flatten
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ordered import with_window_columns
from promptmeter.sources.scratch import materialize

CREATION_COLUMNS = ("home_engine_id", "agent_name")

_NAMING_METHODS = ("CreateAgent", "UpdateAgent")


def latest_names(df: DataFrame, keys: Sequence[str], name: str, time: str) -> DataFrame:
    """Return the latest non-null `name` and its `time` per key. Null times are oldest; the smallest name wins ties."""
    sort_key = struct(
        col(time).isNull().alias("undated"),
        (-unix_micros(time)).alias("age"),
        name,
        time,
    )
    latest = df.dropna(subset=name).groupBy(*keys).agg(F.min(sort_key).alias("latest"))
    return latest.select(*keys, f"latest.{name}", f"latest.{time}")


def agent_names(entries: DataFrame, one_per_engine: bool = False) -> DataFrame:
    """Return distinct (`engine_id`, `agent_display_name`) pairs from `CreateAgent` entries, including null names.

    With `one_per_engine`, only the latest name of each engine is kept.
    """
    creations = filter_methods(entries, ["CreateAgent"]).select(
        fields.home_engine().alias("engine_id"),
        fields.agent_name().alias("agent_display_name"),
        "entry_time",
    )
    if one_per_engine:
        return latest_names(
            creations, ["engine_id"], "agent_display_name", "entry_time"
        ).drop("entry_time")
    return creations.drop("entry_time").distinct()


def with_agent_names(activity: DataFrame, names: DataFrame) -> DataFrame:
    """Add `agent_display_name`, falling back to `engine_id`. Each row fans out to one per agent name of its engine."""
    joined = lookup_join(activity, names, ["engine_id"])
    return joined.select(
        *activity.columns,
        coalesce("agent_display_name", "engine_id").alias("agent_display_name"),
    )


def activity_view(
    entries: DataFrame, any_case: bool = False, one_per_engine: bool = False
) -> DataFrame:
    """Build the 14-column activity view of assistant entries, with agent names from their `CreateAgent` calls."""
    return with_agent_names(
        activity_logs(entries, any_case), agent_names(entries, one_per_engine)
    )


def activity_with_creations(entries: DataFrame) -> DataFrame:
    """Return `activity_logs` with `any_case=True`, plus `home_engine_id` and `agent_name` for `CreateAgent` entries.

    A job that stores these rows can resolve agent names without a second pass over the payloads; see `created_names`.
    """
    return flatten(
        entries.withColumns(creation_columns()),
        ACTIVITY_PROFILE,
        any_case=True,
        keep=CREATION_COLUMNS,
    )


def creation_columns() -> dict[str, Column]:
    """Return the expressions for `CREATION_COLUMNS`, which are null except for `CreateAgent` entries."""
    is_create = col("method_name") == "CreateAgent"
    return dict(
        zip(
            CREATION_COLUMNS,
            (
                when(is_create, fields.home_engine()),
                when(is_create, fields.agent_name()),
            ),
        )
    )


def created_names(activity: DataFrame) -> DataFrame:
    """Return the equivalent of `agent_names` from the output of `activity_with_creations`."""
    creations = activity.filter("home_engine_id IS NOT NULL")
    return creations.selectExpr(
        "home_engine_id AS engine_id", "agent_name AS agent_display_name"
    ).distinct()


def current_agent_names(entries: DataFrame) -> DataFrame:
    """Return each agent's latest name from create and update calls. Uses one aggregation, so it supports streaming."""
    updates = filter_methods(entries, _NAMING_METHODS).select(
        fields.agent().alias("agent_id"),
        fields.agent_name().alias("agent_name"),
        col("entry_time").alias("named_at"),
    )
    return latest_names(
        updates.dropna(subset="agent_id"), ["agent_id"], "agent_name", "named_at"
    )


def agent_name_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of agent names, with the page view count for each validity period.

    Renames and views are unioned into one timeline per agent, and the running rename count assigns each view to a
    version. This avoids a range join, which would pair each view with every version of its agent.
    """
    agent_events = materialize(_build_agent_timeline(entries))
    name_events = agent_events.dropna(subset="agent_name")
    with_previous = with_window_columns(
        name_events, ["agent_id"], ["time"], previous={"before": "agent_name"}
    )
    renames = with_previous.filter("NOT agent_name <=> before").selectExpr(
        "agent_id", "time", "agent_name", "1 AS renamings", "0L AS views"
    )
    views = agent_events.filter("views > 0").selectExpr(
        "agent_id", "time", "0 AS renamings", "views"
    )
    timeline = union_all([renames, views])
    versioned = with_window_columns(
        timeline, ["agent_id"], ["time", "views"], running={"version": "renamings"}
    )

    # Each rename also sets `valid_to` on the previous version.
    is_end = col("versions_back") == 1
    return (
        versioned.withColumn("versions_back", explode(sequence(lit(0), "renamings")))
        .groupBy(
            "agent_id",
            (col("version") - col("versions_back")).cast("int").alias("version"),
        )
        .agg(
            F.min(when(~is_end, col("agent_name"))).alias("agent_name"),
            F.min("time").alias("valid_from"),
            F.min(when(is_end, col("time"))).alias("valid_to"),
            F.sum("views").alias("page_views"),
        )
        .filter("version > 0")
    )


def _build_agent_timeline(entries: DataFrame) -> DataFrame:
    """Return the minimum `agent_name` and the number of page `views` per `agent_id` and `time`."""
    is_name_event = col("method_name") != UI_EVENT_METHOD
    agent_id = when(is_name_event, fields.agent()).when(
        events.is_event(events.PAGE_VIEW), events.visited_agent()
    )
    return (
        filter_methods(entries, [*_NAMING_METHODS, UI_EVENT_METHOD])
        .filter(payload_may_contain([*_NAMING_METHODS, events.PAGE_VIEW]))
        .withColumn("agent_id", evaluate_once(agent_id))
        .dropna(subset=["agent_id", "entry_time"])
        .select(
            "agent_id",
            "entry_time",
            "method_name",
            when(is_name_event, fields.agent_name()).alias("agent_name"),
        )
        .groupBy("agent_id", col("entry_time").alias("time"))
        .agg(
            F.min("agent_name").alias("agent_name"),
            count_if(~is_name_event).alias("views"),
        )
    )
