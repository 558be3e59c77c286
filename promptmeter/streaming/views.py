"""Streaming versions of the activity, notebook and token usage views.

Agent names and trace owners are joined at read time. A late-arriving name or owner affects every earlier row of its
engine or trace, so joining at write time would mean rewriting a large part of the table for a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from promptmeter.functions.times import utc_date
from promptmeter.operators.agents import (
    CREATION_COLUMNS,
    activity_with_creations,
    created_names,
    with_agent_names,
)
from promptmeter.operators.attribution import (
    OWNER_METHODS,
    USAGE_COLUMNS,
    choose_owners,
    owner_candidates,
    token_usage,
)
from promptmeter.operators.routing import filter_methods
from promptmeter.operators.views import (
    ACTIVITY_PROFILE,
    NOTEBOOK_PROFILE,
    notebook_logs,
    view_schema,
)
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.scratch import materialize
from promptmeter.sources.upserts import UpsertTable
from promptmeter.streaming.live import LiveTable, load_id


@dataclass(frozen=True)
class LiveActivity(LiveTable):
    """The activity view, built from a stream of assistant entries."""

    def prepare(self, entries: DataFrame) -> DataFrame:
        return activity_with_creations(entries).withColumn(
            "event_date", utc_date("timestamp")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(batch_df, load_id(batch_id))

    def read(self) -> DataFrame:
        activity = self._table.read()
        return with_agent_names(
            activity.drop("event_date", *CREATION_COLUMNS), created_names(activity)
        )

    @property
    def _table(self) -> AppendTable:
        schema = f"{view_schema(ACTIVITY_PROFILE)}, home_engine_id string, agent_name string, event_date date"
        return AppendTable(self.spark, self.path, schema, ("event_date",))


@dataclass(frozen=True)
class LiveNotebook(LiveTable):
    """The notebook view, built from a stream of notebook entries."""

    def prepare(self, entries: DataFrame) -> DataFrame:
        return notebook_logs(entries, any_case=True).withColumn(
            "event_date", utc_date("timestamp")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(batch_df, load_id(batch_id))

    def read(self) -> DataFrame:
        return self._table.read().drop("event_date")

    @property
    def _table(self) -> AppendTable:
        return AppendTable(
            self.spark,
            self.path,
            f"{view_schema(NOTEBOOK_PROFILE)}, event_date date",
            ("event_date",),
        )


@dataclass(frozen=True)
class LiveTokenUsage(LiveTable):
    """The token usage view, built from streams of model calls and parsed entries with any ordering or lateness."""

    def prepare(self, calls: DataFrame, entries: DataFrame) -> DataFrame:
        usage = calls.select(
            "trace_id",
            "start_time",
            "conversation_id",
            "model",
            "input_tokens",
            "output_tokens",
        )
        return usage.withColumn("event_date", utc_date("start_time")).unionByName(
            _trace_owner_candidates(entries), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        self._owners.upsert(
            choose_owners(materialized_df.filter("user_principal IS NOT NULL")),
            batch_id,
        )
        self._calls.append(
            materialized_df.filter("user_principal IS NULL"), load_id(batch_id)
        )

    def read(self) -> DataFrame:
        return token_usage(self._calls.read(), self._owners.read())

    @property
    def _calls(self) -> AppendTable:
        schema = (
            "trace_id string, start_time timestamp, conversation_id string, model string, "
            "input_tokens bigint, output_tokens bigint, event_date date"
        )
        return AppendTable(self.spark, f"{self.path}/calls", schema, ("event_date",))

    @property
    def _owners(self) -> UpsertTable:
        schema = "trace_id string, entry_time timestamp, user_principal string, query_text string"
        return UpsertTable(
            self.spark,
            f"{self.path}/owners",
            schema,
            ("trace_id",),
            merge=choose_owners,
        )


def attribute_tokens_append_only(
    calls: DataFrame,
    entries: DataFrame,
    watermark_delay: str = "10 minutes",
    max_gap: str = "10 minutes",
) -> DataFrame:
    """Return the token usage view as an append-only stream, for consumers that cannot handle updates.

    Each call is joined to the first entry to arrive for its trace, if their event times are within `max_gap`. An
    unmatched call is emitted with a null user once the watermark rules out a match. Rows more than `watermark_delay`
    late are dropped to bound the state. Use `LiveTokenUsage` for exact results.
    """
    owners = (
        _trace_owner_candidates(entries)
        .dropna(subset="entry_time")
        .withColumnRenamed("trace_id", "owned_trace")
    )
    first_owners = owners.withWatermark(
        "entry_time", watermark_delay
    ).dropDuplicatesWithinWatermark(["owned_trace"])
    in_range = f"entry_time BETWEEN start_time - INTERVAL {max_gap} AND start_time + INTERVAL {max_gap}"
    watermarked = calls.dropna(subset="start_time").withWatermark(
        "start_time", watermark_delay
    )
    return watermarked.join(
        first_owners, expr(f"trace_id = owned_trace AND {in_range}"), "left"
    ).select(*USAGE_COLUMNS)


def _trace_owner_candidates(entries: DataFrame) -> DataFrame:
    return (
        owner_candidates(filter_methods(entries, OWNER_METHODS))
        .dropna(subset="trace_id")
        .drop("engine_id")
    )
