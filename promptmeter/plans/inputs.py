"""Input DataFrames and filters shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from promptmeter.catalog import (
    ASSISTANT,
    CHAT_METHODS,
    NOTEBOOK,
    activity_log_name,
    filter_routes,
)
from promptmeter.operators.agents import agent_names
from promptmeter.operators.attribution import model_calls, trace_owners
from promptmeter.operators.routing import (
    filter_dates,
    filter_log,
    filter_methods,
    parse_entries,
)
from promptmeter.sources.routed import read_routed, with_route
from promptmeter.sources.tables import Tables
from promptmeter.sources.warehouse import read_warehouse

PROJECT_SETTING = "spark.promptmeter.project"
DEFAULT_PROJECT = "demo-corp"

ROUTED_PATH_SETTING = "spark.promptmeter.routedPath"
FIRST_DATE_SETTING = "spark.promptmeter.firstDate"
LAST_DATE_SETTING = "spark.promptmeter.lastDate"
METHODS_SETTING = "spark.promptmeter.methods"


@dataclass(frozen=True)
class Selection:
    """Source and filters for a report. Defaults to the full raw log.

    If `routed_path` is set, entries are read from that routed table with partition pruning. The date range is
    inclusive and filters entries and spans by their respective timestamps. The method filter applies only to entries.
    """

    routed_path: str = ""
    first_date: date | None = None
    last_date: date | None = None
    methods: tuple[str, ...] = ()

    @classmethod
    def of_session(cls, spark: SparkSession) -> Selection:
        """Build a selection from the session config, parsing ISO dates and comma-separated methods."""
        date_strings = (
            spark.conf.get(setting, "")
            for setting in (FIRST_DATE_SETTING, LAST_DATE_SETTING)
        )
        return cls(
            spark.conf.get(ROUTED_PATH_SETTING, ""),
            *[date.fromisoformat(value) if value else None for value in date_strings],
            tuple(spark.conf.get(METHODS_SETTING, "").replace(",", " ").split()),
        )

    @property
    def is_partial(self) -> bool:
        """Whether a date or method filter is set."""
        return bool(self.first_date or self.last_date or self.methods)


@dataclass(frozen=True)
class Inputs(Tables):
    """Input tables in a directory, filtered to the project configured in `spark.promptmeter.project`.

    Batch inputs are also filtered by `selection`, which defaults to the session config. Streaming inputs ignore the
    selection because processed files are never reread, so filtered-out rows would be lost.
    """

    selection: Selection | None = None

    @property
    def project_id(self) -> str:
        """The ID of the project whose log is analyzed."""
        return self.spark.conf.get(PROJECT_SETTING, DEFAULT_PROJECT)

    @property
    def log_name(self) -> str:
        """The name of the project's activity log."""
        return activity_log_name(self.project_id)

    @cached_property
    def selected(self) -> Selection:
        """The effective selection."""
        return (
            Selection()
            if self.live
            else self.selection or Selection.of_session(self.spark)
        )

    @property
    def history(self) -> Inputs:
        """The same source without date or method filters, which could exclude agent names and trace owners."""
        return (
            replace(self, selection=Selection(self.selected.routed_path))
            if self.selected.is_partial
            else self
        )

    def unparsed(self) -> DataFrame:
        """Return raw activity log entries for the selected dates. Entries from the routed table all have a route."""
        selection = self.selected
        if selection.routed_path:
            entries = read_routed(self.spark, selection.routed_path)
        else:
            entries = filter_log(self.entries(), self.log_name)
        return filter_dates(
            entries, "entry_time", selection.first_date, selection.last_date
        )

    def activity(self) -> DataFrame:
        """Return parsed activity log entries, with or without a route."""
        parsed = parse_entries(self.unparsed())
        return (
            filter_methods(parsed, self.selected.methods)
            if self.selected.methods
            else parsed
        )

    def routed(self, product: str | None = None) -> DataFrame:
        """Return routed entries, optionally filtered by `product`."""
        routes = filter_routes(self.routes, product)
        routable_entries = filter_methods(
            self.activity(), [route.method_name for route in routes]
        )
        return (
            routable_entries
            if self.selected.routed_path
            else with_route(routable_entries, routes)
        )

    def assistant(self) -> DataFrame:
        """Return routed entries for the assistant product."""
        return self.routed(ASSISTANT)

    def notebook(self) -> DataFrame:
        """Return routed entries for the notebook product."""
        return self.routed(NOTEBOOK)

    def agent_names(self, one_per_engine: bool = False) -> DataFrame:
        """Return the names of all agents ever created, by engine."""
        return agent_names(self.history.assistant(), one_per_engine)

    def spans(self) -> DataFrame:
        """Return spans that start within the selected date range."""
        return filter_dates(
            super().spans(),
            "start_time",
            self.selected.first_date,
            self.selected.last_date,
        )

    def calls(self) -> DataFrame:
        """Extract model calls from the spans."""
        return model_calls(self.spans())

    def owners(self, through: str = "user_principal") -> DataFrame:
        """Resolve each trace's owner from streaming chat entries."""
        return trace_owners(self.history.activity(), through=through)

    def chat_owners(self, through: str = "engine_id") -> DataFrame:
        """Resolve each trace's owner from both streaming and non-streaming chat entries."""
        return trace_owners(self.history.activity(), CHAT_METHODS, through)

    def warehouse(self, product: str | None = None) -> DataFrame:
        """Return raw warehouse entries, optionally filtered by `product`."""
        return read_warehouse(
            self.spark, self.warehouse_exports, filter_routes(self.routes, product)
        )
