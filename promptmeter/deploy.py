"""Ingest a project's raw logs and publish them as SQL views."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from promptmeter.catalog import activity_log_name
from promptmeter.frames import union_all
from promptmeter.functions.documents import allow_duplicate_keys
from promptmeter.operators.routing import route_by_method
from promptmeter.operators.sql_views import activity_sql, notebook_sql, token_usage_sql
from promptmeter.operators.views import archive_logs, publish_view
from promptmeter.sources.archive import filter_valid_lines, read_archive
from promptmeter.sources.folders import driver_side_listing
from promptmeter.sources.routed import routed_table
from promptmeter.sources.tables import Tables
from promptmeter.streaming.ingestion import LiveRouting

PLACEHOLDER_PROJECT = "your_project_id"


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Only `project_id` is required. Set `archive_path` to also publish the archive view."""

    project_id: str = PLACEHOLDER_PROJECT
    input_path: str = "logs"
    routed_path: str = "routed"
    archive_path: str = ""
    activity_view: str = "activity"
    notebook_view: str = "notebook"
    token_view: str = "token_usage"
    archive_view: str = "archive"

    @classmethod
    def from_environment(cls, environ: Mapping[str, str]) -> Settings:
        """Load settings from environment variables such as `PROMPTMETER_PROJECT_ID`, using defaults where unset."""
        return cls(
            **{
                f.name: environ.get(f"PROMPTMETER_{f.name.upper()}", f.default)
                for f in fields(cls)
            }
        )

    def check(self) -> None:
        """Raise `ValueError` if the settings are invalid."""
        if self.project_id.strip() in ("", PLACEHOLDER_PROJECT):
            raise ValueError("The project id is empty or still the placeholder.")
        if not self.input_path or not self.routed_path:
            raise ValueError("The input path and the routed path must not be empty.")
        names = [
            self.activity_view,
            self.notebook_view,
            self.token_view,
            self.archive_view,
        ]
        if len(
            {
                name.lower()
                for name in names
                if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name)
            }
        ) < len(names):
            raise ValueError(
                f"The view names must be distinct SQL identifiers: {names}"
            )


def deploy(spark: SparkSession, settings: Settings) -> None:
    """Validate the settings, incrementally route new log entries, and publish the views.

    Fails fast: if a stage raises, the remaining stages do not run.
    """
    settings.check()
    tables = Tables(spark, settings.input_path, live=True)
    routed_df = route_by_method(
        tables.entries(), activity_log_name(settings.project_id), tables.routes
    )
    LiveRouting(spark, settings.routed_path).start(routed_df).awaitTermination()
    register_views(spark, settings)


def register_views(
    spark: SparkSession, settings: Settings, for_query: str | None = None
) -> None:
    """Create or replace the views. If `for_query` is given, skip views whose names do not appear in it.

    The activity, notebook and token views pick up later loads from any application. The archive view covers only
    the files present at registration. An empty source produces an empty view, but spans added later are visible
    only if the span table has at least one file, even an empty one, at registration.
    """
    allow_duplicate_keys(spark)
    routed_name = routed_table(spark, settings.routed_path).sql_name()
    definitions = {
        settings.activity_view: activity_sql(routed_name),
        settings.notebook_view: notebook_sql(routed_name),
        settings.token_view: token_usage_sql(
            routed_name, Tables(spark, settings.input_path).spans_sql_name()
        ),
    }

    def should_register(name: str) -> bool:
        return for_query is None or name.lower() in for_query.lower()

    with driver_side_listing(spark):
        for name in filter(should_register, definitions):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {definitions[name]}"
            )
    if settings.archive_path and should_register(settings.archive_view):
        publish_view(
            archive_logs(
                filter_valid_lines(read_archive(spark, settings.archive_path))
            ),
            settings.archive_view,
        )


def describe_views(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return row counts, principal counts and time ranges for the activity, notebook and token views."""
    views = [
        (settings.activity_view, "userIamPrincipal", "timestamp"),
        (settings.notebook_view, "userIamPrincipal", "timestamp"),
        (settings.token_view, "user_principal", "start_time"),
    ]
    with driver_side_listing(spark):
        return union_all(
            spark.table(name).agg(
                lit(name).alias("view_name"),
                count("*").alias("row_count"),
                count(principal_col).alias("rows_with_principal"),
                count_distinct(principal_col).alias("principals"),
                F.min(timestamp_col).alias("first_time"),
                F.max(timestamp_col).alias("last_time"),
            )
            for name, principal_col, timestamp_col in views
        )
