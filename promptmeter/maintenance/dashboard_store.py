"""Storage for the dashboard's seven result tables."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from promptmeter.frames import empty_dataframe
from promptmeter.operators import dashboard
from promptmeter.operators.agents import created_names
from promptmeter.operators.tallies import (
    feed_tallies,
    prefilter_feed_entries,
    metrics_from_tallies,
    compute_tallies,
)
from promptmeter.sources.folders import Folder
from promptmeter.sources.refreshes import SnapshotStore
from promptmeter.sources.scratch import materialize, scratch_scope

RESULT_SCHEMAS = {
    "kpis": "total_queries bigint, unique_users bigint, total_sessions bigint, active_engines bigint, position int",
    "tokens_by_model": "model string, input_tokens bigint, output_tokens bigint, total_tokens bigint, position int",
    "daily_tokens": "date string, total_tokens bigint, position int",
    "daily_volume": "date string, count bigint, position int",
    "top_users": "user string, count bigint, position int",
    "top_queries": "query string, count bigint, position int",
    "recent_activity": "user string, query string, timestamp string, position int",
}


@dataclass(frozen=True)
class DashboardStore(SnapshotStore):
    """Versioned snapshots of the seven tables. Readers see the latest complete snapshot, never a mix of versions."""

    def read(self) -> dict[str, DataFrame]:
        """Return the seven tables keyed by name. They are empty before the first refresh."""
        latest_version = self.latest()
        if latest_version < 0:
            return {
                name: empty_dataframe(self.spark, schema)
                for name, schema in RESULT_SCHEMAS.items()
            }
        folder = self.folder(latest_version)
        return {
            name: self.spark.read.schema(schema).parquet((folder / name).path)
            for name, schema in RESULT_SCHEMAS.items()
        }

    def refresh(
        self,
        entries: DataFrame,
        calls: DataFrame | None,
        as_captioned: bool = False,
        names: DataFrame | None = None,
    ) -> None:
        """Recompute all results from assistant entries and model calls. Without `calls` the token tables are empty.

        Each input is parsed and aggregated in one pass, and only the aggregates are written. The activity feed then
        parses only the most recent entries. A DataFrame caches its file listing, so the results stay consistent even
        while new files arrive.

        Each entry is counted once per agent name of its engine, or just once if `as_captioned` is set. `names`
        defaults to the names of the agents created in `entries`.
        """
        with scratch_scope():
            tallies = materialize(compute_tallies(dashboard.dashboard_rows(entries)))
            recent_rows = dashboard.dashboard_rows(
                prefilter_feed_entries(entries, tallies, as_captioned)
            )
            weighted = tallies.unionByName(
                materialize(feed_tallies(recent_rows, as_captioned))
            )
            if not as_captioned:
                weighted = dashboard.weight_by_name_count(
                    weighted, created_names(tallies) if names is None else names
                )
            usage = (
                None if calls is None else materialize(dashboard.usage_totals(calls))
            )
            self.write(
                metrics_from_tallies(weighted, usage, as_captioned), self.latest() + 1
            )

    def write(self, results: Mapping[str, DataFrame], number: int) -> None:
        """Write the results concurrently as snapshot `number`. If any write fails, nothing is committed."""

        def write_snapshot(folder: Folder) -> None:
            @inheritable_thread_target(self.spark)
            def write_table(name: str) -> None:
                results[name].write.parquet((folder / name).path)

            with ThreadPoolExecutor(len(RESULT_SCHEMAS)) as pool:
                list(pool.map(write_table, RESULT_SCHEMAS))

        self.folder(number).write_once(write_snapshot)
