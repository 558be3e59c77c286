"""The dashboard's seven result tables, refreshed after every micro-batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    pmod,
    struct,
    when,
)

from promptmeter.frames import sum_columns, union_all
from promptmeter.maintenance.dashboard_store import DashboardStore
from promptmeter.operators import dashboard
from promptmeter.operators.agents import created_names
from promptmeter.operators.tallies import (
    TALLY_KEYS,
    TALLY_SCHEMA,
    feed_tallies,
    metrics_from_tallies,
    compute_tallies,
)
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ranking import top_k
from promptmeter.sources.scratch import MaterializedTable, materialize, measure
from promptmeter.sources.upserts import UpsertTable
from promptmeter.streaming.live import LiveTable

# The cardinality of these tallies grows with log volume. The others are bounded by engines, agents and dates.
_IS_UNBOUNDED_KIND = "kind IN ('user', 'query', 'session')"


@dataclass(frozen=True)
class LiveDashboard(LiveTable):
    """The dashboard, updated incrementally from streams of assistant entries and model calls.

    Each micro-batch increments exact tallies that are never truncated. Counts only increase, so an updated top-k can
    contain only previous members and users or queries affected by the batch. Only those keys are looked up, reading
    just their hash buckets. `buckets` must not change for the lifetime of the table.
    """

    buckets: int = 16

    def prepare(self, entries_df: DataFrame, calls_df: DataFrame) -> DataFrame:
        usage_df = calls_df.selectExpr(
            "start_time", "model", "input_tokens", "output_tokens", "true AS is_call"
        )
        activity_df = dashboard.dashboard_rows(entries_df).withColumn(
            "is_call", lit(False)
        )
        return activity_df.unionByName(usage_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.results.latest() >= batch_id:
            return
        events_df = materialize(batch_df)
        activity_df = events_df.filter("NOT is_call")
        bucket = when(
            expr(_IS_UNBOUNDED_KIND), pmod(F.hash(_tally_key()), lit(self.buckets))
        ).otherwise(0)
        tallies_df = (
            compute_tallies(activity_df)
            .filter("kind != 'minute'")
            .unionByName(feed_tallies(activity_df))
        )
        delta = measure(
            tallies_df.withColumn("bucket", bucket), creations=count("home_engine_id")
        )
        self._tallies.upsert(delta.table, batch_id)
        self._usage.upsert(
            dashboard.usage_totals(events_df.filter("is_call")), batch_id
        )
        self.results.write(self._results_after(delta), batch_id)

    def read(self) -> DataFrame:
        return dashboard.unpivot_results(self.results.read())

    @property
    def results(self) -> DashboardStore:
        """The store for the seven typed result tables."""
        return DashboardStore(self.spark, f"{self.path}/results")

    def _results_after(self, delta: MaterializedTable) -> dict[str, DataFrame]:
        stored_df = self._tallies.read_unmerged()
        previous = self.results.read()
        affected_df = materialize(_affected_tallies(stored_df, delta))
        names_df = created_names(stored_df.filter("kind = 'name'"))
        weighted_df = dashboard.weight_by_name_count(
            affected_df.unionByName(stored_df.filter("kind IN ('day', 'feed')")),
            names_df,
        )
        results = metrics_from_tallies(weighted_df, self._usage.read_unmerged())
        return results | {
            "kpis": _update_kpis(
                previous["kpis"],
                weighted_df.filter("kind = 'day'"),
                affected_df,
                delta.table,
            ),
            "top_users": _merge_top_k(
                previous["top_users"], results["top_users"], "user", dashboard.TOP_USERS
            ),
            "top_queries": _merge_top_k(
                previous["top_queries"],
                results["top_queries"],
                "query",
                dashboard.TOP_QUERIES,
            ),
        }

    @property
    def _tallies(self) -> UpsertTable:
        schema = f"{TALLY_SCHEMA}, bucket int"
        keys = (*TALLY_KEYS, "bucket")

        def sum_weights(tallies_df: DataFrame) -> DataFrame:
            return tallies_df.groupBy(*keys).agg(*sum_columns("weight"))

        return UpsertTable(
            self.spark,
            f"{self.path}/tallies",
            schema,
            keys,
            sum_weights,
            ("kind", "bucket"),
        )

    @property
    def _usage(self) -> UpsertTable:
        schema = dashboard.USAGE_TOTALS_SCHEMA
        return UpsertTable(
            self.spark,
            f"{self.path}/usage",
            schema,
            ("model", "start_time"),
            merge=dashboard.usage_totals,
        )


def _tally_key() -> Column:
    """Build the key identifying an unbounded tally's user, query or session across all engines."""
    subject = coalesce(
        "userIamPrincipal",
        "userQuery",
        "session_id",
        lit(dashboard.ANONYMOUS_IN_RANKING),
    )
    return struct("kind", subject.alias("subject"))


def _affected_tallies(stored_df: DataFrame, delta: MaterializedTable) -> DataFrame:
    """Return all tallies for keys that the batch increments, or reweights by naming an agent in one of their engines."""
    changed_df = delta.table.filter(_IS_UNBOUNDED_KIND)
    if delta.metrics["creations"]:
        engines_df = created_names(delta.table).select("engine_id").distinct()
        ranking_tallies_df = stored_df.filter("kind IN ('user', 'query')")
        changed_df = changed_df.unionByName(
            lookup_join(ranking_tallies_df, engines_df, ["engine_id"], "semi")
        )
    partition = concat_ws("/", "kind", "bucket")
    keys = measure(
        changed_df.select(
            _tally_key().alias("key"), partition.alias("folder")
        ).distinct(),
        at=collect_set("folder"),
    )
    pruned_df = stored_df.filter(partition.isin(keys.metrics["at"])).withColumn(
        "key", _tally_key()
    )
    return lookup_join(pruned_df, keys.table, ["key"], "semi", keys.size_bytes).drop(
        "key"
    )


def _update_kpis(
    previous_df: DataFrame,
    daily_df: DataFrame,
    affected_df: DataFrame,
    delta_df: DataFrame,
) -> DataFrame:
    """Update the KPIs incrementally. A user or session is new if all of its stored weight comes from this batch."""
    prior_df = affected_df.unionByName(
        delta_df.withColumn("weight", -col("weight"))
    ).filter("kind IN ('user', 'session')")
    new_df = (
        prior_df.groupBy("userIamPrincipal", "session_id")
        .agg(*sum_columns("weight"))
        .filter("weight = 0")
    )
    partial_kpis_df = dashboard.kpis(union_all([daily_df, new_df]))
    combined_df = union_all(
        [partial_kpis_df, previous_df.select("unique_users", "total_sessions")]
    )
    return combined_df.agg(
        *sum_columns(*partial_kpis_df.drop("position").columns),
        lit(1).alias("position"),
    )


def _merge_top_k(
    previous_df: DataFrame, updated_df: DataFrame, key: str, k: int
) -> DataFrame:
    counts_df = (
        previous_df.unionByName(updated_df)
        .groupBy(key)
        .agg(F.max("count").alias("count"))
    )
    return top_k(counts_df, [desc("count"), key], k)
