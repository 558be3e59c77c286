"""Compare the skew-safe operators against plain joins, plain windows and brute-force results."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, spark_partition_id

from promptmeter.plans.graphs import page_importance
from promptmeter.plans.registry import JOBS
from promptmeter.scaling.graphs import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from promptmeter.scaling.joins import BROADCAST_BYTES_SETTING, lookup_join
from promptmeter.scaling.ordered import with_window_columns
from promptmeter.session import session_settings
from tests.support.compare import (
    assert_matches_statement,
    assert_same_table,
    rows,
    sorted_rows,
    sql_rows,
)
from tests.support.logs import make_model_call, make_page_view, make_span

# Make tiny tables behave like large ones by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(spark, records, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*records)))))


def compute_exact_page_rank(nodes, weighted_edges):
    """Compute exact PageRank scores by solving the linear system."""
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in weighted_edges:
        weights[index[target], index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are exact duplicates and a sixth have a null key."""
    return spark.range(0, 12_000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "limit",
    [10**8, 1_000, 0],
    ids=["all broadcast", "hot keys broadcast", "hot keys salted"],
)
def test_lookup_join_matches_plain_join(spark, skewed, limit, how):
    lookup_df = spark.range(6_000).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS value"
    )
    with session_settings(
        spark, {**LARGE_DATA_SPARK_CONF, BROADCAST_BYTES_SETTING: str(limit)}
    ):
        assert_same_table(
            lookup_join(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, "key", how),
        )


@pytest.mark.parametrize("limit", [1_000, 0])
def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, limit):
    with session_settings(
        spark, {**LARGE_DATA_SPARK_CONF, BROADCAST_BYTES_SETTING: str(limit)}
    ):
        joined_df = lookup_join(
            skewed, spark.range(12_000).selectExpr("id AS key", "id AS value"), ["key"]
        )
        partition_counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .filter("key = 0")
            .groupBy("task")
            .agg(count("value"))
        )
        assert max(size for _, size in rows(partition_counts_df)) <= 4_000 / 2


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_window_columns_matches_plain_window(spark, keys):
    input_df = spark.range(3_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 3 != 0 THEN id % 41 END AS key",
        "xxhash64(id) AS place",
        "id % 7 - 3 AS amount",
        "nullif(id % 5, 0) AS label",
    )
    ordered_window = Window.partitionBy(*keys).orderBy("place")
    expected_df = input_df.withColumns(
        {
            "so_far": F.sum("amount").over(ordered_window),
            "total": F.sum("amount").over(Window.partitionBy(*keys)),
            "before": lag("label").over(ordered_window),
        }
    )
    with session_settings(
        spark, {**LARGE_DATA_SPARK_CONF, "spark.sql.shuffle.partitions": "23"}
    ):
        column_specs = {
            "running": {"so_far": "amount"},
            "overall": {"total": "amount"},
            "previous": {"before": "label"},
        }
        assert_same_table(
            with_window_columns(input_df, keys, ["place"], **column_specs), expected_df
        )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [(f"chain-{n}", f"chain-{n + 1}") for n in range(300)]
    star = [(f"star-{n}", "star-hub") for n in range(300)]
    ring = [(f"ring-{n % 5}", f"ring-{(n + 1) % 5}") for n in range(10)] + [
        ("ring-0", "ring-0")
    ]
    members = defaultdict(list)
    for node, component in rows(
        connected_components(table(spark, chain + star + ring, "node", "target"))
    ):
        members[component].append(node.split("-")[0])
    assert sorted(members.values()) == [["chain"] * 301, ["ring"] * 5, ["star"] * 301]


def test_shortest_path_lengths_use_shortcuts_and_isolate_groups(spark):
    ring = [("a", n, (n + 1) % 22) for n in range(22)]
    edges_df = table(
        spark,
        [*ring, ("a", 0, 4), ("b", 0, 9), ("b", 5, 6), ("c", 0, 1)],
        "group",
        "node",
        "target",
    )
    start_nodes_df = table(spark, [("a", 0), ("a", 0), ("b", 0)], "group", "node")
    expected = [("a", n, n if n < 4 else n - 3) for n in range(22)] + [
        ("b", 0, 0),
        ("b", 9, 1),
    ]
    assert (
        sorted_rows(shortest_path_lengths(start_nodes_df, edges_df, ["group"]))
        == expected
    )


@pytest.mark.parametrize(
    "limit, tolerance", [(10**6, 1e-9), (0, 1e-3)], ids=["broadcast", "shuffled"]
)
def test_page_rank_matches_exact_solution(spark, limit, tolerance):
    nodes = ["a", "b", "c", "dead end", "lonely"]
    edges = [
        ("a", "b", 3),
        ("a", "dead end", 4),
        ("b", "c", 1),
        ("b", "dead end", 2),
        ("c", "a", 1),
        ("c", "b", 1),
    ]
    nodes_df = table(spark, zip(nodes), "node")
    edges_df = table(spark, edges, "node", "target", "weight")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        scores_df = page_rank(nodes_df, edges_df, tolerance=tolerance)
    assert dict(rows(scores_df)) == pytest.approx(
        compute_exact_page_rank(nodes, edges), abs=10 * tolerance
    )


def test_pages_without_transitions_have_equal_scores(spark, deliver):
    input_dir = deliver(
        log_entries=[
            make_page_view("home"),
            make_page_view("gallery", user="bob@example.com"),
        ]
    )
    assert (
        rows(page_importance(spark, input_dir), "moves_in", "score")
        == [(0, pytest.approx(0.5))] * 2
    )


def test_page_importance_on_edge_cases(spark, odd_folder):
    views_sql = """
        SELECT DISTINCT principal, entry_time, coalesce('agent/' || agent_id, 'page/' || page_type) FROM page_views
        WHERE principal IS NOT NULL AND entry_time IS NOT NULL AND page_type IS NOT NULL"""
    views = sorted(sql_rows(views_sql, odd_folder))
    transitions = [
        (page, next_page, 1)
        for (user, time, page), (next_user, next_time, next_page) in zip(
            views, views[1:]
        )
        if user == next_user
        and page != next_page
        and (next_time - time).total_seconds() <= 1_800
    ]
    scores = compute_exact_page_rank(
        sorted({page for _, _, page in views}), transitions
    )
    expected = [
        (
            page,
            sum(target == page for _, target, _ in transitions),
            pytest.approx(score),
        )
        for page, score in scores.items()
    ]
    assert transitions and sorted_rows(page_importance(spark, odd_folder)) == expected


@pytest.mark.parametrize("name", ["span_tree_depths", "agent_span_tokens"])
def test_span_jobs_handle_deep_chains_and_long_cycles(spark, deliver, name):
    rng = Random(3)
    # Span n is a child of span n - 1. The first span's parent is null, a missing span, a later span, or itself.
    first_span_parents = {
        "rooted": None,
        "orphaned": "lost",
        "long cycle": "s44",
        "cycle of four": "s3",
        "own parent": "s0",
    }
    spans = []
    for trace, first_parent in first_span_parents.items():
        for n in range(70):
            parent = f"s{n - 1}" if n else first_parent
            spans.append(
                make_span(
                    f"s{n}", parent, rng.choice(["invoke_agent", "execute_tool"]), trace
                )
            )
            spans.append(
                make_model_call(
                    rng.randrange(100),
                    trace=trace,
                    parent_span_id=f"s{rng.randrange(70)}",
                )
            )
    input_dir = deliver(trace_spans=spans)
    assert_matches_statement(JOBS[name](spark, input_dir), name, input_dir)


@pytest.mark.parametrize(
    "name",
    ["activity_view", "token_usage_view", "dislike_reasons", "stitch_identities"],
)
def test_jobs_match_sql_with_broadcast_disabled(spark, odd_folder, name):
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_SETTING: "0"},
    ):
        assert_matches_statement(JOBS[name](spark, odd_folder), name, odd_folder)
