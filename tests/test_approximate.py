"""Test that approximate aggregations stay within their stated error bounds."""

from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from promptmeter.catalog import DEFAULT_ROUTES
from promptmeter.operators import sketches
from promptmeter.operators.routing import parse_entries
from promptmeter.plans import approximate
from promptmeter.plans.live import stream_approx_kpis
from promptmeter.session import session_settings
from promptmeter.sources.folders import Folder
from promptmeter.sources.routed import with_route
from tests.support.compare import rows, sql_rows
from tests.support.faults import stopping_after
from tests.support.odd_logs import generate_edge_case_tables

EXACT_KPIS_SQL = """
    SELECT period, CASE period WHEN 'day' THEN event_date WHEN 'week' THEN date_trunc('week', event_date)::DATE
            WHEN 'month' THEN date_trunc('month', event_date)::DATE END,
        count(*), count(DISTINCT principal), count(DISTINCT session_id), count(DISTINCT engine_id)
    FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS period FROM assistant_entries)
    WHERE entry_time IS NOT NULL GROUP BY 1, 2"""


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder, sample_root):
    return odd_folder if request.param == "odd" else str(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def crowd(spark):
    """Entries whose user and query cardinality exceeds every sketch's capacity: 150,000 users, 50,000 on both engines."""
    payload = """to_json(named_struct(
        'logMetadata', named_struct('methodName', 'Search'),
        'userIamPrincipal', string(id % 150000),
        'request', named_struct(
            'name', '/engines/e' || id div 100000,
            'query', CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm' WHEN id % 1200 = 2 THEN 'cool'
                ELSE string(id) END)))"""
    entries = spark.range(0, 200_000, 1, 4).selectExpr(
        "timestamp_seconds(id) AS entry_time", f"{payload} AS json_payload"
    )
    return with_route(parse_entries(entries), DEFAULT_ROUTES)


def assert_close_counts(estimated, exact):
    """Assert that each period's entry count matches exactly and its three distinct counts are within tolerance."""
    assert estimated.keys() == exact.keys()
    for period, (entry_count, *distinct_counts) in exact.items():
        assert estimated[period] == (
            entry_count,
            *[pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts],
        )


def test_kpis_by_period(spark, folder):
    estimated = {
        row[:2]: row[2:]
        for row in rows(approximate.approx_kpis_by_period(spark, folder))
    }
    assert_close_counts(
        estimated, {row[:2]: row[2:] for row in sql_rows(EXACT_KPIS_SQL, folder)}
    )


def test_streaming_kpis_accumulate_across_batches_and_recover_from_failure(
    spark, deliver, output
):
    entries = generate_edge_case_tables()["log_entries"]
    stream_approx_kpis(spark, deliver(log_entries=entries[0::3]), output)
    with stopping_after(Folder, "write_once"):
        stream_approx_kpis(spark, deliver(log_entries=entries[1::3]), output)
    folder = deliver(log_entries=entries[2::3])
    estimated = {
        row[0]: row[1:] for row in rows(stream_approx_kpis(spark, folder, output))
    }
    assert_close_counts(
        estimated,
        {
            row[1]: row[2:]
            for row in sql_rows(EXACT_KPIS_SQL, folder)
            if row[0] == "day"
        },
    )


def test_token_quantiles(spark, folder):
    token_counts_sql = """
        SELECT model, 'input', list(input_tokens) FROM model_calls WHERE input_tokens IS NOT NULL GROUP BY 1 UNION ALL
        SELECT model, 'output', list(output_tokens) FROM model_calls WHERE output_tokens IS NOT NULL GROUP BY 1"""
    exact = {
        (model, measure): sorted(values)
        for model, measure, values in sql_rows(token_counts_sql, folder)
    }
    estimated = rows(approximate.approx_token_quantiles(spark, folder))
    assert len(estimated) == len(exact)
    for model, measure, call_count, *quantiles, max_tokens in estimated:
        values = exact[model, measure]
        assert (call_count, max_tokens) == (len(values), values[-1])
        for percentile, quantile in zip((50, 90, 99), quantiles):
            low, high = (
                values[ceil((percentile + rank_error) * call_count / 100) - 1]
                for rank_error in (-0.5, 0.5)
            )
            assert low <= quantile <= high


def test_frequent_queries(spark, folder):
    queries_sql = """
        SELECT user_query FROM assistant_entries
        WHERE method <> 'WriteUserEvent' AND user_query[:2] NOT IN ('', '{"')"""
    exact = Counter(query for (query,) in sql_rows(queries_sql, folder))
    tolerance = 0.001 * exact.total()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        estimated = rows(approximate.approx_frequent_queries(spark, folder))
    assert {query for query, count in exact.items() if count >= 2 * tolerance} <= {
        query for query, _, _ in estimated
    }
    for query, estimate, total in estimated:
        assert (
            exact[query] >= tolerance
            and abs(estimate - exact[query]) <= tolerance
            and total == exact.total()
        )


def test_engine_overlap(spark, folder):
    usage_rows = sql_rows(
        "SELECT engine_id, principal FROM assistant_entries WHERE engine_id || principal IS NOT NULL",
        folder,
    )
    users = defaultdict(list)
    for engine, principal in usage_rows:
        users[engine].append(principal)
    top_engines = sorted(
        engine
        for engine, principals in users.items()
        if 100 * len(principals) >= len(usage_rows)
    )
    estimated = sorted(rows(approximate.approx_engine_overlap(spark, folder)))
    assert [row[:2] for row in estimated] == list(combinations(top_engines, 2))
    for a, b, union_size, intersection_size in estimated:
        exact = len({*users[a], *users[b]}), len({*users[a]} & {*users[b]})
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(crowd):
    daily = sketches.daily_sketches(crowd)
    assert rows(daily.agg(F.max(octet_length("users"))))[0][0] < 17_000
    all_time = sketches.kpis_by_period(daily).filter("period = 'all'")
    assert rows(all_time, "users") == [(pytest.approx(150_000, rel=0.05),)]
    (overlap,) = rows(sketches.engine_overlap(crowd), "users_either", "users_both")
    assert overlap == pytest.approx((150_000, 50_000), abs=7_500)
    query_counts = dict(
        rows(sketches.frequent_queries(crowd), "query", "estimated_count")
    )
    assert query_counts == pytest.approx({"hot": 66_667, "warm": 667}, abs=200)
