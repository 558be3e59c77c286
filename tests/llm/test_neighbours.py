"""Tests for the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from promptmeter.llm.jobs import nearest_embeddings
from promptmeter.llm.neighbours import PermutationIndex
from promptmeter.llm.pivot_files import Segment, normalize_rows, pivot_orders
from tests.llm.corpora import read_stored_rows, with_conflicting_columns
from tests.support.compare import rows, sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_cosine_scorer(vectors):
    ids, matrix = [vec_id for vec_id, _ in vectors], np.array(
        [vector for _, vector in vectors], float
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return lambda query_id: dict(
        zip(ids, (matrix * matrix[ids.index(query_id)]).sum(axis=1))
    )


def recall(results, vectors, query_ids, k=5):
    """Return recall@k for `results`, asserting that their ranks and scores are correct."""
    scorer, hits = make_cosine_scorer(vectors), 0
    for query_id in query_ids:
        scores, neighbours = scorer(query_id), sorted(
            row[1:] for row in results if row[0] == query_id
        )
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert all(
            vec_id != query_id and score == pytest.approx(scores[vec_id], abs=1e-14)
            for _, vec_id, score in neighbours
        )
        ground_truth = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += len(set(ground_truth) & {vec_id for _, vec_id, _ in neighbours})
    return hits / (k * len(query_ids))


def test_recall_on_sample(spark, sample_root):
    input_dir = str(sample_root / "sf0.1")
    vectors = read_stored_rows(input_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in vectors if vec_id % 50 == 0]
    assert (
        recall(rows(nearest_embeddings(spark, input_dir)), vectors, query_ids) >= 0.95
    )


def test_recall_increases_with_slack_across_tiles_with_duplicate_vectors(table):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(20, 24))[rng.integers(20, size=1_500)] + rng.normal(
        size=(1_500, 24)
    )
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    index = PermutationIndex.build(
        table(vectors, SCHEMA), pivots=256, depth=48, segment_rows=400
    )
    queries = table(vectors[::25], SCHEMA)
    strict_recall, typical_recall, exact_recall = (
        recall(
            rows(index.search(queries, slack=slack, block_rows=16)),
            vectors,
            range(0, 1_500, 25),
        )
        for slack in (0, 0.1, 1)
    )
    assert (
        index.segments.count() == 4
        and strict_recall < typical_recall
        and 0.9 <= typical_recall <= exact_recall == 1
    )


def test_clustered_vectors_need_few_segment_probes(table):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 24))[rng.integers(40, size=4_000)] + 0.3 * rng.normal(
        size=(4_000, 24)
    )
    vectors = list(enumerate(matrix.tolist()))
    index = PermutationIndex.build(
        table(vectors, SCHEMA), pivots=128, depth=32, segment_rows=40
    )
    queries = table(vectors[::50], SCHEMA)
    assert (
        recall(rows(index.search(queries, probes=8)), vectors, range(0, 4_000, 50))
        >= 0.9
    )
    assert (
        index.route(queries, 8).count() < 0.2 * queries.count() * index.segments.count()
    )
    assert index.probes_for(queries) <= 8


def test_auto_tuned_probes_maintain_recall_on_unclustered_vectors(table):
    vectors = list(
        enumerate(np.random.default_rng(3).normal(size=(4_000, 64)).tolist())
    )
    index = PermutationIndex.build(
        table(vectors, SCHEMA), pivots=256, depth=96, segment_rows=8
    )
    queries = table(vectors[::100], SCHEMA)
    fixed_recall, tuned_recall = (
        recall(
            rows(index.search(queries, probes=probes)), vectors, range(0, 4_000, 100)
        )
        for probes in (64, None)
    )
    assert fixed_recall < 0.9 and tuned_recall >= 0.95


def test_deserialized_segment_matches_reference_footrule_distances():
    rng, depth = np.random.default_rng(4), 6
    matrix = rng.normal(size=(300, 8))
    pivots = normalize_rows(rng.normal(size=(20, 8)))
    orders = pivot_orders(matrix, pivots, depth)
    ranks = np.full((300, 20), depth)
    np.put_along_axis(ranks, orders, np.arange(depth), 1)
    segment = Segment.load(Segment.of(np.arange(300), matrix, pivots, depth).save())
    assert np.array_equal(segment.vectors, matrix)
    assert segment.footrule(orders[0]) == pytest.approx(
        np.abs(ranks - ranks[0]).sum(axis=1) / (depth * (depth + 1))
    )


def test_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_records = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (4, [0.0, 1.0]),
        (4, [3.0, 4.0]),
    ]
    records = [
        *enumerate(invalid_vectors, 10),
        *valid_records,
        (None, [1.0, 0.0]),
        (5, [-2.0, 0.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        table(records, SCHEMA), "id", "vector", "score", "part"
    )
    actual = sorted_rows(
        PermutationIndex.build(vectors).search(
            vectors.filter("vec_id = 1 OR vec_id >= 10")
        )
    )
    assert actual == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 0.6), (1, 4, 5, -1.0)]


def test_edge_case_float32_vectors_are_scored_in_float64(table):
    records = [
        (1, [3e38, 3e38]),
        (2, [1e-45, 0.0]),
        (3, [1.0, math.nan]),
        (4, [math.inf, 0.0]),
        (5, [1.0, None]),
    ]
    vectors = table(records, "vec_id long, embedding array<float>")
    cosine = pytest.approx(math.sqrt(0.5), abs=1e-15)
    assert sorted_rows(PermutationIndex.build(vectors).search(vectors)) == [
        (1, 1, 2, cosine),
        (2, 1, 1, cosine),
    ]


def test_segments_and_queries_are_each_shuffled_once(spark, sample, plan):
    assert (
        plan(nearest_embeddings(spark, sample), "simple").count(
            "Exchange hashpartitioning(segment"
        )
        == 2
    )


def test_no_results_for_empty_index_empty_queries_or_self_match(table):
    empty_df = table([], SCHEMA)
    single_row_df = table([(0, [1.0])], SCHEMA)
    index = PermutationIndex.build(single_row_df)
    results = [
        PermutationIndex.build(empty_df).search(single_row_df),
        index.search(empty_df),
        index.search(single_row_df),
    ]
    assert [rows(result) for result in results] == [[]] * 3
    assert results[0].dtypes == results[2].dtypes
