"""Tests for sequence packing: plans assign each chunk once with little padding, and documents round-trip."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promptmeter.llm.jobs import default_tokenizer, describe_packing, packed_pieces
from promptmeter.llm.packing import assemble_sequences, chunk_documents, pack
from promptmeter.llm.packing_plan import (
    best_fit,
    exact_combinations,
    limit_padding,
    plan_packing,
    solve_repeats,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import rows, sorted_rows


def count_sequences(patterns, histogram):
    """Return the number of sequences in a plan, asserting that it contains exactly the chunks in `histogram`."""
    assigned = np.zeros_like(histogram)
    for lengths, repeats in patterns:
        assert repeats > 0 and 0 < sum(lengths) < len(histogram)
        np.add.at(assigned, list(lengths), repeats)
    assert assigned.tolist() == histogram.tolist()
    return sum(pattern.repeats for pattern in patterns)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_exact_combinations_are_complete_and_unique(depth):
    expected = [
        combo
        for combo in combinations_with_replacement(range(17, -1, -1), depth)
        if sum(combo) == 17
    ]
    assert sorted(map(tuple, exact_combinations(17, depth).tolist())) == sorted(
        expected
    )


@pytest.mark.parametrize("seed", range(4))
def test_repeats_satisfy_least_squares_optimality_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 1_000, 48))
    combinations = exact_combinations(48, 3)
    repeats = solve_repeats(combinations, histogram, tolerance=0)
    packing_matrix = np.array(
        [np.bincount(combo, minlength=49) for combo in combinations]
    )
    neg_gradient = packing_matrix @ (
        np.arange(49) / 48 * (histogram - repeats @ packing_matrix)
    )
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 48
    assert neg_gradient.max() < 1e-3 and np.abs(neg_gradient[repeats > 0]).max() < 1e-3


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**11]), min_size=1, max_size=40),
    st.integers(1, 3),
)
@settings(deadline=None, database=None, derandomize=True)
def test_plan_covers_any_histogram_exactly(counts, depth):
    histogram = np.array([0, *counts])
    count_sequences(plan_packing(histogram, depth), histogram)


@pytest.mark.parametrize("scale", [1, 400], ids=["exact lengths", "coarse grid"])
def test_least_squares_finds_perfect_packing_that_best_fit_misses(scale):
    histogram = np.bincount(
        np.repeat([4 * scale, 3 * scale], [600, 1_200]), minlength=10 * scale + 1
    )
    assert [
        count_sequences(planner(histogram), histogram)
        for planner in (plan_packing, best_fit)
    ] == [600, 700]


@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 7, 10**11]), min_size=1, max_size=40),
    st.sampled_from([0, 0.01, 0.3]),
)
@settings(deadline=None, database=None, derandomize=True)
def test_limit_padding_preserves_all_chunks_and_respects_limit(counts, limit):
    histogram = np.array([0, *counts])
    window, patterns, splittable = limit_padding(
        plan_packing(histogram), len(counts), limit
    )
    unsplit = histogram - [splittable[length] for length in range(window + 1)]
    lengths = np.arange(window + 1)
    assert (
        count_sequences(patterns, unsplit) * window - unsplit @ lengths
        < limit * (histogram @ lengths) + window
    )


def test_chunks_are_not_split_unless_it_reduces_sequence_count():
    assert not limit_padding(
        plan_packing(np.bincount([6, 6], minlength=11)), 10, 0
    ).loose


def assert_complete_and_densely_packed(packed, ids):
    """Assert that `packed` has each document's token `ids` once, without gaps, at over 99% packing efficiency."""
    doc_spans = defaultdict(list)
    sequence_spans = defaultdict(list)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in rows(
        packed
    ):
        assert doc_tokens == len(ids[doc_id])
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4").tobytes()
        )
        doc_spans[doc_id].append((start, length))
        sequence_spans[sequence_id].append((offset, length))

    def sum_contiguous_spans(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths[:-1])]
        return sum(lengths)

    assert {
        doc_id: sum_contiguous_spans(spans) for doc_id, spans in doc_spans.items()
    } == {doc_id: len(ids[doc_id]) for doc_id in ids}
    token_counts = [
        sum_contiguous_spans(sequence_spans[sequence_id])
        for sequence_id in range(len(sequence_spans))
    ]
    assert max(token_counts) <= 1024 and sum(token_counts) > 0.99 * 1024 * len(
        token_counts
    )


def test_sample_is_fully_packed_with_little_padding(spark, sample, library_ids):
    ids = {
        doc_id: [*library_ids(text), 0]
        for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text")
    }
    assert_complete_and_densely_packed(packed_pieces(spark, sample), ids)


def test_duplicates_just_over_half_sequence_length_are_split_not_padded(
    table, library_ids
):
    duplicate_text = " one two three four five six" * 100
    records = list(
        enumerate(
            [
                *[duplicate_text] * 500,
                *(generate_text(seed, 50 * seed) for seed in range(30)),
                None,
            ]
        )
    )
    ids = {doc_id: [*library_ids(text), 0] for doc_id, text in records}
    assert_complete_and_densely_packed(describe_packing(table(records)), ids)


def test_split_chunks_are_assembled_in_order_and_preserve_columns(table, library_ids):
    text = " one two three four five six"
    chunks = with_conflicting_columns(
        chunk_documents(table([(None, text)] * 10), default_tokenizer(), 10),
        "head",
        "size",
    )
    packed = pack(chunks, 10, max_padding=0)
    assembled = b"".join(
        content
        for _, content, _ in rows(assemble_sequences(packed, 10).orderBy("sequence_id"))
    )
    assert np.frombuffer(assembled, "<u4").tolist() == [*library_ids(text), 0] * 10
    assert set(rows(packed, "head", "size", "`odd.name`")) == {("mine",) * 3}


def test_edge_case_documents_round_trip(table, library_ids):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, " a" * 31, generate_text(1, 20_000)]),
        (None, "no id"),
        (4, "one"),
        (4, "another"),
    ]
    chunks = chunk_documents(
        with_conflicting_columns(table(records), "ids", "start", "length"),
        default_tokenizer(),
        32,
    )
    actual = Counter()
    for _, content, spans in rows(assemble_sequences(pack(chunks, 32), 32, pad_id=7)):
        ids = np.frombuffer(content, "<u4").tolist()
        assert len(ids) == 32 and set(ids[sum(span["length"] for span in spans) :]) <= {
            7
        }
        actual.update(
            (span["doc_id"], span["start"], *ids[span["offset"] :][: span["length"]])
            for span in spans
        )
    tokenized = [(doc_id, [*library_ids(text), 0]) for doc_id, text in records]
    assert actual == Counter(
        (doc_id, pos, *ids[pos : pos + 32])
        for doc_id, ids in tokenized
        for pos in range(0, len(ids), 32)
    )


def test_packing_is_independent_of_partitioning_and_preserves_columns(spark):
    lengths = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS start", "if(id % 3 = 0, 5, id % 16 + 1) AS length"
    )
    chunks = with_conflicting_columns(
        lengths, "rank", "piece", "order", "offset", "run_length"
    )
    single_partition, multi_partition = (
        pack(chunks.repartition(num_partitions), 16) for num_partitions in (1, 7)
    )
    assert sorted_rows(single_partition) == sorted_rows(multi_partition)
    assert set(rows(single_partition, "rank", "run_length", "`odd.name`")) == {
        ("mine",) * 3
    }


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_lengths(table, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(table([(1, 0, length)], "doc_id long, start long, length long"), 16)


def test_empty_input_returns_no_rows(table):
    assert rows(describe_packing(table([]))) == []
