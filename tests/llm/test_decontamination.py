"""Tests for phrase and proximity search against brute force, and for the overlap report against its reference SQL."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from promptmeter.llm.batches import StringBuffer
from promptmeter.llm.decontamination import drop_contaminated
from promptmeter.llm.jobs import benchmark_overlap
from promptmeter.llm.phrase_search import find_passages
from promptmeter.llm.positional_index import PositionalIndex, decode_positions
from promptmeter.llm.statements import BENCHMARK_OVERLAP
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_statement,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table, rows, sorted_rows

DOCUMENTS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def contaminated_words(doc_words, item_words, window, slop):
    size = min(window, len(item_words))
    positions = set()
    for phrase in (
        item_words[pos : pos + size] for pos in range(len(item_words) - size + 1)
    ):
        for start in (pos for pos, word in enumerate(doc_words) if word == phrase[0]):
            unmatched = phrase[::-1]
            for pos, word in enumerate(doc_words[start : start + size + slop], start):
                if word == unmatched[-1] and unmatched.pop() and not unmatched:
                    positions.update(range(start, pos + 1))
                    break
    return positions


def test_persisted_index_contains_all_positions(spark, table, output):
    PositionalIndex.build(
        table([(1, "To be, or not"), (2, None), (3, "to BE")]).coalesce(1), output
    )
    index = PositionalIndex.open(spark, output)
    postings = {
        term: decode_positions(StringBuffer.of(pa.array([gaps])))[0].tolist()
        for _, term, gaps in rows(index.postings)
    }
    assert postings == {b"to": [0, 4], b"be": [1, 5], b"or": [2], b"not": [3]}
    assert sorted_rows(index.documents, "doc_id", "first_word", "n_words") == [
        (1, 0, 4),
        (2, 4, 0),
        (3, 4, 2),
    ]


@pytest.mark.parametrize("window, slop", [(1, 0), (5, 0), (5, 1), (6, 3)])
def test_passages_match_brute_force_across_segments_and_blocks(table, window, slop):
    rng = Random(window + slop)
    documents = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(0, 40)) for _ in range(120)
    ]
    items = [
        rng.choices("abcdez", [8, 4, 2, 1, 1, 1], k=rng.randint(1, 9))
        for _ in range(25)
    ]
    index = PositionalIndex.build(
        table(enumerate(map(" ".join, documents))), segment_bytes=300
    )
    passages = rows(
        find_passages(
            index,
            table(enumerate(map(" ".join, items)), ITEMS),
            window,
            slop,
            block_bytes=1_000,
        )
    )
    hits = Counter(
        (doc_id, item_id, pos)
        for *_, doc_id, item_id, start, stop in passages
        for pos in range(start, stop)
    )
    assert hits == Counter(
        (doc_id, str(item_id), pos)
        for doc_id, document in enumerate(documents)
        for item_id, item in enumerate(items)
        for pos in contaminated_words(document, item, window, slop)
    )


def test_sample_matches_reference_sql(spark, sample):
    report = benchmark_overlap(spark, sample).toArrow()
    assert_same_table(report, run_statement(BENCHMARK_OVERLAP, sample))
    assert any(report["contaminated"].to_pylist())


def test_edge_cases_match_reference_sql(spark, folder):
    question = generate_text(1, 20).split()
    prefix = " ".join(question[:12])
    suffix = " ".join(question[12:])
    window = " ".join(question[3:16])
    texts = [
        prefix,
        suffix,
        None,
        "_".join(question).upper(),
        f"{window} {generate_text(2, 247)}",
        f"{window} {generate_text(2, 248)}",
    ]
    documents = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (None, window),
        (3, window),
        (3, window),
    ]
    items = [(9, " ".join(question)), (10, window), (10, window), (None, "two words")]
    items += [(2, "École"), (3, None), (4, "?!")]
    input_dir = folder(documents=(documents, DOCUMENTS), benchmark=(items, ITEMS))
    report = benchmark_overlap(spark, input_dir)
    assert_same_table(report, run_statement(BENCHMARK_OVERLAP, input_dir))
    boundary_rows = sorted_rows(
        report.filter("doc_id IN (0, 4, 5)"),
        "n_words",
        "n_hit",
        "n_items",
        "contaminated",
    )
    assert boundary_rows == [(12, 0, 0, False), (260, 13, 2, True), (261, 13, 2, False)]


def test_finds_passage_at_end_of_very_long_document(table):
    index = PositionalIndex.build(
        table([(1, "the " * 1_500_000 + "very end")]), segment_bytes=1_000
    )
    passages = find_passages(
        index, table([(1, "the very end"), (2, "the " * 14)], ITEMS)
    )
    assert sorted_rows(passages, "item_id", "start", "stop") == [
        ("1", 1_499_999, 1_500_002),
        ("2", 0, 1_500_000),
    ]


def test_drops_only_contaminated_rows_and_preserves_schema(table):
    leaked_text = generate_text(1, 13)
    clean = [(1, "same id"), (2, None), (3, "twice"), (3, "twice"), (None, "no id")]
    documents = with_conflicting_columns(
        table([(1, leaked_text), (None, leaked_text), *clean]),
        "segment",
        "text_hash",
        "n_words",
    )
    filtered = drop_contaminated(
        documents,
        with_conflicting_columns(table([(1, leaked_text)], ITEMS), "doc_id", "term"),
    )
    assert filtered.dtypes == documents.dtypes and Counter(
        rows(filtered, "doc_id", "text")
    ) == Counter(clean)


@pytest.mark.parametrize(
    "documents, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, None)])]
)
def test_empty_tables(table, documents, items):
    assert rows(drop_contaminated(table(documents), table(items, ITEMS))) == documents
