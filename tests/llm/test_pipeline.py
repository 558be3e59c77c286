"""Tests that each pipeline stage drops only the bad records injected for it. All documents are synthetic."""

from collections import Counter

import corpus_pipeline
from promptmeter.sources.scratch import materialize
from tests.llm.corpora import generate_text, read_stored_rows, with_conflicting_columns
from tests.support.compare import rows

DOCUMENTS = "doc_id long, text string, lang string"
ITEMS = "item_id long, text string"


def test_each_stage_drops_only_expected_records(spark, table, folder, library_ids):
    question = generate_text(100, 30)
    long_text = generate_text(101, 4_000)
    clean = [
        (doc_id, generate_text(doc_id, 80), "en" if doc_id % 5 else None)
        for doc_id in range(20)
    ]
    clean += [
        (20, long_text, "en"),
        (21, f"{generate_text(102, 900)} {question}", "en"),
        (None, generate_text(103, 40), "en"),
    ]
    rejects_by_stage = [
        [
            (30, None, "en"),
            (31, "", None),
            (32, "404 - 500", "en"),
            (33, "未知の言語のテキスト", None),
        ],
        [clean[3], (40, clean[4][1].upper(), "en"), (41, f"{long_text} indeed", "en")],
        [(50, f"{generate_text(104, 100)} {question}", "en")],
    ]
    input_dir = folder(benchmark=([(1, question)], ITEMS))
    documents = with_conflicting_columns(
        table(sum(rejects_by_stage, clean), DOCUMENTS), "score", "fingerprint", "length"
    )
    expected_dtypes = documents.dtypes
    for stages_run, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        documents = materialize(stage(spark, documents, input_dir))
        assert documents.dtypes == expected_dtypes
        assert Counter(rows(documents, "doc_id", "text", "lang")) == Counter(
            sum(rejects_by_stage[stages_run:], clean)
        )
    packed = (
        corpus_pipeline.STAGES[-1][1](spark, documents, input_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(rows(packed)) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text, _ in clean
    }


def test_pipeline_retains_most_of_sample_and_removes_duplicates(spark, sample):
    texts = dict(read_stored_rows(sample, "documents", "doc_id", "text"))
    output_ids = {
        doc_id for (doc_id,) in rows(corpus_pipeline.run(spark, sample), "doc_id")
    }
    assert (
        0.8 * len(texts)
        < len(output_ids)
        == len({texts[doc_id] for doc_id in output_ids})
        < len(set(texts.values()))
    )


def test_empty_tables(spark, folder):
    assert (
        rows(
            corpus_pipeline.run(
                spark, folder(documents=([], DOCUMENTS), benchmark=([], ITEMS))
            )
        )
        == []
    )
