"""Tests for n-gram profiles and distances against a pure-Python reference, and for accuracy on held-out documents."""

import zlib
from collections import Counter
from statistics import mean

import pytest

from promptmeter.llm.jobs import document_languages
from promptmeter.llm.language import fit_profiles, identify_languages, keep_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import rows, sorted_rows

SCHEMA = "doc_id long, text string, lang string"

# Alphabets of three synthetic languages.
LETTERS = {"aa": "etaoinshr", "bb": "éèçuvlmea", "cc": "жщюяконта"}
LABELLED_DOCS = [
    (doc_id, generate_text(doc_id, 60, LETTERS[lang]), lang)
    for doc_id, lang in enumerate(list(LETTERS) * 8)
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        words = "".join(
            char.lower()[0] if char.isalpha() else " " for char in text or ""
        ).split()
        padded = f" {' '.join(words)} " if words else ""
        counts.update(
            padded[pos : pos + n]
            for n in (1, 2, 3)
            for pos in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def nearest(text, profiles, size, penalty):
    doc_profile = build_ngram_profile([text], size)
    if not doc_profile:
        return "und", 0
    distance, lang = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else penalty
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (len(doc_profile) * penalty))


def reference_profiles(size):
    return {
        lang: build_ngram_profile(
            [text for _, text, label in LABELLED_DOCS if label == lang], size
        )
        for lang in LETTERS
    }


def test_profiles_contain_most_frequent_ngrams_of_labelled_texts(table):
    invalid_docs = [
        (90, "unlabelled", None),
        (91, None, "aa"),
        (None, "1 2 3", "digits"),
        (92, "unknown", "und"),
    ]
    labelled = with_conflicting_columns(
        table(LABELLED_DOCS + invalid_docs + LABELLED_DOCS[:1] * 12, SCHEMA),
        "gram",
        "lot",
    )
    assert fit_profiles(labelled, 200) == reference_profiles(200)


def test_training_respects_document_limit(table):
    single_char_docs = [(doc_id, chr(0x4E00 + doc_id), "aa") for doc_id in range(500)]
    assert (
        sum(
            len(ngram) == 1
            for ngram in fit_profiles(table(single_char_docs, SCHEMA), 1000, 20)["aa"]
        )
        == 20
    )


def test_out_of_place_distances(table):
    profiles = reference_profiles(200)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text.upper() for _, text, _ in LABELLED_DOCS),
        generate_text(7, 200_000),
        "one",
        "𐐀𐐨 deseret",
    ]
    predictions = identify_languages(
        with_conflicting_columns(table(enumerate(texts)), "score", "lang"), profiles, 50
    )
    expected = [
        (doc_id, *nearest(text, profiles, 50, 200)) for doc_id, text in enumerate(texts)
    ]
    assert sorted_rows(predictions, "doc_id", "lang_pred", "score") == expected


def test_short_texts_in_one_batch_are_scored_independently(table):
    profiles = reference_profiles(200)
    texts = [generate_text(n, n % 3, LETTERS["bb"]) for n in range(1_300)]
    predictions = identify_languages(table(enumerate(texts)).coalesce(1), profiles, 50)
    assert rows(predictions, "lang_pred", "score") == [
        nearest(text, profiles, 50, 200) for text in texts
    ]


def test_held_out_accuracy_on_sample(spark, sample, plan):
    labels = dict(read_stored_rows(sample, "documents", "doc_id", "lang"))
    report = document_languages(spark, sample)
    predictions = rows(report)
    assert len(predictions) == len(labels)
    assert (
        mean(
            lang == labels[doc_id]
            for doc_id, held_out, lang, _ in predictions
            if held_out
        )
        >= 0.97
    )
    assert plan(report, "simple").count("ArrowEvalPython") == 1


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    held_out = {
        doc_id
        for doc_id, _, _ in LABELLED_DOCS
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    relabelled = [
        (doc_id, text, "zz" if doc_id in held_out else lang)
        for doc_id, text, lang in LABELLED_DOCS
    ]
    predictions = sorted_rows(
        document_languages(spark, folder(documents=(relabelled, SCHEMA)))
    )
    assert held_out and [row[:3] for row in predictions] == [
        (doc_id, doc_id in held_out, lang) for doc_id, _, lang in LABELLED_DOCS
    ]


def test_filter_keeps_known_languages_and_preserves_schema(table, plan):
    texts = [
        generate_text(50, 30, LETTERS["aa"]),
        generate_text(51, 30, LETTERS["cc"]),
        "未知の言語のテキスト",
        "12 345",
        "",
        None,
    ]
    documents = with_conflicting_columns(table(enumerate(texts)), "score")
    profiles = reference_profiles(1000)
    filtered = keep_languages(documents, profiles)
    assert filtered.dtypes == documents.dtypes and sorted_rows(filtered, "doc_id") == [
        (0,),
        (1,),
    ]
    assert plan(filtered, "simple").count("apply(") == 1
    assert rows(keep_languages(documents, profiles, ["cc"]), "doc_id") == [(1,)]


def test_empty_profiles_predict_undetermined_and_drop_only_texts_without_letters(table):
    assert fit_profiles(table([], SCHEMA)) == {}
    documents = table([(1, "words"), (2, "42")])
    assert (
        rows(identify_languages(documents, {}), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert rows(keep_languages(documents, {})) == [(1, "words")]
    assert rows(identify_languages(table([]), reference_profiles(10))) == []
