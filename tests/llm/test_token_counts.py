"""Token counts from both lookup tiers match the reference tokenizer."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from promptmeter.llm import tokenizing
from promptmeter.llm.batches import StringBuffer
from promptmeter.llm.jobs import default_tokenizer, document_token_counts
from promptmeter.llm.token_counts import TokenCountTable, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import rows, sorted_rows

FRAGMENTS = [
    *" \n\t\r'.,<|>-1aZsé×ж日😕\u00a0\u2003\u3000\x85\x1c\x00\u0301",
    "  ",
    "ll",
    "word",
    "<|endoftext|>",
]


def to_strings(texts) -> StringBuffer:
    return StringBuffer.of(pa.array(texts, pa.string()))


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.Encoder(
        tokenizing.Vocabulary(".json", Path(default_tokenizer()).read_bytes())
    )


def encode_by_pieces(encoder, texts):
    pieces, bounds = encoder.split(to_strings(texts))
    ids = encoder.encode(pieces.arrow())
    return [
        np.frombuffer(data, "<u4").tolist()
        for data in StringBuffer(ids.data, ids.bounds[bounds]).arrow().to_pylist()
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=8,
    )
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_pre_tokenization_preserves_token_ids(encoder, library_ids, texts):
    assert encode_by_pieces(encoder, texts) == [library_ids(text) for text in texts]


def test_splits_plain_text_into_pre_tokens(encoder):
    pieces, _ = encoder.split(to_strings(["Hello, wide  world.\nNext"]))
    assert pieces.arrow().to_pylist() == [
        b"Hello",
        b",",
        b" wide ",
        b" world",
        b".",
        b"\n",
        b"Next",
    ]


def test_full_cache_does_not_change_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_ENTRIES", 20)
    for text in (generate_text(1, 15), generate_text(1, 30), generate_text(1, 40)):
        assert encode_by_pieces(encoder, [text]) == [library_ids(text)]


def test_lookup_table_has_no_false_positives():
    pieces = [
        *dict.fromkeys(generate_text(1, 2_000).split()),
        "fifteen letters",
        "sixteen letters!",
    ]
    token_counts = np.arange(len(pieces)) % 15 + 1
    table = TokenCountTable.of(to_strings(pieces), token_counts)
    actual = table.look_up(to_strings(pieces))
    assert (
        ((actual == token_counts) | (actual == 0)).all()
        and actual[0]
        and not actual[-1]
        and actual.astype(bool).mean() > 0.75
    )
    assert not table.look_up(
        to_strings(
            [f"{piece}{suffix}" for piece in pieces for suffix in ("\0", "Q", "Q" * 20)]
        )
    ).any()


def test_sample_counts_match_tokenizer_without_shuffle(
    spark, sample, library_ids, plan
):
    counts_df = document_token_counts(spark, sample)
    assert sorted_rows(counts_df) == [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(library_ids(text)),
            n_tokens > 1024,
        )
        for doc_id, text in sorted(
            read_stored_rows(sample, "documents", "doc_id", "text")
        )
    ]
    assert "Exchange" not in plan(counts_df)


@pytest.mark.parametrize("table_entries", [0, 1_000])
def test_edge_case_counts_match_tokenizer(table, library_ids, table_entries):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "many words " * 120_000]),
        (None, "no id"),
        (4, "one"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(table(records), "n_tokens"),
        default_tokenizer(),
        table_entries,
    )
    expected = [(doc_id, len(library_ids(text)), "mine") for doc_id, text in records]
    assert Counter(rows(counts_df, "doc_id", "n_tokens", "row")) == Counter(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_non_default_tokenizers(table, name):
    path = str(Path(default_tokenizer()).with_name(name))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    if name.endswith(".model"):
        expected = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        expected = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    counts_df = count_tokens(table(enumerate(EDGE_CASE_TEXTS)).coalesce(1), path)
    assert sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, expected))
    )


@pytest.mark.parametrize("listed", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(table, listed):
    assert rows(count_tokens(table(listed), default_tokenizer()), "n_tokens") == [
        (0,)
    ] * len(listed)
