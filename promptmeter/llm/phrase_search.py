"""Search a positional index for every sliding window of the test items, as an exact phrase or with slop.

Spark groups the posting lists of the query terms by segment. Within a segment, a window's rarest term generates
candidate start positions, which are filtered against the other terms' offset-adjusted posting lists, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from promptmeter.frames import union_all
from promptmeter.llm.batches import (
    StringBuffer,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    run_starts,
    split_words,
)
from promptmeter.llm.positional_index import (
    SEPARATORS,
    PositionalIndex,
    decode_positions,
)
from promptmeter.llm.workers import prepare_workers
from promptmeter.sources.scratch import measure

_NO_TERM = -1
_CANDIDATES_PER_BATCH = 2**20


@dataclass(frozen=True)
class Windows:
    """The concatenated term ids (`terms`) of all items, with each window's `first` offset, `size` and `item` index."""

    terms: np.ndarray
    first: np.ndarray
    size: np.ndarray
    item: np.ndarray
    item_ids: pa.Array

    def rows(self, indices: np.ndarray) -> np.ndarray:
        """Return the term ids of the windows at `indices`, one window per row, padded with `_NO_TERM`."""
        offsets = np.arange(self.size.max())
        terms = self.terms.take(self.first[indices, None] + offsets, mode="clip")
        return np.where(offsets < self.size[indices, None], terms, _NO_TERM).astype(
            np.int64
        )


def find_passages(
    index: PositionalIndex,
    items: DataFrame,
    window: int = 13,
    slop: int = 0,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Find document passages that match windows of each item's `text`, returning one row per passage and `item_id`.

    A window is `window` consecutive words, or the entire item if it is shorter. It matches when a document contains
    its words in order with at most `slop` extra words in total. Overlapping matches of an item are merged into a
    passage spanning words [`start`, `stop`) of `doc_id`. `segment` and `first_word` identify the document's index row.

    Items are deduplicated, and those with null text or no words never match. Item ids are cast to strings, with null
    mapped to the empty string. Other columns are ignored. Items are broadcast in blocks of about `block_bytes`, and
    each block requires one scan of the index.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop must not be negative."
        )
    prepare_workers(items.sparkSession)
    normalized = items.selectExpr(
        "coalesce(CAST(item_id AS STRING), '') AS item_id", "CAST(text AS STRING)"
    )
    materialized = measure(normalized.distinct())
    num_blocks = max(1, -(-materialized.size_bytes // block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    item_blocks = (
        materialized.table.filter(block_id == i).toArrow() for i in range(num_blocks)
    )
    return union_all(
        _search(index, item_block, window, slop) for item_block in item_blocks
    )


def _search(
    index: PositionalIndex, items: pa.Table, window: int, slop: int
) -> DataFrame:
    spark = index.table.sparkSession
    words, item_bounds = split_words(
        StringBuffer.of(items["text"].combine_chunks()), SEPARATORS
    )
    encoded = words.arrow().dictionary_encode()
    word_counts = np.diff(item_bounds)
    window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    item = np.repeat(np.arange(len(items), dtype=np.int32), window_counts)
    start = concat_ranges(item_bounds[:-1], window_counts)
    size = np.minimum(word_counts, window)[item]
    windows = Windows(
        encoded.indices.to_numpy(),
        start.astype(np.int32),
        size.astype(np.int32),
        item,
        items["item_id"].combine_chunks(),
    )
    terms = pa.table(
        {
            "term": encoded.dictionary.cast(pa.binary()),
            "number": np.arange(len(encoded.dictionary)),
        }
    )
    postings = index.postings.join(
        broadcast(spark.createDataFrame(terms)), "term"
    ).drop("term")
    documents = index.documents.filter("n_words > 0").select(
        "segment", "first_word", "doc_id"
    )
    search = partial(_search_segment, spark.sparkContext.broadcast(windows), slop)
    schema = "segment long, first_word long, doc_id long, item_id string, start long, stop long"
    return (
        union_all([postings, documents])
        .groupBy("segment")
        .applyInArrow(lambda rows: search(rows), schema)
    )


def _search_segment(shared: Broadcast[Windows], slop: int, rows: pa.Table) -> pa.Table:
    windows = shared.value
    postings = rows.filter(rows["number"].is_valid()).sort_by("number")
    documents = (
        rows.filter(rows["number"].is_null())
        .sort_by("first_word")
        .select(["segment", "first_word", "doc_id"])
    )
    doc_starts = documents["first_word"].to_numpy()
    positions, sizes = decode_positions(
        StringBuffer.of(postings["gaps"].combine_chunks())
    )
    frequency = np.zeros(windows.terms.max(initial=0) + 1, np.int64)
    frequency[postings["number"].to_numpy()] = sizes

    spans = [np.zeros((3, 0), np.int64)]
    for window_idx, start, stop in _find_occurrences(
        windows, positions, frequency, slop
    ):
        in_same_doc = np.searchsorted(doc_starts, start, "right") == np.searchsorted(
            doc_starts, stop, "left"
        )
        spans.append(
            _merge_overlapping_spans(
                np.stack([windows.item[window_idx], start, stop])[:, in_same_doc]
            )
        )
    item, start, stop = _merge_overlapping_spans(np.hstack(spans))
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    doc_offset = doc_starts[doc_idx]
    passages = {
        "item_id": windows.item_ids.take(item),
        "start": start - doc_offset,
        "stop": stop - doc_offset,
    }
    return pa.table(
        {name: documents[name].take(doc_idx) for name in documents.column_names}
        | passages
    )


def _find_occurrences(
    windows: Windows, positions: np.ndarray, frequency: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (window index, start, stop) matches. `positions` concatenates each term's sorted positions."""
    term_bounds = sizes_to_offsets(frequency)
    postings = np.append(
        np.repeat(np.arange(len(frequency)) << 32, frequency) | positions, 2**62
    )

    def distance_to_next(term: np.ndarray, position: np.ndarray) -> np.ndarray:
        key = term << 32 | position
        return np.where(
            term == _NO_TERM, 0, postings[np.searchsorted(postings, key)] - key
        )

    missing_cumsum = sizes_to_offsets(frequency[windows.terms] == 0)
    candidates = np.flatnonzero(
        missing_cumsum[windows.first + windows.size] == missing_cumsum[windows.first]
    )
    for batch in chunk_slices(windows.size[candidates], _CANDIDATES_PER_BATCH):
        terms = windows.rows(candidates[batch])
        by_freq = np.argsort(
            np.where(terms == _NO_TERM, len(postings), frequency[terms]), axis=1
        )
        rarest = np.take_along_axis(terms, by_freq[:, :1], axis=1).ravel()
        for chunk in chunk_slices(
            frequency[rarest] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            row = np.repeat(
                np.arange(chunk.start, chunk.stop), frequency[rarest[chunk]]
            )
            max_start = (
                positions[
                    concat_ranges(term_bounds[rarest[chunk]], frequency[rarest[chunk]])
                ]
                - by_freq[row, 0]
            )
            row = np.repeat(row, slop + 1)
            start = (max_start[:, None] - np.arange(slop + 1)).ravel()
            row, start = row[start >= 0], start[start >= 0]
            for offsets in by_freq.T[1:]:
                within_slop = (
                    distance_to_next(terms[row, offsets[row]], start + offsets[row])
                    <= slop
                )
                row, start = row[within_slop], start[within_slop]

            # Each term is within `slop` of its expected position. Also check term order and total insertions.
            insertions = np.where(
                distance_to_next(terms[row, 0], start) == 0, 0, slop + 1
            )
            for offset in range(1, terms.shape[1] if slop else 0):
                gap = distance_to_next(terms[row, offset], start + offset + insertions)
                insertions = np.minimum(insertions + gap, slop + 1)
            is_match = insertions <= slop
            window_idx = candidates[batch][row[is_match]]
            yield window_idx, start[is_match], start[is_match] + insertions[
                is_match
            ] + windows.size[window_idx]


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans of the same item. Each column of `spans` is an (item, start, stop) triple."""
    order = np.argsort(spans[0] << 32 | spans[1])
    starts, stops = (spans[0, order] << 32 | endpoint[order] for endpoint in spans[1:])
    max_stop = np.maximum.accumulate(stops)
    offsets = run_starts(np.cumsum(starts >= np.roll(max_stop, 1)))
    return np.stack(
        [
            starts[offsets] >> 32,
            starts[offsets] % 2**32,
            np.maximum.reduceat(stops, offsets) % 2**32,
        ]
    )
