"""Exact token counts using a two-tier map-side lookup, without shuffling pre-tokens.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses are encoded through each
worker's local cache. Both tiers store actual tokenizer output, so they affect performance but never the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from promptmeter.llm.batches import StringBuffer, sizes_to_offsets, chunk_slices
from promptmeter.llm.tokenizing import (
    CHUNK_BYTES,
    ID_TYPE,
    Vocabulary,
    broadcast_vocabulary,
)
from promptmeter.llm.workers import map_texts, prepare_workers

_MAX_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_MAX_SAMPLED_BYTES = 2**14


@dataclass(frozen=True)
class TokenCountTable:
    """Hash table of token counts for pre-tokens of up to 15 bytes, using 17 bytes per slot.

    Each slot stores the full pre-token in two 64-bit words, so there are no false positives. On a hash collision,
    the most frequent pre-token is stored and lookups for the others miss.
    """

    low: np.ndarray
    high: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, pretokens: StringBuffer, token_counts: np.ndarray) -> TokenCountTable:
        """Build a table from `pretokens`, which must be sorted by descending frequency."""
        num_slots = 2 << len(pretokens).bit_length()
        table = cls(
            np.zeros(num_slots, np.uint64),
            np.zeros(num_slots, np.uint64),
            np.zeros(num_slots, np.uint8),
        )
        eligible_indices = np.flatnonzero(pretokens.sizes <= _MAX_KEY_BYTES)
        low, high, slots = table._locate(pretokens)
        slots, first_indices = np.unique(slots[eligible_indices], return_index=True)
        for target, values in (
            (table.low, low),
            (table.high, high),
            (table.tokens, token_counts),
        ):
            target[slots] = values[eligible_indices[first_indices]]
        return table

    def look_up(self, pretokens: StringBuffer) -> np.ndarray:
        """Return the token count of each pre-token, or 0 on a miss."""
        low, high, slots = self._locate(pretokens)
        return (
            self.tokens[slots] * ((self.low[slots] == low) & (self.high[slots] == high))
        ).astype(np.int64)

    def _locate(
        self, pretokens: StringBuffer
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        padded = np.concatenate([pretokens.data, np.zeros(16, np.uint8)])
        uint64_view = np.ndarray(len(pretokens.data) + 9, "<u8", padded, strides=(1,))
        starts = pretokens.bounds[:-1]
        sizes = np.minimum(pretokens.sizes, _MAX_KEY_BYTES + 1)
        low = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        high = (
            uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
            | sizes.astype(np.uint64) << 56
        )
        hashes = (low ^ low >> 29 ^ high * _GOLDEN_RATIO) * _GOLDEN_RATIO
        return (
            low,
            high,
            (hashes >> 65 - len(self.tokens).bit_length()).astype(np.int64),
        )


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_entries: int = 2**17 - 1,
    sample_documents: int = 4096,
) -> DataFrame:
    """Add `n_tokens`, the token count of each full `text`, without adding special tokens.

    The broadcast table holds at most `table_entries` pre-tokens: the most frequent in a sample of at most
    `sample_documents` texts of up to 16 KB. Texts of any length are counted, and counts do not depend on the sample.

    A null or empty text has 0 tokens. All rows, including duplicates, and all columns are kept, except that an
    existing `n_tokens` column is replaced. Empty input produces empty output.
    """
    spark = documents.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    broadcast_table = spark.sparkContext.broadcast(
        _build_token_count_table(documents, vocabulary, table_entries, sample_documents)
    )

    def count_batch_tokens(texts: StringBuffer) -> pa.Array:
        encoder = vocabulary.value.encoder
        pretokens, text_offsets = encoder.split(texts)
        token_counts = broadcast_table.value.look_up(pretokens)
        miss_indices = np.flatnonzero(token_counts == 0)
        token_counts[miss_indices] = (
            encoder.encode(pretokens.arrow().take(miss_indices)).sizes
            // ID_TYPE.itemsize
        )
        return pa.array(np.diff(sizes_to_offsets(token_counts)[text_offsets]))

    return documents.withColumn(
        "n_tokens", map_texts(col("text"), count_batch_tokens, "long")
    )


def _build_token_count_table(
    documents: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    max_entries: int,
    sample_documents: int,
) -> TokenCountTable:
    def find_frequent_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder
        partial_counts = []
        for texts in (StringBuffer.of(batch["text"]) for batch in batches):
            for row_slice in chunk_slices(texts.sizes, CHUNK_BYTES):
                pretokens, _ = encoder.split(texts.part(row_slice))
                partial_counts.append(
                    pretokens.arrow()
                    .filter(pretokens.sizes <= _MAX_KEY_BYTES)
                    .value_counts()
                )
        if partial_counts:
            grouped = pa.Table.from_struct_array(
                pa.concat_arrays(partial_counts)
            ).group_by("values", use_threads=False)
            ranked = grouped.aggregate([("counts", "sum")]).sort_by(
                [("counts_sum", "descending")]
            )
            top_pretokens = ranked["values"].combine_chunks()[:max_entries]
            token_counts = encoder.encode(top_pretokens).sizes // ID_TYPE.itemsize
            yield pa.record_batch(
                {"piece": top_pretokens.cast(pa.binary()), "tokens": token_counts}
            )

    prepare_workers(documents.sparkSession)
    fraction = min(1.0, sample_documents / max(documents.count(), 1))
    texts_df = documents.select(col("text").cast("string")).sample(fraction, seed=0)
    sample_df = texts_df.filter(octet_length("text") <= _MAX_SAMPLED_BYTES).limit(
        sample_documents
    )
    entries = sample_df.mapInArrow(
        find_frequent_pretokens, "piece binary, tokens long"
    ).toArrow()
    return TokenCountTable.of(
        StringBuffer.of(entries["piece"].combine_chunks()), entries["tokens"].to_numpy()
    )
