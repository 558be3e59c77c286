"""A positional inverted index of a corpus, stored as one Parquet table.

The index is partitioned by document: each segment covers a few megabytes of whole texts and has its own posting lists.
Building it therefore needs no shuffle, and posting lists stay short even for the most frequent terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from promptmeter.llm.batches import (
    StringBuffer,
    sizes_to_offsets,
    chunk_slices,
    split_words,
)
from promptmeter.llm.rows import document_key
from promptmeter.llm.workers import prepare_workers
from promptmeter.sources.scratch import scratch_path

# Every non-alphanumeric ASCII character is a word delimiter.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_GAP_TYPE = np.dtype("<u4")
_SCHEMA = "segment long, term binary, gaps binary, doc_id long, text_hash long, first_word long, n_words long"
_ARROW_SCHEMA = pa.schema(
    (name, pa.binary() if type_name == "binary" else pa.int64())
    for name, type_name in map(str.split, _SCHEMA.split(","))
)


@dataclass(frozen=True)
class PositionalIndex:
    """A stored index whose `table` has one row per posting list and one row per document."""

    table: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str | None = None, segment_bytes: int = 2**24
    ) -> PositionalIndex:
        """Index every word in `text`, ASCII-lowercased, writing to the new directory `path` or to scratch space.

        A null or empty text is a document with no words. A text larger than `segment_bytes` gets its own segment.
        Every row is indexed, including duplicates and rows with a null `doc_id`. Other columns are ignored.
        """
        spark = documents.sparkSession
        prepare_workers(spark)
        path = path or scratch_path(spark, "index")
        keyed_df = documents.select(document_key(), col("text").cast("string"))
        texts_df = keyed_df.select(
            col("key.doc_id").cast("long").alias("doc_id"), "key.text_hash", "text"
        )
        index_df = texts_df.mapInArrow(
            partial(_index_partition, segment_bytes), _SCHEMA
        )
        index_df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load the index that `build` wrote to `path`."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    @property
    def postings(self) -> DataFrame:
        """One row per `segment` and UTF-8 `term`, with its word positions in the segment delta-encoded in `gaps`."""
        return self.table.filter("term IS NOT NULL").select("segment", "term", "gaps")

    @property
    def documents(self) -> DataFrame:
        """One row per document, with its `segment`, `doc_id`, `text_hash`, `first_word` position and `n_words`."""
        return self.table.filter("n_words IS NOT NULL").drop("term", "gaps")


def decode_positions(gaps: StringBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded posting lists, returning the concatenated positions and the length of each list."""
    prefix_sums = sizes_to_offsets(gaps.data.view(_GAP_TYPE))
    offsets = gaps.bounds // _GAP_TYPE.itemsize
    sizes = np.diff(offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes), sizes


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        texts = StringBuffer.of(batch["text"])
        for row_slice in chunk_slices(texts.sizes, segment_bytes):
            segment = next(segment_ids)
            words, text_offsets = split_words(texts.part(row_slice), SEPARATORS)
            key_columns = {
                name: batch[name][row_slice] for name in ("doc_id", "text_hash")
            }
            yield _to_record_batch(
                segment,
                **key_columns,
                first_word=text_offsets[:-1],
                n_words=np.diff(text_offsets),
            )
            terms, gaps = _build_posting_lists(words)
            yield _to_record_batch(segment, term=terms, gaps=gaps.arrow())


def _build_posting_lists(words: StringBuffer) -> tuple[pa.Array, StringBuffer]:
    dict_encoded = words.arrow().dictionary_encode()
    term_ids = dict_encoded.indices.to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(np.bincount(term_ids))
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(_GAP_TYPE)
    gaps = positions - np.roll(positions, 1)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return dict_encoded.dictionary, StringBuffer(
        gaps.view(np.uint8), offsets * _GAP_TYPE.itemsize
    )


def _to_record_batch(segment: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _ARROW_SCHEMA
    }
    return pa.record_batch(
        null_columns | columns | {"segment": np.full(num_rows, segment)}
    ).cast(_ARROW_SCHEMA)
