"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct, to_json
from xxhash import xxh64_intdigest

from promptmeter.llm.batches import StringBuffer, sizes_to_offsets, split_words
from promptmeter.llm.pigeonring import link_fingerprints
from promptmeter.llm.rows import document_key, exclude_documents
from promptmeter.llm.workers import map_texts
from promptmeter.scaling.graphs import connected_components
from promptmeter.scaling.joins import lookup_join
from promptmeter.sources.scratch import materialize, measure

_SEED = 42
_SHINGLES_PER_BATCH = 2**18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words` words, including duplicates,
    is joined with spaces and hashed with XXH64 (seed 42); a shorter text is a single shingle. A bit is 1 if it is set
    in more than half of the hashes, so ties give 0. Null or a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words), "long", chunk_rows=2048
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives. Texts with no words are
    matched like any others, and duplicate rows are preserved. Null ids are skipped, so `component_id` is null only if
    every id in the group is null. Other columns are ignored. Empty input produces empty output.
    """
    grouped_df = _with_group_representatives(documents, shingle_words, max_distance)
    return grouped_df.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate each `near_duplicate_groups` group to the one row with the smallest id, preserving all columns.

    Null ids sort last. Ties on id are broken by text hash, and ties on both id and text by the smallest JSON
    representation of the row.
    """
    grouped_df = materialize(
        _with_group_representatives(documents, shingle_words, max_distance)
        .filter("shared")
        .select("key", "leader")
    )
    duplicate_keys = measure(
        grouped_df.filter("key = leader")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    deduplicated_df = exclude_documents(
        documents,
        grouped_df.filter("key != leader").select("key").union(duplicate_keys.table),
    )
    if not duplicate_keys.rows:
        return deduplicated_df
    keyed_df = documents.select(struct("*").alias("row"), document_key())
    duplicates_df = lookup_join(
        keyed_df, duplicate_keys.table, ["key"], "semi", duplicate_keys.size_bytes
    )
    return deduplicated_df.union(
        duplicates_df.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, group representative (`leader`) and multi-row group flag (`shared`)."""
    fingerprints_df = materialize(
        documents.select(
            document_key(), simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    # Deduplicate identical fingerprints before any comparison or join.
    min_key = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            min_key.alias("first"), count("*").alias("copies")
        )
    )
    components_df = connected_components(
        link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    )

    members_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    assignments_df = lookup_join(
        members_df, representatives_df, ["component"], "inner"
    ).select("fingerprint", "leader")
    return lookup_join(fingerprints_df, assignments_df, ["fingerprint"]).selectExpr(
        "key",
        "fingerprint",
        "leader IS NOT NULL AS shared",
        "coalesce(leader, key) AS leader",
    )


def _compute_fingerprints(shingle_words: int, texts: StringBuffer) -> pa.Array:
    words, text_offsets = split_words(texts, string.whitespace.encode())
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = sizes_to_offsets(shingle_counts)
    # Insert a space after every word so each shingle is a contiguous slice of one buffer.
    buffer = np.insert(words.data, words.bounds[1:], ord(" ")).tobytes()

    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, shingle_offsets[-1], _SHINGLES_PER_BATCH):
        shingle_indices = np.arange(
            batch_start, min(batch_start + _SHINGLES_PER_BATCH, shingle_offsets[-1])
        )
        text_indices = np.searchsorted(shingle_offsets, shingle_indices, "right") - 1
        start_word = shingle_indices + (text_offsets - shingle_offsets)[text_indices]
        end_word = start_word + np.minimum(word_counts, shingle_words)[text_indices]
        spans = zip(
            (words.bounds[start_word] + start_word).tolist(),
            (words.bounds[end_word] + end_word - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans], "<u8"
        )
        # Counting byte values and then expanding them to bits is far cheaper than counting bits.
        bin_offsets = text_indices * 256
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            bit_counts[:, byte_index] += (
                np.bincount(
                    bin_offsets + byte_values, minlength=256 * len(texts)
                ).reshape(-1, 256)
                @ _BITS_OF_BYTE
            )
    bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
