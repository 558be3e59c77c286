"""Similarity join of 64-bit fingerprints by Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

Arrange the `m` segments of a fingerprint in a ring. If two fingerprints differ in at most `t` bits, there is a segment
from which every chain of `l` consecutive segments differs in at most `l * t / m` bits. With `m = t + 1`, the first
segment of that chain is equal and the second differs in at most one bit, so one of its halves is equal too. Those
equal bits are the bucket key: 24 bits for `t = 3`, where the pigeonhole principle alone gives 16.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, count, posexplode

from promptmeter.llm.workers import prepare_workers
from promptmeter.scaling.joins import lookup_join

_MAX_DISTANCE = 15
_TILE = ("table", "bucket", "low_block", "high_block")


@dataclass(frozen=True)
class Ring:
    """Bit masks for the bucket `keys` and the `chains` of 1, 2, ... segments, with one row per hash table."""

    keys: np.ndarray
    chains: np.ndarray
    budgets: tuple[int, ...]

    @classmethod
    def of(cls, max_distance: int) -> Ring:
        """Build a ring that finds every pair within Hamming distance `max_distance`."""
        if not 0 <= max_distance <= _MAX_DISTANCE:
            raise ValueError(f"The distance must be from 0 to {_MAX_DISTANCE} bits.")
        num_segments = max_distance + 1
        bit_offsets = [
            64 * half // (2 * num_segments) for half in range(2 * num_segments + 1)
        ]
        half_masks = np.array(
            [2**high - 2**low for low, high in zip(bit_offsets, bit_offsets[1:])],
            np.uint64,
        ).reshape(num_segments, 2)
        rotations = np.stack(
            [np.roll(half_masks, -start, axis=0) for start in range(num_segments)]
        )
        chains = rotations.sum(axis=2).cumsum(axis=1)
        thresholds = tuple(
            length * max_distance // num_segments
            for length in range(1, num_segments + 1)
        )
        return cls(
            (chains[:, :1] | rotations[:, 1 % num_segments]).ravel(),
            np.repeat(chains, 2, axis=0),
            thresholds,
        )

    def viable(self, diff_bits: np.ndarray, table_ids: np.ndarray) -> np.ndarray:
        """Return indices of candidates within every chain's threshold. The full ring is the exact Hamming check."""
        candidates = np.arange(len(diff_bits))
        for masks, threshold in zip(self.chains.T[1:], self.budgets[1:]):
            candidates = candidates[
                np.bitwise_count(diff_bits[candidates] & masks[table_ids[candidates]])
                <= threshold
            ]
        return candidates


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, block_size: int = 2048
) -> DataFrame:
    """Return (`node`, `target`) edges spanning the connected components of fingerprints within `max_distance` bits.

    `fingerprints_df` must be unique on `fingerprint`. Each task emits a spanning forest instead of all matching pairs,
    so the edge count grows linearly, not quadratically. Buckets larger than `block_size` are split into blocks, and
    each pair of blocks forms a separate tile, so no bucket has to fit in one task and no candidate is lost.
    """
    ring = Ring.of(max_distance)
    bucket_keys = array(
        *[
            col("fingerprint").bitwiseAND(mask)
            for mask in ring.keys.view(np.int64).tolist()
        ]
    )
    bucketed_df = fingerprints_df.select(
        "fingerprint", posexplode(bucket_keys).alias("table", "bucket")
    )
    block_counts_df = bucketed_df.groupBy("table", "bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    with_blocks_df = lookup_join(
        bucketed_df, block_counts_df.filter("blocks > 1"), ["table", "bucket"]
    ).fillna({"blocks": 1})
    block_pairs_df = with_blocks_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiles_df = block_pairs_df.selectExpr(
        "table",
        "bucket",
        "least(own, other) AS low_block",
        "greatest(own, other) AS high_block",
        "fingerprint",
    )
    prepare_workers(fingerprints_df.sparkSession)
    sorted_df = tiles_df.repartition(*_TILE).sortWithinPartitions(*_TILE)
    return sorted_df.mapInArrow(partial(_link_tiles, ring), "node long, target long")


def _link_tiles(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch, buffering its last tile because that tile may continue in the next batch."""
    pending_rows = np.zeros((0, len(_TILE) + 1), np.int64)
    for batch in batches:
        rows = np.vstack(
            [
                pending_rows,
                np.column_stack([column.to_numpy() for column in batch.columns]),
            ]
        )
        in_last_tile = (rows[:, :-1] == rows[-1, :-1]).all(axis=1)
        pending_rows = rows[in_last_tile]
        yield _build_spanning_forest(ring, rows[~in_last_tile])
    yield _build_spanning_forest(ring, pending_rows)


def _build_spanning_forest(ring: Ring, rows: np.ndarray) -> pa.RecordBatch:
    table_ids = rows[:, 0].copy()
    fingerprints = rows[:, -1].astype(np.uint64)
    nodes, node_indices = np.unique(rows[:, -1], return_inverse=True)
    roots = np.arange(len(nodes))
    has_next = np.append((rows[1:, :-1] == rows[:-1, :-1]).all(axis=1), False)
    left, offset = np.flatnonzero(has_next), 1
    while len(left):
        matches = left[
            ring.viable(
                fingerprints[left] ^ fingerprints[left + offset], table_ids[left]
            )
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
        left = left[has_next[left + offset]]
        offset = offset + 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "target": nodes[roots[has_parent]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each (`left`, `right`) pair with a vectorized union-find and return every node's root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
