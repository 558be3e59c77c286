"""Task-local segment of a permutation index: a set of vectors and one posting list per pivot."""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from promptmeter.llm.batches import sizes_to_offsets

_SIMILARITIES_PER_BATCH = 2**21


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as matrix rows, preserving their dtype and zero-padding shorter ones."""
    sizes = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max()), components.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = components
    return matrix


def scale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, as float64, so squares cannot overflow. Cosine similarity is unchanged."""
    return np.ldexp(
        matrix.astype(np.float64),
        -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1],
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the L2-normalized rows as float32."""
    scaled = scale_rows(matrix)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products of the rows of `left` and `right`, treating missing dimensions as zero."""
    dim = min(left.shape[1], right.shape[1])
    return left[:, :dim] @ right[:, :dim].T


def pivot_orders(matrix: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of up to `depth` nearest pivots for each row, nearest first."""
    depth = min(depth, len(pivots))
    batch_size = _SIMILARITIES_PER_BATCH // len(pivots)
    orders = []
    for start in range(0, len(matrix), batch_size):
        distances = dot_products(
            -scale_rows(matrix[start : start + batch_size]).astype(np.float32), pivots
        )
        nearest = (
            distances.argmin(1, keepdims=True)
            if depth == 1
            else distances.argpartition(depth - 1)[:, :depth]
        )
        ranking = np.take_along_axis(distances, nearest, 1).argsort()
        orders.append(np.take_along_axis(nearest, ranking, 1).astype(np.int16))
    return np.vstack(orders)


@dataclass(frozen=True)
class Segment:
    """An index segment: `ids`, `vectors`, posting list offsets per pivot, and each posting's row and rank."""

    ids: np.ndarray
    vectors: np.ndarray
    file_bounds: np.ndarray
    posted_rows: np.ndarray
    posted_ranks: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, depth: int
    ) -> Segment:
        """Build a segment, adding each vector to the posting lists of its `depth` nearest pivots."""
        orders = pivot_orders(vectors, pivots, depth).ravel()
        rows, ranks = np.divmod(np.argsort(orders, kind="stable"), depth)
        offsets = sizes_to_offsets(np.bincount(orders, minlength=len(pivots)))
        return cls(
            ids,
            vectors,
            offsets,
            rows.astype(np.min_scalar_type(len(ids))),
            ranks.astype(np.uint8),
        )

    @classmethod
    def load(cls, parts: list[bytes]) -> Segment:
        """Deserialize a segment from the `parts` returned by `save`."""
        ids, vectors, offsets, gaps, ranks = map(_load_array, parts)
        return cls(ids, vectors, offsets, np.cumsum(gaps, dtype=gaps.dtype), ranks)

    def save(self) -> list[bytes]:
        """Serialize to compressed bytes. Row indices are delta-encoded and wrap around at posting list boundaries."""
        gaps = np.diff(self.posted_rows, prepend=self.posted_rows.dtype.type(0))
        return list(
            map(
                _save_array,
                (self.ids, self.vectors, self.file_bounds, gaps, self.posted_ranks),
            )
        )

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        pivot_order: np.ndarray,
        k: int,
        slack: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ids and cosine scores among rows within `slack` of the `k`-th smallest footrule distance."""
        limit = k + self._repeated_ids
        distances = np.where(self.ids == query_id, np.inf, self.footrule(pivot_order))
        threshold = (
            np.partition(distances, limit - 1)[limit - 1] + slack
            if limit < len(distances)
            else 1
        )
        candidates = np.flatnonzero(distances <= min(threshold, 1))
        vectors, norms = self._vectors_and_norms
        dim = min(len(query), vectors.shape[1])
        scores = (vectors[candidates, :dim] * query[:dim]).sum(axis=1) / (
            norms[candidates] * np.sqrt(np.square(query).sum())
        )
        top_indices = np.lexsort((self.ids[candidates], -scores))[:limit]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def footrule(self, pivot_order: np.ndarray) -> np.ndarray:
        """Compute the Spearman footrule distance, scaled to [0, 1], between `pivot_order` and each row's order.

        Missing pivots rank last. Orders with no shared pivot are at the maximum distance, and each shared pivot
        reduces the unscaled distance by twice the difference between the depth and its worse rank. Only the posting
        lists of the pivots in `pivot_order` therefore need to be read.
        """
        depth = len(pivot_order)
        overlap = np.zeros(len(self.ids), np.int16)
        for pivot, query_weight in zip(
            pivot_order.tolist(), np.arange(depth, 0, -1, dtype=np.int16)
        ):
            rows, weights = self._files[pivot]
            np.add.at(overlap, rows, np.minimum(weights, query_weight))
        return 1 - overlap / (depth * (depth + 1) / 2)

    @cached_property
    def _files(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each pivot's posting list, as row indices and weights (depth minus the pivot's rank for that row)."""
        weights = len(self.posted_ranks) // len(self.ids) - self.posted_ranks.astype(
            np.int16
        )
        split_points = self.file_bounds[1:-1]
        return list(
            zip(
                np.split(self.posted_rows.astype(np.intp), split_points),
                np.split(weights, split_points),
            )
        )

    @cached_property
    def _repeated_ids(self) -> int:
        """The number of extra rows with duplicate ids, each of which can push the k-th distinct id down a rank."""
        return len(self.ids) - len(np.unique(self.ids))

    @cached_property
    def _vectors_and_norms(self) -> tuple[np.ndarray, np.ndarray]:
        vectors = scale_rows(self.vectors)
        return vectors, np.sqrt(np.square(vectors).sum(axis=1))


def _save_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return zstandard.compress(buffer.getvalue(), 1)


def _load_array(content: bytes) -> np.ndarray:
    return np.load(io.BytesIO(zstandard.decompress(content)))
