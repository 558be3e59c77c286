"""Plan sequence packing from a length histogram. Time and memory scale with the window size, not the corpus size.

Uses non-negative least squares histogram packing (Krell, Kosec, Perez and Fitzgibbon, 2021).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

from promptmeter.llm.batches import concat_ranges

# For longer windows, lengths are bucketed into coarser bins to bound the number of combinations.
_MAX_GRID = 1024
_MAX_DEPTH = 3


class Pattern(NamedTuple):
    """The piece `lengths` packed into one sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


class Plan(NamedTuple):
    """Packing `patterns` for unsplit pieces, and per-length counts of `loose` pieces to concatenate and split."""

    window: int
    patterns: list[Pattern]
    loose: Counter[int]


def plan_packing(histogram: np.ndarray, depth: int = _MAX_DEPTH) -> list[Pattern]:
    """Return patterns that use each length exactly `histogram[length]` times. The last index is the window size.

    Repeat counts are solved by least squares for combinations of up to `depth` lengths that fill the window, then
    rounded and capped by the available pieces. Remaining pieces are packed with best-fit decreasing.
    """
    if not 1 <= depth <= _MAX_DEPTH:
        raise ValueError(f"The depth must be from 1 to {_MAX_DEPTH}.")
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    bin_width = -(-window // _MAX_GRID)
    num_bins = window // bin_width
    bin_counts = np.concatenate(
        [
            [0],
            remaining[1 : num_bins * bin_width + 1]
            .reshape(num_bins, bin_width)
            .sum(axis=1),
        ]
    )
    combinations = exact_combinations(num_bins, depth)
    combinations = combinations[
        ((bin_counts[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    repeats = solve_repeats(combinations, bin_counts)

    patterns = []
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        bin_ranges = [
            range(b * bin_width, (b - 1) * bin_width, -1)
            for b in combinations[idx].tolist()
            if b
        ]
        pending_repeats = round(repeats[idx])
        while pending_repeats:
            required = Counter(
                max(bin_range, key=remaining.__getitem__) for bin_range in bin_ranges
            )
            allocated = min(
                pending_repeats,
                *(
                    int(remaining[length]) // count
                    for length, count in required.items()
                ),
            )
            if not allocated:
                break
            patterns.append(Pattern(tuple(required.elements()), allocated))
            np.subtract.at(remaining, list(required.elements()), allocated)
            pending_repeats -= allocated
    return patterns + best_fit(remaining)


def limit_padding(
    patterns: list[Pattern], window: int, max_padding: float | None
) -> Plan:
    """Unpack the most padded sequences into loose pieces until padding / total tokens is at most `max_padding`.

    The patterns are unchanged if `max_padding` is None or if splitting would not save at least one sequence.
    """
    unsplit_plan = Plan(window, patterns, Counter())
    if max_padding is None:
        return unsplit_plan
    if max_padding < 0:
        raise ValueError("The padding cannot be negative.")
    total_tokens = sum(sum(lengths) * repeats for lengths, repeats in patterns)
    excess = (
        window * sum(repeats for _, repeats in patterns)
        - total_tokens
        - int(max_padding * total_tokens)
    )
    retained_patterns = []
    loose = Counter()
    saved_padding = 0
    for lengths, repeats in sorted(patterns, key=lambda pattern: sum(pattern.lengths)):
        padding = window - sum(lengths)
        num_unpacked = (
            min(repeats, -((saved_padding - excess) // padding))
            if saved_padding < excess
            else 0
        )
        saved_padding += num_unpacked * padding
        loose += {
            length: count * num_unpacked for length, count in Counter(lengths).items()
        }
        if num_unpacked < repeats:
            retained_patterns.append(Pattern(lengths, repeats - num_unpacked))
    return (
        Plan(window, retained_patterns, loose)
        if saved_padding >= window
        else unsplit_plan
    )


def exact_combinations(window: int, depth: int) -> np.ndarray:
    """Return all integer partitions of `window` into at most `depth` parts, as descending, zero-padded rows."""
    rows = np.zeros((1, 0), np.int64)
    max_len = np.array([window])
    remainder = np.array([window])
    for num_parts in range(depth, 0, -1):
        min_len = -(-remainder // num_parts)
        sizes = np.minimum(max_len, remainder) - min_len + 1
        max_len = concat_ranges(min_len, sizes)
        rows = np.column_stack([np.repeat(rows, sizes, axis=0), max_len])
        remainder = np.repeat(remainder, sizes) - max_len
    return rows


def solve_repeats(
    combinations: np.ndarray, histogram: np.ndarray, tolerance: float = 0.05
) -> np.ndarray:
    """Fit a repeat count for each combination to `histogram` using non-negative least squares.

    Squared errors are weighted by length because a leftover long piece wastes more space than a short one. The
    Lawson-Hanson active-set solver selects no more combinations than there are lengths, which keeps rounding error
    small. It stops when no combination's gradient exceeds `tolerance`, measured in pieces.
    """
    if not len(combinations):
        return np.zeros(0)
    size = len(histogram)
    weights = np.arange(size) / (size - 1)
    tolerance = max(tolerance, 1e-7 * histogram.max())
    parts = np.ascontiguousarray(combinations.T)
    # Each slot holds one active combination and its count. Unused slots have a count of 0.
    active = np.zeros(size, np.int64)
    counts = np.zeros(size)
    inverse = _InverseGram(size)
    occupied = np.zeros(size, bool)

    for _ in range(3 * size):
        lengths = parts[:, active]
        residual = weights * (
            histogram - np.bincount(lengths.ravel(), np.tile(counts, len(parts)), size)
        )
        gradient = sum(residual.take(part) for part in parts)
        entering = int(gradient.argmax())
        column = weights * np.bincount(combinations[entering], minlength=size)
        gram_column = column[lengths].sum(axis=0) * occupied
        direction = -inverse.times(gram_column) * occupied
        schur_complement = (
            column[combinations[entering]].sum() + gram_column @ direction
        )
        if gradient[entering] <= tolerance or schur_complement < 1e-9:
            break

        slot = occupied.argmin()
        active[slot], occupied[slot], direction[slot] = entering, True, 1
        inverse.add(direction, 1 / schur_complement)
        target = counts + direction * gradient[entering] / schur_complement
        while (negative := np.flatnonzero(target < 0)).size:
            step_sizes = counts[negative] / (counts[negative] - target[negative])
            leaving = negative[step_sizes.argmin()]
            inverse_column = inverse.times(np.arange(size) == leaving) * occupied
            inverse.add(inverse_column, -1 / inverse_column[leaving])
            occupied[leaving] = False
            counts = (counts + step_sizes.min() * (target - counts)) * occupied
            target = (
                target - inverse_column * target[leaving] / inverse_column[leaving]
            ) * occupied
        counts = target
    return np.bincount(active, counts, len(combinations))


class _InverseGram:
    """A symmetric matrix built from rank-one updates, batched because applying them individually is much slower."""

    def __init__(self, size: int, batch: int = 64) -> None:
        self._applied = np.zeros((size, size))
        self._vectors = np.zeros((batch, size))
        self._factors = np.zeros(batch)
        self._waiting = 0

    def add(self, vector: np.ndarray, factor: float) -> None:
        if self._waiting == len(self._factors):
            self._applied += (self._vectors.T * self._factors) @ self._vectors
            self._factors[:], self._waiting = 0, 0
        self._vectors[self._waiting], self._factors[self._waiting] = vector, factor
        self._waiting += 1

    def times(self, sparse_vector: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero(sparse_vector)
        pending_coeffs = self._vectors[:, rows] @ sparse_vector[rows] * self._factors
        return (
            sparse_vector[rows] @ self._applied[rows] + pending_coeffs @ self._vectors
        )


def best_fit(histogram: np.ndarray) -> list[Pattern]:
    """Pack lengths with best-fit decreasing bin packing, updating identical sequences as a group."""
    window = len(histogram) - 1
    by_capacity: list[tuple[int, Pattern]] = [
        (window, Pattern((), int(histogram.sum())))
    ]
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity, (lengths, repeats) = by_capacity.pop(
                bisect_left(by_capacity, (length,))
            )
            per_sequence = min(capacity // length, remaining)
            filled = min(repeats, remaining // per_sequence)
            insort(
                by_capacity,
                (
                    capacity - per_sequence * length,
                    Pattern(lengths + (length,) * per_sequence, filled),
                ),
            )
            if filled < repeats:
                insort(by_capacity, (capacity, Pattern(lengths, repeats - filled)))
            remaining -= filled * per_sequence
    return [pattern for _, pattern in by_capacity if pattern.lengths]
