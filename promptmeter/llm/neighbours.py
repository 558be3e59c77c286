"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a fixed set of pivots in a similar order. Each vector is therefore added to the posting list of each
of its nearest pivots, along with that pivot's rank. A query reads the posting lists of its nearest pivots, ranks the
candidates by the footrule distance between pivot rankings, and computes cosine similarity only for the top candidates.

Vectors are ordered by cell (nearest pivot) and partitioned into evenly sized segments, each with its own posting lists.
Queries are routed in blocks to the segments of nearby pivots only, with the number of probes estimated from the data.
A hot pivot or heavily duplicated vector spans more segments, so skew does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    expr,
    percentile,
    xxhash64,
)

from promptmeter.llm.batches import sizes_to_offsets
from promptmeter.llm.pivot_files import (
    Segment,
    as_matrix,
    normalize_rows,
    dot_products,
    pivot_orders,
    scale_rows,
)
from promptmeter.llm.workers import prepare_workers
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ranking import top_k_per_group
from promptmeter.sources.scratch import materialize, measure

_SEGMENT_COMPONENTS = 2**20
_MAX_SEGMENT_ROWS = 2**14
_MAX_PIVOTS = 2**15
_TRIAL_QUERIES_PER_BATCH = 64


@dataclass(frozen=True)
class PermutationIndex:
    """An inverted index of vectors by their `depth` nearest `pivots`, with one segment per row of `segments`.

    `cell_bounds` holds the offsets of each pivot's cell when all vectors are ordered by nearest pivot.
    """

    pivots: Broadcast[np.ndarray]
    depth: int
    cell_bounds: np.ndarray
    segment_rows: int
    segments: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 1024,
        depth: int = 128,
        segment_rows: int | None = None,
    ) -> PermutationIndex:
        """Index the `embedding` of every `vec_id`, sampling up to `pivots` distinct vectors as pivots.

        Rows are dropped if the id or vector is null, or if the vector is empty, all zeros, or has a null or non-finite
        component. Rows are deduplicated, shorter vectors are zero-padded, and other columns are ignored. Empty input
        produces an empty index.

        The vectors are shuffled and written once but scanned four times, so materialize expensive inputs first.
        """
        if not 1 <= depth <= min(pivots, 255) or pivots > _MAX_PIVOTS:
            raise ValueError(
                f"The depth must be from 1 to 255, and the pivots from that to {_MAX_PIVOTS}."
            )
        prepare_workers(vectors.sparkSession)
        valid_vectors = _filter_valid_vectors(vectors)
        pivot_matrix = _sample_pivots(valid_vectors, pivots)
        pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivot_matrix)
        depth = min(depth, len(pivot_matrix))
        assigned = valid_vectors.withColumn("cell", _nearest_pivots(pivots_bc, 1)[0])

        cells = assigned.groupBy("cell").count().toArrow()
        bounds = sizes_to_offsets(
            np.bincount(
                cells["cell"].to_numpy(), cells["count"].to_numpy(), len(pivot_matrix)
            )
        )
        rows = segment_rows or min(
            _MAX_SEGMENT_ROWS, max(_SEGMENT_COMPONENTS // pivot_matrix.shape[1], 1)
        )
        start, size = _cell_span(bounds, "cell")
        keyed = assigned.selectExpr(
            "id",
            "vector",
            f"({start} + pmod(xxhash64(id, vector), {size})) div {rows} segment",
        )
        # collect_set deduplicates rows both before and after the shuffle.
        members = keyed.groupBy("segment").agg(
            expr("collect_set(struct(id, vector)) AS members")
        )
        segments = members.mapInArrow(
            partial(_build_segments, pivots_bc, depth),
            "segment long, parts array<binary>",
        )
        return cls(pivots_bc, depth, bounds, rows, materialize(segments))

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        slack: float = 0.1,
        probes: int | None = None,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours, excluding its own id, with a 1-based `rank` and a `score`.

        The score is the double-precision cosine similarity of the original vectors, with ties going to the smaller id.
        Each query searches the segments selected by `route`. Within a segment, all vectors whose footrule distance
        (normalized to [0, 1]) is within `slack` of the `k`-th best are reranked, with no cap on their number. Probing
        all pivots with a slack of 1 gives exact results. `probes` defaults to the estimate from `probes_for`.

        Queries are filtered and deduplicated as in `build`, and their `vec_id` is returned as `query_id`. If an id has
        multiple vectors, the highest score is used.
        """
        if min(k, block_rows, 1 if probes is None else probes) < 1 or slack < 0:
            raise ValueError(
                "k, the probes and the block rows must be positive, and the slack must not be negative."
            )
        routes = self.route(queries, probes or self.probes_for(queries, k))
        # Replicate each segment once per block of queries routed to it. Segments with no queries are skipped.
        block_counts = measure(
            routes.groupBy("segment").agg(
                ceil(F.count("*") / block_rows).alias("blocks")
            )
        )
        # A (segment, block) tile is small but compute-heavy, so partitions must not be coalesced by size.
        num_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        def partition_by_tile(df: DataFrame, block: str) -> DataFrame:
            joined = lookup_join(
                df, block_counts.table, ["segment"], "inner", block_counts.size_bytes
            )
            return (
                joined.withColumn("block", expr(block))
                .drop("blocks")
                .repartition(num_tasks, "segment", "block")
            )

        grouped_queries = partition_by_tile(
            routes, "pmod(xxhash64(id, vector), blocks)"
        ).groupBy("segment", "block")
        replicated_segments = partition_by_tile(
            self.segments, "explode(sequence(0L, blocks - 1))"
        ).hint("merge")
        query_blocks = grouped_queries.agg(
            expr("collect_list(struct(id, vector, order)) AS queries")
        )
        tiles = query_blocks.join(replicated_segments, ["segment", "block"])
        candidates = tiles.mapInArrow(
            partial(_search_tiles, k, slack), "query_id long, vec_id long, score double"
        )
        best_scores = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_k_per_group(
            best_scores, ["query_id"], [desc("score"), "vec_id"], k
        )
        return ranked.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def probes_for(
        self,
        queries: DataFrame,
        k: int = 5,
        coverage: float = 0.98,
        trial_queries: int = 256,
    ) -> int:
        """Estimate how many pivots a query must probe to reach a fraction `coverage` of its `k` true neighbours.

        Runs a brute-force search for up to `trial_queries` sampled queries, scanning the segments once without
        shuffling them. No fixed value suits all data: clustered vectors need only a few probes, while unstructured
        ones need half the pivots or more. Returns 1 if there are no queries or neighbours.
        """
        if min(k, trial_queries) < 1 or not 0 < coverage <= 1:
            raise ValueError(
                "k and the trial queries must be positive, and the coverage above 0 and at most 1."
            )
        trial = (
            _filter_valid_vectors(queries)
            .distinct()
            .orderBy(xxhash64("id", "vector"))
            .limit(trial_queries)
            .toArrow()
        )
        if not len(trial):
            return 1
        sample = trial["id"].to_numpy(), as_matrix(trial["vector"].combine_chunks())
        exact_search = partial(
            _exact_neighbours,
            queries.sparkSession.sparkContext.broadcast(sample),
            self.pivots,
            k,
        )
        candidates = self.segments.mapInArrow(
            exact_search, "query long, score float, probes long"
        )
        nearest = top_k_per_group(candidates, ["query"], [desc("score"), "probes"], k)
        return int(nearest.agg(ceil(percentile("probes", coverage))).first()[0] or 1)

    def route(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return one row per query and `segment` that overlaps the cells of the query's `probes` nearest pivots."""
        start, size = _cell_span(self.cell_bounds, "cell")
        cell_segments = f"sequence({start} div {self.segment_rows}, ({start} + {size} - 1) div {self.segment_rows})"
        nearest = _nearest_pivots(self.pivots, max(probes, self.depth))
        with_pivots = (
            _filter_valid_vectors(queries).distinct().withColumn("nearest", nearest)
        )
        routes = with_pivots.selectExpr(
            "id",
            "vector",
            f"slice(nearest, 1, {self.depth}) AS order",
            f"array_distinct(flatten(transform(slice(nearest, 1, {probes}), cell -> {cell_segments}))) AS segments",
        )
        return materialize(routes).select(
            "id", "vector", "order", explode("segments").alias("segment")
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return rows with a valid id and vector. Single precision is preserved to halve storage and shuffle size."""
    precision = (
        "FLOAT"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "DOUBLE"
    )
    typed = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS id",
        f"CAST(embedding AS ARRAY<{precision}>) AS vector",
    )
    # NaN sorts above infinity. The NaN check also rejects null components, for which array_contains returns null.
    magnitude = "greatest(array_max(vector), -array_min(vector))"
    no_nan = f"NOT array_contains(vector, CAST('NaN' AS {precision}))"
    is_valid = f"{magnitude} > 0 AND {magnitude} < double('Infinity') AND {no_nan}"
    return typed.filter(f"id IS NOT NULL AND {is_valid}")


def _sample_pivots(valid_vectors: DataFrame, count: int) -> np.ndarray:
    modulus = max(
        1,
        valid_vectors.agg(approx_count_distinct(xxhash64("vector"))).first()[0]
        // (2 * count),
    )
    downsampled = (
        valid_vectors.select("vector")
        .filter(xxhash64("vector") % modulus == 0)
        .distinct()
    )
    sample = (
        downsampled.orderBy(xxhash64("vector"))
        .limit(count)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return normalize_rows(as_matrix(sample) if len(sample) else np.ones((1, 1)))


def _cell_span(bounds: np.ndarray, cell_col: str) -> tuple[str, str]:
    """Return SQL expressions for the start offset and size (at least 1) of the cell in `cell_col`."""
    lookups = bounds[:-1].tolist(), np.maximum(np.diff(bounds), 1).tolist()
    return tuple(
        f"from_json('{lookup}', 'array<bigint>')[{cell_col}]" for lookup in lookups
    )


def _nearest_pivots(pivots: Broadcast[np.ndarray], count: int) -> Column:
    """Apply `pivot_orders` to the `vector` column as an Arrow UDF."""

    def rank_pivots(vectors: pa.Array) -> pa.Array:
        orders = pivot_orders(as_matrix(vectors), pivots.value, count)
        return pa.ListArray.from_arrays(
            np.arange(len(orders) + 1, dtype=np.int32) * orders.shape[1], orders.ravel()
        )

    return arrow_udf(rank_pivots, "array<short>")("vector")


def _build_segments(
    pivots: Broadcast[np.ndarray], depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        ids, vectors = row["members"].values.sort(by="id").flatten()
        segment = Segment.of(ids.to_numpy(), as_matrix(vectors), pivots.value, depth)
        yield pa.record_batch(
            {"segment": [row["segment"].as_py()], "parts": [segment.save()]}
        )


def _exact_neighbours(
    sample: Broadcast[tuple[np.ndarray, np.ndarray]],
    pivots: Broadcast[np.ndarray],
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` cosine similarities per sampled query and segment, with the probes needed to reach each."""
    query_ids, queries = sample.value
    pivot_ranks = pivot_orders(queries, pivots.value, len(pivots.value)).argsort() + 1
    for row in _iter_rows(batches):
        segment = Segment.load(row["parts"].as_py())
        candidates = normalize_rows(segment.vectors)
        for start in range(0, len(queries), _TRIAL_QUERIES_PER_BATCH):
            chunk = slice(start, start + _TRIAL_QUERIES_PER_BATCH)
            scores = dot_products(normalize_rows(queries[chunk]), candidates)
            scores[query_ids[chunk, None] == segment.ids] = -np.inf
            top_k = scores.argpartition(max(len(candidates) - k, 0))[:, -k:]
            query = np.repeat(np.arange(len(top_k)), top_k.shape[1])
            top_k = top_k.ravel()
            cells = pivot_orders(segment.vectors[top_k], pivots.value, 1).ravel()
            result = {
                "query": query + start,
                "score": scores[query, top_k],
                "probes": pivot_ranks[chunk][query, cells],
            }
            yield pa.record_batch(result).filter(np.isfinite(result["score"]))


def _search_tiles(
    k: int, slack: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in _iter_rows(batches):
        segment, results = Segment.load(tile["parts"].as_py()), []
        query_ids, queries, orders = tile["queries"].values.flatten()
        orders = orders.flatten().to_numpy().reshape(len(orders), -1)
        for query_id, query, order in zip(
            query_ids.to_numpy(), scale_rows(as_matrix(queries)), orders
        ):
            ids, scores = segment.nearest(query_id, query, order, k, slack)
            results.append((np.full(len(ids), query_id), ids, scores))
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())
