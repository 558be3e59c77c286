"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Only the histogram of piece lengths is collected to the driver. The resulting plan maps the n-th piece of each length to
a sequence and is applied with a join. Some lengths pack poorly, such as those of a heavily duplicated document, and
would need excessive padding. Only those "loose" pieces are concatenated and split at sequence boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    struct,
    transform,
    xxhash64,
)

from promptmeter.llm.packing_plan import Plan, limit_padding, plan_packing
from promptmeter.llm.rows import number_rows
from promptmeter.llm.tokenizing import ID_TYPE, token_ids
from promptmeter.sources.scratch import materialize

_ORDER = ("doc_id", "start")
_RUN_COLUMNS = (
    "run_length",
    "first_rank",
    "stop_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, window: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the tokens into full windows plus any remainder.

    Each piece has a `doc_id`, a token offset `start`, a `length`, the document's total `doc_tokens`, and `ids` encoded
    as little-endian uint32. Null or empty text yields only the end token. Duplicate rows and rows with a null id are
    processed normally. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token.")
    width = ID_TYPE.itemsize
    ids = concat(
        token_ids(col("text"), tokenizer_path), lit(np.array(end_id, ID_TYPE).tobytes())
    )
    encoded = documents.select("doc_id", ids.alias("ids")).withColumn(
        "doc_tokens", expr(f"length(ids) div {width}")
    )
    # Slice before exploding to avoid copying a long document once per piece.
    pieces = f"""transform(sequence(0L, doc_tokens - 1, {window}L), start -> struct(
        start, least(doc_tokens - start, {window}) AS length,
        substring(ids, CAST(start * {width} + 1 AS INT), {window * width}) AS ids))"""
    return encoded.selectExpr("doc_id", "doc_tokens", f"inline({pieces})")


def pack(
    pieces: DataFrame,
    window: int,
    order_by: Sequence[str] = _ORDER,
    depth: int = 3,
    max_padding: float | None = None,
) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset`, placing pieces contiguously within each sequence.

    Pieces of equal `length` are ordered by a hash of the `order_by` columns, so the result is independent of input
    partitioning and row order; tied pieces are interchangeable. Each row is placed once and keeps its columns, except
    that existing `sequence_id` and `offset` columns are overwritten. Empty input returns no rows. Raises ValueError if
    a length is null or outside [1, `window`].

    Pieces are split further only if `max_padding` is set. It caps the overall padding-to-token ratio, excluding the
    last sequence. A piece split to meet the cap becomes two rows, each with its own `start`, `length` and `ids`.
    """
    materialized = materialize(pieces.select(struct("*").alias("piece"))).select(
        "piece.*"
    )
    return place_pieces(
        materialized, plan_pieces(materialized, window, depth, max_padding), order_by
    )


def plan_pieces(
    pieces: DataFrame, window: int, depth: int = 3, max_padding: float | None = None
) -> Plan:
    """Build a packing plan, reading only the `length` column. This is the first step of `pack`."""
    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        pieces.groupBy(expr(f"if(length BETWEEN 1 AND {window}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}.")
    return limit_padding(plan_packing(histogram, depth), window, max_padding)


def place_pieces(
    pieces: DataFrame, plan: Plan, order_by: Sequence[str] = _ORDER
) -> DataFrame:
    """Apply `plan` to the materialized pieces it was built from. This is the second step of `pack`.

    The `ids` column is required only if the plan has loose pieces.
    """
    keyed = pieces.select(
        struct("*").alias("piece"), "length", struct(*order_by).alias("order")
    )
    ranked = number_rows(
        keyed, col("length"), [xxhash64("order"), col("order")], "rank"
    )
    join_condition = expr(
        "length = run_length AND rank >= first_rank AND rank < stop_rank"
    )
    placed = ranked.join(
        broadcast(_build_placement_runs(pieces.sparkSession, plan)), join_condition
    ).selectExpr(
        "piece",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    if plan.loose:
        placed = _split_at_sequence_boundaries(placed, plan.window)
    passthrough_cols = [
        col("piece")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return placed.select(*passthrough_cols, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `window` and each piece's location in `pieces`."""
    pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    concatenated_ids = expr(
        "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _split_at_sequence_boundaries(placed: DataFrame, window: int) -> DataFrame:
    """Split the oversized sequence of loose pieces into sequences of `window` tokens. Other pieces are unchanged."""
    width = ID_TYPE.itemsize
    splits = "array(struct(0L AS skip, head AS size), struct(head AS skip, piece.length - head AS size))"
    with_head = placed.withColumn(
        "head", expr(f"least(piece.length, {window} - offset % {window})")
    )
    split_piece = (
        col("piece")
        .withField("start", expr("piece.start + skip"))
        .withField("length", col("size"))
        .withField(
            "ids",
            expr(f"substring(piece.ids, int(skip * {width} + 1), int(size * {width}))"),
        )
    )
    return (
        with_head.selectExpr("*", f"inline({splits})")
        .filter("size > 0")
        .select(
            split_piece.alias("piece"),
            expr(f"sequence_id + (offset + skip) div {window} AS sequence_id"),
            expr(f"(offset + skip) % {window} AS offset"),
        )
    )


def _build_placement_runs(spark: SparkSession, plan: Plan) -> DataFrame:
    """Build a lookup table with one row per pattern and distinct length, giving its range of piece ranks.

    Loose pieces are appended as a single final sequence. There are at most a few patterns per possible length, so the
    table size is bounded by the window size.
    """
    runs, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in [*plan.patterns, (plan.loose, 1)]:
        offset = 0
        for length, count in Counter(lengths).items():
            runs.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_RUN_COLUMNS, columns))))
