"""Detect and remove training documents that overlap with a benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    struct,
)

from promptmeter.llm.phrase_search import find_passages
from promptmeter.llm.positional_index import PositionalIndex
from promptmeter.llm.rows import exclude_documents


def contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    percent: float = 5,
) -> DataFrame:
    """Measure each indexed document's benchmark overlap, using the passages matched by `find_passages`.

    Returns `doc_id`, `text_hash`, `n_words`, `n_hit` (words covered by any passage), the passages' sorted `item_ids`,
    and `contaminated`, which is true if the overlap is nonzero and at least `percent` percent of the words. Documents
    without words are clean, as are all documents if the benchmark is empty. Duplicate rows are preserved.
    """
    doc_keys = ["segment", "first_word"]
    preceding = (
        Window.partitionBy(*doc_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = greatest(
        col("stop") - greatest("start", F.max("stop").over(preceding)), lit(0)
    )
    hits = (
        find_passages(index, benchmark, window, slop)
        .withColumn("added", newly_covered_words)
        .groupBy(*doc_keys)
        .agg(
            F.sum("added").alias("n_hit"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
    )
    # A document without words shares its join key with the next non-empty document, so ignore its matches.
    overlap = index.documents.join(hits, doc_keys, "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_words",
        "if(n_words > 0 AND n_hit > 0, n_hit, 0) AS n_hit",
        "if(n_words > 0 AND n_hit > 0, item_ids, array()) AS item_ids",
    )
    return overlap.withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    percent: float = 5,
) -> DataFrame:
    """Drop the documents flagged by `contamination`.

    All columns and duplicates of clean rows are preserved. Empty input gives empty output.
    """
    overlap = contamination(
        PositionalIndex.build(documents), benchmark, window, slop, percent
    )
    key = struct(
        col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"),
        "text_hash",
    )
    return exclude_documents(
        documents, overlap.filter("contaminated").select(key.alias("key"))
    )
