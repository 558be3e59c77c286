"""Cluster prompts by topic to group paraphrases that exact-match rankings miss."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    md5,
    posexplode,
    unhex,
)

from promptmeter.catalog import CHAT_METHODS
from promptmeter.functions import fields
from promptmeter.functions.documents import evaluate_once
from promptmeter.functions.text import is_reportable, extract_words
from promptmeter.learning.fitting import with_cluster
from promptmeter.operators.routing import filter_methods
from promptmeter.scaling.joins import lookup_join
from promptmeter.sources.scratch import MaterializedTable, materialize, measure

_EXTRA_DIMENSIONS = 4
_POWER_ITERATIONS = 3

# An exponent above 1 downweights common words such as "how" or "summarize", so subject matters more than phrasing.
_IDF_EXPONENT = 1.5


def cluster_prompt_topics(entries: DataFrame, topics: int = 12) -> DataFrame:
    """Return the entry count and `topic` for each distinct chat prompt that contains at least one word.

    Uses latent semantic analysis over the full vocabulary, with IDF-based weights scaled by 1 - 1 / document frequency.
    Prompts are projected onto the leading singular vectors of the document-term matrix, where prompts on the same
    subject are close even if they share no words. Topics are k-means clusters of the L2-normalized embeddings.
    """
    chat_prompts = filter_methods(entries, CHAT_METHODS).select(
        evaluate_once(fields.full_prompt()).alias("prompt")
    )
    valid_prompts = chat_prompts.filter(
        is_reportable(col("prompt")) & col("prompt").rlike(r"\p{L}")
    )
    prompt_counts = valid_prompts.groupBy("prompt").agg(count("*").alias("entries"))
    prompts = measure(prompt_counts.withColumn("id", unhex(md5("prompt"))))

    weights_df = _compute_word_weights(prompts)
    dim_cols = [f"axis_{i}" for i in range(topics + _EXTRA_DIMENSIONS)]
    basis = _compute_singular_subspace(weights_df, dim_cols)
    projected_df = _project(
        lookup_join(weights_df, basis.table, ["word"], "inner", basis.size_bytes),
        "id",
        dim_cols,
    )
    embeddings = prompts.table.join(projected_df, "id").withColumn(
        "point", expr(_orthonormalize_sql(basis.table, dim_cols))
    )
    normalized_df = embeddings.selectExpr(
        "prompt", "entries", f"{_l2_normalize_sql('point')} AS direction"
    )
    features_df = materialize(
        normalized_df.withColumn("features", array_to_vector("direction")).drop(
            "direction"
        )
    )
    return with_cluster(features_df, "topic", topics, maxIter=15).drop("features")


def _compute_word_weights(prompts: MaterializedTable) -> DataFrame:
    """Compute an IDF-based `weight` per prompt `id` and `word`. Each prompt's weights are L2-normalized or all 0."""
    prompt_words = prompts.table.select(
        "id", explode(array_distinct(extract_words("prompt"))).alias("word")
    )
    weight = expr(
        f"pow(ln({prompts.rows} / count(*)), {_IDF_EXPONENT}) * (1 - 1 / count(*)) AS weight"
    )
    weighted_df = lookup_join(
        prompt_words, prompt_words.groupBy("word").agg(weight), ["word"], "inner"
    )
    normalize_sql = "zeroifnull(try_divide(weight, sqrt(sum(weight * weight) OVER (PARTITION BY id)))) AS weight"
    return materialize(weighted_df.selectExpr("id", "word", normalize_sql))


def _compute_singular_subspace(
    weights_df: DataFrame, dim_cols: list[str]
) -> MaterializedTable:
    """Approximate a basis for the leading singular subspace by randomized power iteration, with one row per word."""
    joined_df = weights_df.selectExpr(
        "*", *[f"xxhash64(word, '{dim}') / 9.2e18 AS {dim}" for dim in dim_cols]
    )
    for _ in range(_POWER_ITERATIONS):
        prompt_projections = [
            f"sum(weight * {dim}) OVER (PARTITION BY id) AS {dim}" for dim in dim_cols
        ]
        basis = measure(
            _project(
                joined_df.selectExpr("word", "weight", *prompt_projections),
                "word",
                dim_cols,
            )
        )
        joined_df = lookup_join(
            weights_df, basis.table, ["word"], "inner", basis.size_bytes
        )
    return basis


def _project(df: DataFrame, group_col: str, dim_cols: list[str]) -> DataFrame:
    return df.groupBy(group_col).agg(
        *[expr(f"sum(weight * {dim}) AS {dim}") for dim in dim_cols]
    )


def _orthonormalize_sql(basis: DataFrame, dim_cols: list[str]) -> str:
    """Build SQL for a point's coordinates in the orthonormalized basis. Only the small Gram matrix is collected."""
    exploded_df = basis.select(
        *dim_cols, posexplode(array(*dim_cols)).alias("row", "weight")
    )
    gram = np.array(
        [row[1:] for row in sorted(_project(exploded_df, "row", dim_cols).collect())]
        or np.eye(len(dim_cols))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero_mask = eigenvalues > 1e-13 * eigenvalues.max()
    whitening = (
        eigenvectors[:, nonzero_mask] / np.sqrt(eigenvalues[nonzero_mask])
    ).T.tolist() or [[0.0] * len(dim_cols)]
    matrix_sql = f"from_json('{whitening}', 'array<array<double>>')"
    terms_sql = (
        f"zip_with(mix, array({', '.join(dim_cols)}), (share, value) -> share * value)"
    )
    return f"transform({matrix_sql}, mix -> aggregate({terms_sql}, 0D, (total, term) -> total + term))"


def _l2_normalize_sql(vector_col: str) -> str:
    scaled_sql = (
        f"transform({vector_col}, x -> zeroifnull(try_divide(x, sqrt(squares))))"
    )
    return f"aggregate({vector_col}, 0D, (squares, x) -> squares + x * x, squares -> {scaled_sql})"
