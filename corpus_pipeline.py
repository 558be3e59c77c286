"""Build packed training sequences from raw documents: language filtering, near-dedup, decontamination and packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. The first three
stages preserve their input schema. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.llm.decontamination import drop_contaminated
from promptmeter.llm.jobs import describe_packing, read_table
from promptmeter.llm.language import fit_profiles, keep_languages
from promptmeter.llm.simhash import drop_near_duplicates
from promptmeter.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a language labeled in the corpus. Drop those whose text is null or has no letters."""
    return keep_languages(docs, fit_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster linked by a SimHash Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5 percent of their words covered by 13-grams from the `benchmark` table."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=13, percent=5
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into 1,024-token sequences and return one row per document chunk."""
    return describe_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
