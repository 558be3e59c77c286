"""Built-in corpus jobs. Each applies one operator to a full table in `folder` and reports on every row.

Large outputs, such as token ids, formatted chats and archived pages, are summarized by their sizes and digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    length,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    when,
)

from promptmeter.frames import sum_columns
from promptmeter.llm.chat import DEFAULT_TEMPLATE, format_conversations, loss_texts
from promptmeter.llm.decontamination import contamination
from promptmeter.llm.host_trust import judge_urls
from promptmeter.llm.language import fit_profiles, identify_languages
from promptmeter.llm.neighbours import PermutationIndex
from promptmeter.llm.packing import chunk_documents, place_pieces, plan_pieces
from promptmeter.llm.positional_index import PositionalIndex
from promptmeter.llm.sharding import assign_shards, rendezvous_shard
from promptmeter.llm.simhash import near_duplicate_groups
from promptmeter.llm.token_counts import count_tokens
from promptmeter.llm.urls import Rule
from promptmeter.llm.warc import read_records, write_warc
from promptmeter.sources.scratch import materialize, scratch_path

SEQUENCE_TOKENS = 1024
MAX_PADDING = 0.005

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary, located via the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass the path of a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json."
        )
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if the shard count grew by one."""
    doc_metadata = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    assigned = assign_shards(
        doc_metadata, "doc_id", [1.0] * shards, ties=["size", "text_crc32"]
    )
    return assigned.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), [1.0] * (shards + 1))
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest cosine neighbours, excluding self-matches, for each id divisible by `query_every`."""
    embeddings = read_table(spark, folder, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), k
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each chunk's position."""
    return describe_packing(read_table(spark, folder, "documents"), tokenizer)


def describe_packing(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Build the `packed_pieces` report for `documents`, with a checksum in place of each chunk's token ids.

    Token ids are retained only while a chunk may still be split, so very few of them are shuffled.
    """

    def keep_ids(df: DataFrame, condition: Column) -> DataFrame:
        return df.withColumn("ids", when(condition, col("ids")))

    chunks = chunk_documents(
        documents, tokenizer or default_tokenizer(), SEQUENCE_TOKENS
    )
    staged = materialize(
        keep_ids(
            chunks.withColumn("checksum", crc32("ids")), col("length") < SEQUENCE_TOKENS
        )
    )
    plan = plan_pieces(staged, SEQUENCE_TOKENS, max_padding=MAX_PADDING)
    packed = place_pieces(keep_ids(staged, col("length").isin(list(plan.loose))), plan)
    checksum = coalesce(crc32("ids"), "checksum").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations into training windows, parse them back and summarize each conversation."""
    return describe_chats(read_table(spark, folder, "conversations"))


def describe_chats(turns: DataFrame) -> DataFrame:
    """Build the `formatted_chats` report for `turns`: turn count and digest, and loss text length and digest.

    SHA-256 needs its input as a single value, so unlike formatting, this audit collects each conversation into one row.
    """
    parsed_turns = DEFAULT_TEMPLATE.read_turns(col("text"))
    new_turns = F.filter(parsed_turns, lambda _, index: index >= col("repeated_turns"))
    windows = format_conversations(turns, SEQUENCE_TOKENS).withColumn("new", new_turns)
    parsed_windows = windows.select(
        "conv_id",
        size("new").alias("n_turns"),
        length("text").alias("chars"),
        struct(
            "first_turn",
            expr(
                r"array_join(transform(new, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS turns"
            ),
            array_join(loss_texts(col("text"), col("loss_spans")), "").alias("loss"),
        ).alias("window"),
    )
    conversations = parsed_windows.groupBy("conv_id").agg(
        *sum_columns("n_turns", "chars"),
        sort_array(collect_list("window")).alias("windows"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(windows.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(windows.loss, ''))) AS loss_chars",
        "sha2(array_join(windows.loss, ''), 256) AS loss_sha256",
        "chars AS formatted_chars",
        "bigint(size(windows)) AS n_windows",
    )


def url_verdicts(
    spark: SparkSession, folder: str, links: DataFrame | None = None
) -> DataFrame:
    """Allow or block each URL by rule, falling back to the host link graph (built from the pages by default)."""
    verdicts = judge_urls(read_table(spark, folder, "pages"), URL_RULES, links)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def benchmark_overlap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Measure each document's overlap with the benchmark, saving the corpus index to `output` if given."""
    index = PositionalIndex.build(read_table(spark, folder, "documents"), output)
    return contamination(index, read_table(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than one training sequence."""
    token_counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer or default_tokenizer()
    )
    return token_counts.selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "n_tokens",
        f"n_tokens > {SEQUENCE_TOKENS} AS over_limit",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    held_out = expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        documents, fit_profiles(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, at `output` if given, then read it back and list its records."""
    output = output or scratch_path(spark, "warc")
    records = read_records(
        write_warc(read_table(spark, folder, "pages"), output), output
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
