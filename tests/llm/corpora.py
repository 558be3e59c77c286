"""Test data and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import string
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ß",
    "no\u00a0break\u2003space \u00a0 \u3000x\x85\x1c y",
    "日本語のテキスト、空白なし。",
    "emoji 😕👩‍👩‍👧 and\x00nul",
    "it's 'quoted' they'll 've ''s",
    "before  <|endoftext|>after\n\n<|endoftext|> <|endoftext",
    "12345 3.14, -7e9!",
    "trailing blanks   ",
    "x" * 3_000,
]


def generate_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate `num_words` space-separated random words from `alphabet`."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal column names, plus `extra_names`, all set to "mine"."""
    internal_names = (
        "row",
        "key",
        "group",
        "block",
        "origin",
        "count",
        "position",
        "_salt",
        "odd.name",
    )
    return df.withColumns(dict.fromkeys([*internal_names, *extra_names], lit("mine")))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_statement(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()
