"""Fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from promptmeter.llm.jobs import default_tokenizer


def _to_arrow_table(records, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


@pytest.fixture
def table(spark):
    """Return a function that creates a DataFrame from tuples, with `doc_id` and `text` columns by default."""
    return lambda records, schema="doc_id long, text string": spark.createDataFrame(
        _to_arrow_table(records, schema)
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Return a function that writes `name=(records, schema)` tables as Parquet and returns their directory."""

    def write_tables(**tables) -> str:
        for name, (records, schema) in tables.items():
            pq.write_table(
                _to_arrow_table(records, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def sample(sample_root) -> str:
    """Return the directory of the medium-sized sample tables."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token IDs directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
