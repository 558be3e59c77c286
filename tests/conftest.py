"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from promptmeter.plans.inputs import Inputs
from promptmeter.session import build_session
from tests.support.logs import write_tables
from tests.support.odd_logs import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task, so that failed tasks are retried as on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and malformed JSON."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends rows to temporary tables, one new file each, and returns their directory."""
    return lambda **rows: write_tables(tmp_path / "input", **rows)


@pytest.fixture
def inputs(spark, deliver):
    """Like `deliver`, but the function returns the directory's `Inputs`."""
    return lambda **rows: Inputs(spark, deliver(**rows))


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary path for a job's output tables."""
    return str(tmp_path / "output")


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text, with per-node details by default."""

    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan
