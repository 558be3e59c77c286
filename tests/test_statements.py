"""Check that each job matches its reference SQL statement, if it has one, and that all jobs handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from promptmeter.plans.registry import JOBS
from promptmeter.plans.statements import load_statements
from promptmeter.session import session_settings
from tests.support.compare import assert_matches_statement

STATEMENT_NAMES = sorted(load_statements())
ARCHIVE_FILE_STATEMENTS = (
    "archive_view",
    "archive_method_counts",
    "stream_archive_load",
)

# Streaming jobs run on the edge-case rows in their own tests, across several batches.
CASES = [
    *[("sample", name) for name in STATEMENT_NAMES],
    *[("odd", name) for name in STATEMENT_NAMES if not name.startswith("stream_")],
    *[("empty", name) for name in JOBS],
]

# Results must not depend on the time zone, and sorted partitions must not be coalesced even though the tables are tiny.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def folders(sample_root, odd_folder, empty_folder):
    return {
        "sample": str(sample_root / "sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, tmp_path_factory):
    """Map each selected case to a future. Small jobs mostly wait, so they run concurrently in separate sessions."""
    empty_archive_dir = str(tmp_path_factory.mktemp("archive"))

    def run_job(tables, name):
        session = spark.newSession()
        with session_settings(
            session, NON_DEFAULT_SPARK_CONF if tables == "odd" else {}
        ):
            return JOBS[name](
                session,
                (
                    empty_archive_dir
                    if name in ARCHIVE_FILE_STATEMENTS
                    else folders[tables]
                ),
            ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_job_returns_expected_rows(outcomes, folders, tables, name):
    result = outcomes[tables, name].result()
    if name in STATEMENT_NAMES:
        assert result.num_rows or tables == "empty"
        assert_matches_statement(result, name, folders[tables])
    else:
        assert result.num_rows == 0
