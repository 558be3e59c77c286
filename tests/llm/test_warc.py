"""Archives are valid WARC, their index is accurate, and only selected byte ranges are read. All pages are synthetic."""

import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark import TaskContext

from promptmeter.llm.jobs import archived_pages
from promptmeter.llm.statements import ARCHIVED_PAGES
from promptmeter.llm.warc import coalesce_ranges, read_pages, read_records, write_warc
from promptmeter.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_statement,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table, rows, sorted_rows

SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    *[
        (page_id, f"http://a.test/{page_id}", text)
        for page_id, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[
        (page_id, "http://a.test/copy", "é" * 500)
        for page_id in (22, 20, None, 22, -21)
    ],
    *[(page_id, None, "s" * 999) for page_id in (30, 31)],
    (
        40,
        "http://a.test/ü\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (41, "", generate_text(1, 400_000)),
]


def test_sample_matches_reference_sql(spark, sample):
    assert_same_table(
        archived_pages(spark, sample), run_statement(ARCHIVED_PAGES, sample)
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_reference_sql(spark, folder, pages):
    input_dir = folder(pages=(pages, SCHEMA))
    assert_same_table(
        archived_pages(spark, input_dir), run_statement(ARCHIVED_PAGES, input_dir)
    )


def test_pages_round_trip_including_revisit_records(table, tmp_path):
    path = str(tmp_path / "an archive")
    index_df = write_warc(
        with_conflicting_columns(
            table(EDGE_CASE_PAGES, SCHEMA), "payload", "content", "original"
        ),
        path,
    )
    assert Counter(rows(read_pages(index_df, path))) == Counter(
        (page_id, url, html or "") for page_id, url, html in EDGE_CASE_PAGES
    )
    assert rows(
        read_pages(index_df.filter("page_id = 20 AND refers_to = 22"), path), "html"
    ) == [("é" * 500,)]
    with pytest.raises(FileExistsError):
        write_warc(table([], SCHEMA), path)


def test_writes_valid_warc_files_with_correct_index_offsets(table, output):
    pages_df = table(EDGE_CASE_PAGES, SCHEMA).coalesce(1)
    index = (
        write_warc(
            pages_df,
            output,
            file_bytes=2_000,
            captured=datetime(2025, 3, 3, tzinfo=UTC),
        )
        .toArrow()
        .to_pylist()
    )
    files = {
        path.name: path.read_bytes()
        for path in Path(output, "records").glob("*.warc.gz")
    }
    headers = []
    for content in map(gzip.decompress, files.values()):
        while content:
            raw_header, _, rest = content.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            trailing_bytes = rest[int(headers[-1]["Content-Length"]) :]
            assert raw_header.startswith(b"WARC/1.1\r\n") and trailing_bytes.startswith(
                b"\r\n\r\n"
            )
            content = trailing_bytes[4:]
    type_counts = Counter(header["WARC-Type"] for header in headers)
    assert len(files) > 2 and type_counts == {
        "warcinfo": len(files),
        "response": len(EDGE_CASE_PAGES) - 3,
        "revisit": 3,
    }
    assert {header["WARC-Date"] for header in headers} == {"2025-03-03T00:00:00Z"}
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert all(
        header["WARC-Refers-To"] in response_ids
        for header in headers
        if header["WARC-Type"] == "revisit"
    )
    for entry in index:
        record = gzip.decompress(
            files[entry["file"]][entry["offset"] :][: entry["length"]]
        )
        if entry["record_type"] == "response":
            assert (
                sha1(record[:-4].split(b"\r\n\r\n", 2)[2]).hexdigest()
                == entry["payload_digest"]
            )


def test_coalesces_nearby_ranges_up_to_max_bytes():
    ranges = [
        (0, 10),
        (10, 10),
        (25, 10),
        (41, 10),
        (41, 10),
        (51, 25),
        (76, 500),
        (576, 1),
    ]
    groups = coalesce_ranges(
        [{"offset": offset, "length": length} for offset, length in ranges],
        5,
        max_bytes=40,
    )
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41, 41],
        [51],
        [76],
        [576],
    ]


def test_corrupt_record_fails_only_reads_that_select_it(table, output):
    index_df = write_warc(
        table(
            [(n, "http://a.test/", generate_text(n, 99)) for n in range(3)], SCHEMA
        ).coalesce(1),
        output,
    )
    ((file_name, offset),) = rows(index_df.filter("page_id = 1"), "file", "offset")
    # Deliberately corrupt the record with dummy bytes.
    with Path(output, "records", file_name).open("r+b") as file:
        file.seek(offset + 200)
        file.write(b"damage")
    assert sorted_rows(
        read_records(index_df.filter("page_id != 1"), output), "page_id"
    ) == [(0,), (2,)]
    with pytest.raises(
        Exception, match=f"Bad record at offset {offset} of {file_name}"
    ):
        read_records(index_df, output).collect()


def test_task_retry_during_write_does_not_duplicate_records(spark, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    pages_df = spark.range(0, 4_000, 1, 2).selectExpr(
        "id AS page_id", "'http://a.test/' AS url", "repeat(id, 99) AS html"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        index_df = write_warc(
            pages_df.mapInArrow(fail_first_attempt, pages_df.schema), output
        )
    assert sorted_rows(read_records(index_df, output), "page_id") == [
        (page_id,) for page_id in range(4_000)
    ]
