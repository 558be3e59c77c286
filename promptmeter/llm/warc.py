"""Read and write WARC archives with a Parquet index.

The index stores the file, offset, length, URL and digest of every record. Readers query it with any Spark filter or
join, and only the byte ranges of the selected records are fetched.

The index also acts as the commit manifest. Each task attempt writes uniquely named files, and Spark commits the index
rows of only one attempt per task, so files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promptmeter.llm.warc_records import (
    Capture,
    decode_page,
    encode_info,
    encode_page,
    payload_digest,
)
from promptmeter.llm.workers import prepare_workers
from promptmeter.scaling.joins import lookup_join
from promptmeter.sources.folders import Folder
from promptmeter.sources.scratch import measure

_PAGE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
_INDEX = f"{_PAGE}, file string, offset long, length long"
_RECORDS = f"{_PAGE}, payload binary"

_ROWS_PER_BATCH = 1024
_BYTES_PER_READ = 2**20
_BYTES_PER_TASK = 64 * 2**20


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 10**9,
    captured: datetime | None = None,
) -> DataFrame:
    """Write one record per row to `.warc.gz` files of about `file_bytes` in a new folder `path`, and return the index.

    The payload is the full `html` encoded as UTF-8, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the largest `page_id` becomes a response record and the rest become revisit records.
    Null ids sort lowest, and rows tied for the largest id are all responses. Headers store the percent-encoded `url`,
    or `about:blank` if it is missing; the index stores it unchanged. The record date is `captured`, which defaults to
    now. Other columns are ignored, and empty input produces no WARC files.

    The folder must be on a file system accessible to both Spark and pyarrow from every executor.
    """
    spark = pages.sparkSession
    root = Folder(spark, path)
    if (root / "index").exists():
        raise FileExistsError(path)
    prepare_workers(spark)
    payloads = pages.selectExpr(
        "CAST(page_id AS BIGINT)",
        "CAST(url AS STRING)",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    content_hash = when(
        length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256))
    )
    hashed = payloads.withColumn("content", content_hash)
    hash_groups = hashed.groupBy("content").agg(
        count("content").alias("copies"),
        F.max(struct("page_id", "url")).alias("original"),
    )
    records = lookup_join(
        hashed, hash_groups.where("copies > 1").drop("copies"), ["content"]
    ).drop("content")

    (root / "records").create()
    date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_files, (root / "records").uri, date, file_bytes, _arrow_schema(_INDEX)
    )
    (root / "index").write_once(
        lambda folder: records.mapInArrow(write, _INDEX).write.parquet(folder.path)
    )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive index at `path`: one row per record, with its metadata, `file`, `offset` and `length`."""
    return spark.read.schema(_INDEX).parquet((Folder(spark, path) / "index").path)


def read_records(index_rows: DataFrame, path: str, max_gap: int = 2**16) -> DataFrame:
    """Fetch, parse and validate the record for each of `index_rows`, preserving duplicates.

    Rows are sorted by file and offset, and records at most `max_gap` bytes apart are fetched in one read. Revisit
    records have a null `payload`. A corrupt record fails the query with its file and offset. Empty input returns an
    empty DataFrame.
    """
    spark = index_rows.sparkSession
    prepare_workers(spark)
    ranges = index_rows.select(
        "file", "offset", "length", "url", spark_partition_id().alias("origin")
    )
    measured = measure(ranges, bytes=zeroifnull(F.sum("length")))
    # Index rows are much smaller than their records, so size tasks by the bytes they will fetch.
    num_tasks = max(
        measured.metrics["bytes"] // _BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    ordered = measured.table.repartitionByRange(
        num_tasks, "file", "offset", "origin"
    ).sortWithinPartitions("file", "offset")
    read = partial(
        _read_files,
        (Folder(spark, path) / "records").uri,
        max_gap,
        _arrow_schema(_RECORDS),
    )
    return ordered.mapInArrow(read, _RECORDS)


def read_pages(index_rows: DataFrame, path: str) -> DataFrame:
    """Return `page_id`, `url` and `html` for `index_rows`, resolving revisits to their original response."""
    join_key = expr(
        "struct(coalesce(refers_to, page_id) AS page_id, payload_digest) AS holder"
    )
    pages = index_rows.select("page_id", "url", join_key)
    responses = (
        read_index(index_rows.sparkSession, path)
        .where("record_type = 'response'")
        .select("*", join_key)
    )
    referenced = responses.dropDuplicates(["holder"]).join(
        pages.select("holder").distinct(), "holder", "semi"
    )
    payloads = read_records(referenced, path).select(
        join_key, col("payload").cast("string").alias("html")
    )
    return lookup_join(pages, payloads, ["holder"]).drop("holder")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int = _BYTES_PER_READ
) -> Iterator[list[dict]]:
    """Group one file's sorted index entries into range reads. Only a single-record read can exceed `max_bytes`."""
    group, end, size = [], 0, 0
    for entry in entries:
        gap = max(entry["offset"] - end, 0) if group else 0
        if group and (gap > max_gap or size + gap + entry["length"] > max_bytes):
            yield group
            group, gap, size = [], 0, 0
        group.append(entry)
        end = entry["offset"] + entry["length"]
        size = size + gap + entry["length"]
    if group:
        yield group


def _write_files(
    uri: str,
    date: str,
    file_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _open_folder(uri)
    pages = _iter_rows(batches)
    for first_page in pages:
        name, entries = f"{uuid.uuid4().hex}.warc.gz", []
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=2**20
        ) as stream:
            offset = stream.write(encode_info(name, date))
            for page in chain([first_page], pages):
                record, entry = _encode(page, date)
                entries.append(
                    entry | {"file": name, "offset": offset, "length": len(record)}
                )
                offset += stream.write(record)
                if offset >= file_bytes:
                    break
                if len(entries) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, schema)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, schema)


def _encode(page: dict, date: str) -> tuple[bytes, dict]:
    capture = Capture(page["page_id"], page["url"])
    payload = page["payload"]
    is_revisit = page["original"] and page["original"]["page_id"] != capture.page_id
    original = Capture(**page["original"]) if is_revisit else None
    digest = payload_digest(payload)
    return encode_page(capture, payload, digest, date, original), {
        **vars(capture),
        "record_type": "revisit" if original else "response",
        "refers_to": original and original.page_id,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _read_files(
    uri: str, max_gap: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _open_folder(uri)
    for name, entries in groupby(_iter_rows(batches), itemgetter("file")):
        with file_system.open_input_file(f"{folder}/{name}") as file:
            for group in coalesce_ranges(entries, max_gap):
                start = group[0]["offset"]
                content = memoryview(
                    file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                records = [
                    _decode(
                        content[entry["offset"] - start :][: entry["length"]], entry
                    )
                    for entry in group
                ]
                yield pa.RecordBatch.from_pylist(records, schema)


def _decode(member: memoryview, entry: dict) -> dict:
    try:
        return vars(decode_page(member)) | {"url": entry["url"]}
    except ValueError as error:
        raise ValueError(
            f"Bad record at offset {entry['offset']} of {entry['file']}: {error}"
        ) from error


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
