"""Read and write the archive: hourly JSON Lines files with one object per log entry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_replace,
    replace,
    struct,
    to_json,
    trim,
    url_decode,
    when,
)

from promptmeter.frames import empty_dataframe
from promptmeter.functions.documents import JsonDocument, ExactPath, parse_json_objects
from promptmeter.functions.fields import METHOD_PATH, PAYLOAD
from promptmeter.functions.text import null_if_empty
from promptmeter.functions.times import utc_date, utc_hour
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.folders import Folder, driver_side_listing, write_files
from promptmeter.sources.tables import stream_options

_LINE_DOCUMENT = JsonDocument("line")
ARCHIVED_PAYLOAD = _LINE_DOCUMENT.under("jsonPayload")

# The JSON reader returns a nested object as text for a string field, so the payload needs no fixed schema.
_ENVELOPE_SCHEMA = "insertId string, logName string, timestamp timestamp, trace string, jsonPayload string"
_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Log export file names contain times with colons, which Hadoop's checksum layer cannot open on a local file system.
_FILE_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class _JsonLines(AppendTable):
    """A JSON Lines table that embeds raw payload text. Reserializing could round numbers and drop duplicate keys."""

    def _write(self, df: DataFrame, folder: Folder) -> None:
        envelope = to_json(
            struct("insertId", "logName", "timestamp", "trace"), _TIME_OPTIONS
        )
        envelope_fields = null_if_empty(btrim(envelope, lit("{}")))
        # In valid JSON an unescaped line break can only be whitespace, so it is safe to replace.
        payload = concat(
            lit('"jsonPayload":'), regexp_replace("jsonPayload", r"[\r\n]", " ")
        )
        line = concat(lit("{"), concat_ws(",", envelope_fields, payload), lit("}"))
        write_files(
            df.select(line.alias("line"), *self.partition_by),
            folder,
            self.partition_by,
            "text",
        )


def archive_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the archive table written by this library, partitioned by date and hour within each load."""
    schema = f"{_ENVELOPE_SCHEMA}, event_date date, event_hour int"
    return _JsonLines(spark, path, schema, ("event_date", "event_hour"), "json")


def to_archive_rows(entries: DataFrame) -> DataFrame:
    """Convert parsed entries to the `archive_table` schema. Payloads that are not JSON objects become null."""
    return entries.select(
        col("insert_id").alias("insertId"),
        col("log_name").alias("logName"),
        col("entry_time").alias("timestamp"),
        "trace",
        when(col(PAYLOAD.column).isNotNull(), col("json_payload")).alias("jsonPayload"),
        utc_date("entry_time").alias("event_date"),
        utc_hour("entry_time").alias("event_hour"),
    )


def write_archive(entries: DataFrame, path: str, load_id: str) -> None:
    """Archive parsed entries by event hour, with payloads as nested objects. Idempotent per `load_id`."""
    archive_table(entries.sparkSession, path).append(to_archive_rows(entries), load_id)


def read_hourly_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_archive` as raw entries with the `event_date` and `event_hour` partition columns."""
    column_mapping = {
        "insertId": "insert_id",
        "logName": "log_name",
        "timestamp": "entry_time",
        "jsonPayload": "json_payload",
    }
    return archive_table(spark, path).read().withColumnsRenamed(column_mapping)


def read_archive(
    spark: SparkSession,
    path: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Recursively read all files under `path`, regardless of producer, and parse them with `parse_lines`.

    If `first_date` or `last_date` is set, only folders in that inclusive range are listed and read. Date folders are
    named `yyyy/mm/dd` in log exports and `event_date=yyyy-mm-dd` in archives written by this library.
    """
    folders = (
        _list_date_folders(
            Folder(spark, path), first_date or date.min, last_date or date.max
        )
        if first_date or last_date
        else [path]
    )
    if not folders:
        return parse_lines(
            empty_dataframe(spark, "file_path: string, line_text: string")
        )
    with driver_side_listing(spark):
        return _parse_lines_with_path(
            spark.read.options(**_FILE_READ_OPTIONS).text(folders), path
        )


def _list_date_folders(archive: Folder, first_date: date, last_date: date) -> list[str]:
    year, two_digits = "[0-9]" * 4, "[0-9]" * 2
    patterns = (
        f"{year}/{two_digits}/{two_digits}",
        f"load=*/event_date={year}-{two_digits}-{two_digits}",
    )
    date_paths = [
        path for pattern in patterns for path in (archive / pattern).matches()
    ]
    return [
        path
        for path in date_paths
        if first_date.isoformat()
        <= path[-10:].replace("/", "-")
        <= last_date.isoformat()
    ]


def read_archive_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of `read_archive`. Picks up every new file regardless of folder date or modification time."""
    return _parse_lines_with_path(
        spark.readStream.options(**_FILE_READ_OPTIONS, **stream_options(spark)).text(
            path
        ),
        path,
    )


def _parse_lines_with_path(text_df: DataFrame, path: str) -> DataFrame:
    root_pattern = (
        rf"\A[^/]*(//[^/]*)?(/[^/]+){{{Folder(text_df.sparkSession, path).depth}}}/"
    )
    relative_path = regexp_replace("_metadata.file_path", root_pattern, "")
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return parse_lines(
        text_df.select(decoded_path.alias("file_path"), col("value").alias("line_text"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the envelope of each `line_text` into log entry columns and classify the line in `quality`.

    A line is `good` if it is one JSON object whose timestamp is absent or valid, `blank` if it has only spaces, and
    `bad` otherwise. The envelope schema is fixed, not inferred: extra fields are ignored and the payload is schemaless.
    """
    entry_time = _LINE_DOCUMENT.instant("timestamp")
    is_valid = col(_LINE_DOCUMENT.column).isNotNull() & (
        entry_time.isNotNull() | ~_LINE_DOCUMENT.has("timestamp")
    )
    return parse_json_objects(lines, "line_text", _LINE_DOCUMENT.column).withColumns(
        {
            "insert_id": _LINE_DOCUMENT.text(ExactPath("insertId")),
            "log_name": _LINE_DOCUMENT.text(ExactPath("logName")),
            "entry_time": entry_time,
            "trace": _LINE_DOCUMENT.text("trace"),
            "json_payload": _LINE_DOCUMENT.json(ExactPath("jsonPayload")),
            "method_name": ARCHIVED_PAYLOAD.text(METHOD_PATH),
            "quality": when(is_valid, "good")
            .when(trim("line_text") == "", "blank")
            .otherwise("bad"),
        }
    )


def filter_valid_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Keep only valid parsed lines. With `strict`, a malformed line fails the query with an error naming its file."""
    is_valid = col("quality") == "good"
    if strict:
        error = raise_error(concat(lit("Bad archive line in "), "file_path"))
        is_valid = when(col("quality") == "bad", error).otherwise(is_valid)
    return lines.filter(is_valid)


def bad_line_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the quarantine table for malformed archive lines."""
    return AppendTable(spark, path, "file_path string, line_text string")


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the `file_path` and `line_text` of each malformed line."""
    return lines.filter(col("quality") == "bad").select("file_path", "line_text")
