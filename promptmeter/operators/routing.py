"""Filter and route log entries by log name and method, and report why the remaining entries are not routed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from promptmeter.catalog import DEFAULT_ROUTES, Route
from promptmeter.functions import fields
from promptmeter.functions.documents import evaluate_once, parse_json_objects
from promptmeter.functions.times import start_of_day
from promptmeter.sources.routed import with_route

# Searching a payload for more words than this costs about as much as parsing it.
_MAX_SEARCH_WORDS = 3


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add the parsed `payload` and its `method_name`. Both are null if `json_payload` is not a JSON object."""
    parsed = parse_json_objects(entries, "json_payload", fields.PAYLOAD.column)
    return parsed.withColumn("method_name", evaluate_once(fields.method()))


def filter_log(entries: DataFrame, log_name: str) -> DataFrame:
    """Filter entries by exact log name. The predicate is pushed down to the scan."""
    return entries.filter(col("log_name") == log_name)


def filter_dates(
    df: DataFrame, time_column: str, start: date | None, end: date | None = None
) -> DataFrame:
    """Filter `time_column` to the UTC dates from `start` to `end`, inclusive. Both bounds are optional.

    The predicates are pushed down to the scan, and also prune partitions if the data is partitioned by `event_date`.
    """
    if start:
        df = df.filter(col(time_column) >= start_of_day(start))
    if end:
        df = df.filter(col(time_column) < start_of_day(end + timedelta(days=1)))
    if (start or end) and "event_date" in df.columns:
        df = df.filter(
            col("event_date").between(
                start or col("event_date"), end or col("event_date")
            )
        )
    return df


def filter_methods(entries: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Return parsed entries whose method exactly matches one of `methods`.

    Most other entries are dropped before their payload is parsed: by partition pruning on `method` when reading
    the routed table, and by a substring prefilter when only a few methods are requested.
    """
    if "method" in entries.columns:
        entries = entries.filter(
            col("method").isin([method.lower() for method in methods])
        )
    return entries.filter(
        payload_may_contain(methods) & col("method_name").isin(list(methods))
    )


def payload_may_contain(values: Sequence[str]) -> Column:
    """Build a cheap prefilter that is false only if the raw payload cannot contain any of `values` as a string.

    JSON encodes a letter, digit or hyphen either literally or as an escape sequence starting with `\\u00`.
    """
    words = [
        word
        for word in values
        if not any(other != word and other in word for other in values)
    ]
    if len(words) > _MAX_SEARCH_WORDS or not all(
        re.fullmatch(r"[A-Za-z0-9-]+", word) for word in words
    ):
        return lit(True)
    return reduce(
        or_, [col("json_payload").contains(word) for word in [*words, "\\u00"]]
    )


def route_by_method(
    entries: DataFrame, log_name: str, routes: Sequence[Route] = DEFAULT_ROUTES
) -> DataFrame:
    """Parse one log's raw entries, keep those whose method has a route, and tag them using `with_route`."""
    routable = filter_methods(
        parse_entries(filter_log(entries, log_name)),
        [route.method_name for route in routes],
    )
    return with_route(routable, routes)


def unrouted_entries(
    entries: DataFrame, log_name: str, routes: Sequence[Route] = DEFAULT_ROUTES
) -> DataFrame:
    """Return exactly the raw entries that `route_by_method` drops, each with the first `reason` that applies."""
    reason = (
        when(~col("log_name").eqNullSafe(log_name), "other_log")
        .when(coalesce("json_payload", lit("")) == "", "no_payload")
        .when(col(fields.PAYLOAD.column).isNull(), "bad_payload")
        .when(col("method_name").isNull(), "no_method")
        .when(
            ~col("method_name").isin([route.method_name for route in routes]),
            "unlisted_method",
        )
    )
    return (
        parse_entries(entries)
        .select(*entries.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )
