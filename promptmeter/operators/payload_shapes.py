"""Profile payload paths and JSON types to detect schema drift and type conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    inline,
    lit,
    map_entries,
    parse_json,
    regexp_count,
    regexp_replace,
    sequence,
    struct,
    to_json,
    transform,
)

from promptmeter.functions.fields import PAYLOAD
from promptmeter.functions.text import map_lookup

# Matches a key, a string or a number. The groups capture the key, the string's quotes and the number's first digit.
_JSON_TOKEN = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")|-?(\d)[-+.\deE]*+'

# Maps the first character of a JSON value to its type. Any other character indicates a number.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def payload_schema_profile(entries: DataFrame) -> DataFrame:
    """Return each path and JSON type per method, with its entry count, first and last seen times and a conflict flag.

    Masking the values leaves few distinct payload shapes, so these are aggregated before their paths are extracted.
    """
    occurrences = entries.filter(col(PAYLOAD.column).isNotNull()).select(
        col("method_name").alias("method"),
        regexp_replace("json_payload", _JSON_TOKEN, "$1$2$3$4").alias("shape"),
        lit(1).alias("entries"),
        col("entry_time").alias("first_seen"),
        col("entry_time").alias("last_seen"),
    )
    nodes = _aggregate_occurrences(occurrences, "method", "shape").select(
        "*", inline(_extract_typed_paths("shape"))
    )
    type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("method", "path")
    )
    return _aggregate_occurrences(nodes, "method", "path", "json_type").withColumn(
        "conflicting", type_count > 1
    )


def _aggregate_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy(*keys).agg(
        F.sum("entries").alias("entries"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _extract_typed_paths(json_column: str) -> Column:
    """Return the distinct (`path`, `json_type`) pairs of all non-root nodes in `json_column`."""

    def visit_level(acc: Column, _: Column) -> Column:
        next_level = flatten(transform(acc["level"], _child_nodes))
        seen = array_union(acc["seen"], transform(acc["level"], _to_typed_path))
        return struct(next_level.alias("level"), seen.alias("seen"))

    root = _make_node(lit(None).cast("string"), parse_json(json_column))
    empty = array().cast("array<struct<path: string, json_type: string>>")
    # The number of opening brackets is an upper bound on the nesting depth.
    levels = sequence(lit(1), regexp_count(json_column, lit(r"[\[{]")))
    return aggregate(
        levels,
        struct(_child_nodes(root).alias("level"), empty.alias("seen")),
        visit_level,
    )["seen"]


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _child_nodes(parent: Column) -> Column:
    path, value = parent["path"], parent["value"]
    members = map_entries(value.try_cast("map<string, variant>"))
    return coalesce(
        transform(
            members,
            lambda member: _make_node(
                concat_ws(".", path, member["key"]), member["value"]
            ),
        ),
        transform(
            value.try_cast("array<variant>"),
            lambda element: _make_node(concat(path, lit("[]")), element),
        ),
        array(),
    )


def _to_typed_path(node: Column) -> Column:
    json_type = coalesce(
        map_lookup(to_json(node["value"]).substr(1, 1), _JSON_TYPES), lit("number")
    )
    return struct(node["path"].alias("path"), json_type.alias("json_type"))
