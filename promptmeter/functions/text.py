"""String helpers for resource names, prompt text and display labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    get,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)


def resource_id(resource_name: Column | str, collection: str) -> Column:
    """Extract the path segment after `/<collection>/`, or null if there is none."""
    return get(regexp_extract_all(resource_name, lit(f"/{collection}/([^/]+)"), 1), 0)


def last_segment(path: Column | str) -> Column:
    """Extract the last segment of `path`, or the whole string if it has no slash. An empty segment returns null."""
    return null_if_empty(substring_index(path, "/", -1))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace nulls and empty strings with `default`."""
    return coalesce(null_if_empty(text), lit(default))


def user_label(principal: Column | str) -> Column:
    """Extract the username before the first `@`, falling back to the full principal if the username is empty."""
    return coalesce(null_if_empty(substring_index(principal, "@", 1)), principal)


def user_domain(principal: Column) -> Column:
    """Extract the domain after the last `@`, or null if the principal has no `@`."""
    return when(principal.contains("@"), substring_index(principal, "@", -1))


def prompt_text(text: Column | str, parts: Column | str) -> Column:
    """Return `text`, falling back to the non-null `parts` joined by newlines, or null if neither is present."""
    return coalesce(text, array_join(nullif(array_compact(parts), array()), "\n"))


def is_reportable(text: Column) -> Column:
    """Check whether `text` looks like user input: non-null, non-empty and not a JSON command."""
    return (text != "") & ~text.startswith('{"')


def normalize_text(text: Column) -> Column:
    """Lowercase and trim `text`, collapsing consecutive spaces, tabs and line breaks into a single space."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def extract_words(text: Column | str) -> Column:
    """Tokenize `text` into lowercase words (sequences of letters), preserving order."""
    return transform(
        regexp_extract_all(text, lit(r"\p{L}+"), 0), lambda word: lower(word)
    )


def map_lookup(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    keys, values = (
        lit(list(items)).cast("array<string>")
        for items in (mapping.keys(), mapping.values())
    )
    return try_element_at(map_from_arrays(keys, values), key)
