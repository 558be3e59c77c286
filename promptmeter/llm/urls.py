"""URL parsing, allow and block rules, and host-level link extraction."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

MAX_RULES = 1000

# Captures the host of an anchor whose href is an absolute or scheme-relative HTTP(S) URL.
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in ("allow", "block")
            or not self.host
            or set(self.host) & set(string.ascii_uppercase)
        ):
            raise ValueError(f"A rule must allow or block a host in lower case: {self}")

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty for null or no `://`."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty for null or no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Block rules take precedence on ties."""
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"There are more than {MAX_RULES} rules. Pass long lists of hosts as seeds."
        )
    match_exprs = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Return a (`source`, `target`) edge for each page and each external host linked from its `html`.

    Relative links point to the same host and produce no rows, nor do pages with no host or no HTML.
    """
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    raw_links_df = pages.select(
        url_host(col("url")).alias("source"),
        explode_outer(linked_hosts).alias("target"),
    )
    links_df = raw_links_df.withColumn(
        "target", translate("target", string.ascii_uppercase, string.ascii_lowercase)
    )
    return links_df.filter("source != '' AND source != target")
