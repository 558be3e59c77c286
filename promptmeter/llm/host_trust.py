"""Filter URLs by rules, falling back to host scores from the link graph when no rule matches.

Trust propagates along links from trusted hosts via personalised PageRank (Gyöngyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from promptmeter.frames import empty_dataframe, union_all
from promptmeter.llm.urls import Rule, host_links, matching_rule, url_host, url_path
from promptmeter.scaling.joins import fits_broadcast, lookup_join
from promptmeter.sources.scratch import MaterializedTable, materialize, measure

_KINDS = ("trust", "distrust")
_STEPS_PER_TABLE = 4


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
    threshold: float = 0.25,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `verdict` and the host's `trust` and `distrust`.

    The longest matching rule takes precedence. If none matches, a URL is blocked when its host's distrust exceeds its
    trust by more than `threshold`, and allowed otherwise. See `propagate_trust` for `links` and `seeds`. By default,
    links come from the pages' `html`, and each host is seeded with the fractions of its pages allowed and blocked by
    the rules.

    A null URL, or one without `://`, has an empty host and path, no rule, no scores, and is allowed. All rows are
    preserved, including duplicates. Input columns are kept unless replaced by an added column of the same name. Empty
    input gives empty output.
    """
    parsed = pages.select(
        struct("*").alias("page"),
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    ).withColumn("rule", matching_rule(col("host"), col("path"), rules))
    if seeds is None:
        seeds = parsed.groupBy("host").agg(
            expr("avg(int(rule.verdict <=> 'allow')) AS trust"),
            expr("avg(int(rule.verdict <=> 'block')) AS distrust"),
        )
    scored = lookup_join(
        parsed,
        propagate_trust(host_links(pages) if links is None else links, seeds),
        ["host"],
    )
    fallback_verdict = when(
        col("distrust") - col("trust") > threshold, "block"
    ).otherwise("allow")
    added_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", fallback_verdict),
        **{kind: col(kind) for kind in _KINDS},
    }
    passthrough_cols = {
        name: col("page")[name] for name in pages.drop(*added_cols).columns
    }
    return scored.select(
        *[value.alias(name) for name, value in (passthrough_cols | added_cols).items()]
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` in `links` or `seeds`, each normalized to a mean of 1.

    `links` holds edges from `source` to `target`; `seeds` holds `trust` and `distrust` weights per `host`. Edges are
    deduplicated. Self-links, null or empty hosts, and null or negative weights are ignored. Random walks restart at
    the seeds when they end. A score with no seeds is 0 for all hosts. Iteration stops once the combined L1 change in
    both scores, relative to their seed weights, is below `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must be from 0 to below 1, and the tolerance positive."
        )
    valid_links = links.select("source", "target").filter(
        "source != target AND source != '' AND target != ''"
    )
    edges = materialize(valid_links.distinct())
    hosts = _compute_host_stats(edges, seeds)
    if not hosts.rows:
        return empty_dataframe(
            links.sparkSession, "host: string, trust: double, distrust: double"
        )
    restarts = hosts.table.selectExpr(
        "host", *[f"{kind} / {hosts.metrics[kind] or 1}D AS {kind}" for kind in _KINDS]
    )
    transitions = materialize(
        _build_transitions(edges, hosts, restarts, damping).hint("rebalance")
    )

    # The score table is no larger than the host table. If that can be broadcast, several iterations can share a plan.
    scores = restarts
    steps_per_table = _STEPS_PER_TABLE if fits_broadcast(hosts) else 1
    while True:
        for _ in range(steps_per_table):
            contribs = lookup_join(
                transitions,
                scores.select("host", *_KINDS),
                ["host"],
                "inner",
                hosts.size_bytes,
            )
            scores = contribs.groupBy(col("receiver").alias("host")).agg(
                *[
                    expr(f"sum({kind} * {kind}_share + {kind}_restart) AS {kind}")
                    for kind in _KINDS
                ],
                *[
                    expr(f"max({kind}) FILTER (WHERE host = receiver) AS {kind}_before")
                    for kind in _KINDS
                ],
            )
        l1_delta = expr(
            "sum(abs(trust - trust_before) + abs(distrust - distrust_before))"
        )
        checkpoint = measure(
            scores, moved=l1_delta, **{kind: F.sum(kind) for kind in _KINDS}
        )
        scores = checkpoint.table
        if checkpoint.metrics["moved"] < tolerance:
            # Mass lost at dangling nodes would have restarted at the seeds, which only rescales all scores uniformly.
            scaled = [
                col(kind) * hosts.rows / (checkpoint.metrics[kind] or 1)
                for kind in _KINDS
            ]
            return scores.select(
                "host", *[score.alias(kind) for score, kind in zip(scaled, _KINDS)]
            )


def _compute_host_stats(edges: DataFrame, seeds: DataFrame) -> MaterializedTable:
    """Compute each host's out-degree, in-degree and seed weights, with the total weights as metrics."""
    endpoints = edges.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (host, links_out, links_in)"
    )
    host_rows = union_all(
        [endpoints, seeds.select("host", *_KINDS).filter("host != ''")]
    )
    totals = [
        expr(f"sum(greatest({name}, 0D)) AS {name}")
        for name in ("links_out", "links_in", *_KINDS)
    ]
    return measure(
        host_rows.groupBy("host").agg(*totals), **{kind: F.sum(kind) for kind in _KINDS}
    )


def _build_transitions(
    edges: DataFrame, hosts: MaterializedTable, restarts: DataFrame, damping: float
) -> DataFrame:
    """Build the transition weights from `host` to `receiver`. Each host's self-loop row carries its restart term."""

    def weight_edges(
        src_col: str, dst_col: str, kind: str, degree_col: str
    ) -> DataFrame:
        directed_edges = edges.selectExpr(
            f"{src_col} AS host", f"{dst_col} AS receiver"
        )
        with_degrees = lookup_join(
            directed_edges, hosts.table, ["host"], "inner", hosts.size_bytes
        )
        return with_degrees.selectExpr(
            "host", "receiver", f"{damping}D / {degree_col} AS {kind}_share"
        )

    self_loops = restarts.selectExpr(
        "host",
        "host AS receiver",
        *[f"{1 - damping}D * {k} AS {k}_restart" for k in _KINDS],
    )
    weighted = [
        weight_edges("source", "target", "trust", "links_out"),
        weight_edges("target", "source", "distrust", "links_in"),
    ]
    return union_all([self_loops, *weighted]).fillna(0.0)
