"""Check URL rules against handwritten cases and trust propagation against exact PageRank. All hosts are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from promptmeter.llm.host_trust import judge_urls, propagate_trust
from promptmeter.llm.jobs import URL_RULES, url_verdicts
from promptmeter.llm.urls import Rule, host_links, matching_rule, url_host, url_path
from promptmeter.scaling.joins import BROADCAST_BYTES_SETTING
from promptmeter.session import session_settings
from tests.llm.corpora import with_conflicting_columns
from tests.support.compare import rows, sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
LINKS_SCHEMA = "source string, target string"
SEEDS_SCHEMA = "host string, trust double, distrust double"


def make_anchor_tags(*hosts):
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def personalised_page_rank(hosts, links, seeds, damping):
    restart = np.array([seeds.get(host, 0) for host in hosts]) / sum(seeds.values())
    transitions = np.array(
        [[(source, target) in links for source in hosts] for target in hosts], float
    )
    transitions[:, transitions.sum(axis=0) == 0] = restart[:, None]
    coefficients = np.eye(len(hosts)) - damping * transitions / transitions.sum(axis=0)
    return len(hosts) * np.linalg.solve(coefficients, (1 - damping) * restart)


def test_parses_host_and_path_and_matches_longest_rule(table):
    cases = {
        None: ("", "", None),
        "example.com/en/": ("", "", None),
        "https://com": ("com", "", None),
        "https://com/": ("com", "/", "com/"),
        "https://telecom/": ("telecom", "/", None),
        "HTTP://Blog.EXAMPLE.com/en/A?b#c": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "http://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/"),
        "http://a.net?/es/": ("a.net", "", None),
        "://a.org#x://b.com/": ("a.org", "", None),
        "file:///es/": ("", "/es/", None),
    }
    host = url_host(col("url"))
    path = url_path(col("url"))
    result_df = table(zip(cases), "url string").select(
        "url", host, path, matching_rule(host, path, URL_RULES)["name"]
    )
    assert {row[0]: row[1:] for row in rows(result_df)} == cases


def test_block_rule_takes_precedence_at_equal_length(spark):
    rule = matching_rule(
        lit("a.org"), lit("/x/"), [Rule("allow", "a.org"), Rule("block", "org", "/x/")]
    )
    assert rows(spark.range(1).select(rule["verdict"])) == [("block",)]


def test_extracts_links_only_from_cross_host_anchors(table):
    html = f"""{make_anchor_tags("b.org", "b.org", "a.org")} <A class=x HREF = '//C.org?q'> <a href=http://d.org> <a href="/own">
        <img src="http://e.org/"> <a data-href="http://f.org/"> <a href="mailto:g@g.org"> {"filler " * 200_000}"""
    pages_df = table(
        [(1, "http://A.org/", html), (2, None, html), (3, "http://h.org/", None)],
        PAGES_SCHEMA,
    )
    assert sorted_rows(host_links(pages_df)) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
        ("a.org", "d.org"),
    ]


@pytest.mark.parametrize(
    "limit, damping", [(10**8, 0.85), (0, 0.1)], ids=["broadcast", "shuffled"]
)
def test_trust_scores_match_exact_pagerank(spark, table, limit, damping):
    rng = Random(4)
    hosts = [f"h{i:02}" for i in range(30)]
    links = {tuple(rng.sample(hosts[:28], 2)) for _ in range(45)} | {
        (host, "h00") for host in hosts[1:20]
    }
    trusted = {"h01": 1.0, "h02": 3.0, "h29": 1.0}
    blocked = {"h00": 2.0, "h05": 1.0}
    seeds = [(host, trusted.get(host), blocked.get(host, -1.0)) for host in hosts] + [
        (None, 9.0, 9.0)
    ]
    raw_links = [*links, *links, ("h01", "h01"), (None, "h01"), ("h01", "")]
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        actual_hosts, trust, distrust = zip(
            *sorted_rows(
                propagate_trust(
                    table(raw_links, LINKS_SCHEMA), table(seeds, SEEDS_SCHEMA), damping
                )
            )
        )
    assert list(actual_hosts) == hosts
    assert trust == pytest.approx(
        personalised_page_rank(hosts, links, trusted, damping), abs=0.01
    )
    reversed_links = {link[::-1] for link in links}
    assert distrust == pytest.approx(
        personalised_page_rank(hosts, reversed_links, blocked, damping), abs=0.01
    )


def test_rules_take_precedence_over_propagated_trust(table):
    cases = [
        (
            1,
            "http://good.test/",
            make_anchor_tags("friend.test", "reporter.test"),
            "allow",
        ),
        (2, "http://spam.test/", make_anchor_tags("victim.test"), "block"),
        (3, "http://farm.test/", make_anchor_tags("spam.test"), "block"),
        (3, "http://farm.test/", make_anchor_tags("spam.test"), "block"),
        (4, "http://farm.test/pardoned/", None, "allow"),
        (5, "http://feeder.test/", make_anchor_tags("farm.test"), "block"),
        (6, "http://victim.test/", "", "allow"),
        (7, "http://friend.test/", make_anchor_tags("good.test"), "allow"),
        (8, "http://island.test/", "", "allow"),
        (None, None, make_anchor_tags("spam.test"), "allow"),
    ]
    rules = [
        Rule("allow", "good.test"),
        Rule("block", "spam.test"),
        Rule("allow", "farm.test", "/pardoned/"),
    ]
    pages_df = with_conflicting_columns(
        table(cases, PAGES_SCHEMA), "host", "page", "trust", "source", "verdict"
    )
    expected = [(page_id, verdict, "mine") for page_id, _, _, verdict in cases]
    assert Counter(
        rows(judge_urls(pages_df, rules), "page_id", "verdict", "page")
    ) == Counter(expected)


@pytest.mark.parametrize(
    "pages",
    [[], [(1, "http://a.org/", make_anchor_tags("b.org"))]],
    ids=["no pages", "no seeds"],
)
def test_defaults_to_allow_without_matching_rules_or_seeds(spark, folder, pages):
    verdicts_df = url_verdicts(spark, folder(pages=(pages, PAGES_SCHEMA)))
    assert rows(verdicts_df) == [(1, "a.org", "/", None, "allow", 0, 0)] * len(pages)
