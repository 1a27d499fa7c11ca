"""Tests for URL rules, and for reputation against a closed-form solution. Hosts are fictitious."""

import re
from random import Random

import numpy as np
import pytest

from tagtally.llm import link_graph
from tagtally.llm.link_graph import propagate_reputation
from tagtally.llm.queries import URL_RULES, read_table, url_verdicts
from tagtally.llm.url_filter import (
    UrlRule,
    extract_host_links,
    classify_urls,
    keep_allowed,
)
from tests.llm.support import collect_sorted_by_id, table

PAGE_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://WWW.Example.com/en/a?b/c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#x": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://m.example.com/EN/": ("m.example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://net/es/://y": ("net", "/es/://y", "net/es/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "http://a.com?q=/": ("a.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(expected)],
    )
    assert [
        row[1:5] for row in collect_sorted_by_id(classify_urls(pages, URL_RULES))
    ] == list(expected.values())


def test_extracts_edges_only_from_anchor_hrefs_with_a_host(spark):
    html = """<A class=x HREF = "HTTPS://One.test/a">1</A> <a href='//two.test?q'> <a href=/local>
        <a href=http://one.test> <a data-href="//no.test"> <abbr href="//no.test">
        <!-- <a href="//no.test"> --> <script>"<a href='//no.test'>"</script> http://no.test"""
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(1, "http://me.test/", html + "<a " * 100_000), (2, None, html)],
    )
    assert set(extract_host_links(pages).collect()) == {
        ("me.test", "one.test"),
        ("me.test", "two.test"),
    }


def test_verdicts_match_reference_on_sample_data(spark, sample_dir):
    urls = dict(
        read_table(spark, sample_dir, "pages").select("page_id", "url").collect()
    )
    verdicts = url_verdicts(spark, sample_dir).collect()
    assert len(verdicts) == len(urls)
    for page in verdicts:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", urls[page.page_id].partition("://")[2]
        ).groups()
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        reputation_verdict = "block" if page.trust < page.distrust >= 0.1 else "allow"
        assert page[1:5] == (
            host.lower(),
            path,
            *max(matching_rules, default=(0, None, reputation_verdict))[1:],
        )


def test_scores_match_personalized_pagerank_regardless_of_path_length(
    spark, monkeypatch
):
    monkeypatch.setattr(link_graph, "FAN_LINKS", 4)
    rng, n_hosts = Random(1), 55
    pairs = [(rng.choice([0, rng.randrange(25)]), rng.randrange(25)) for _ in range(60)]
    pairs += [(host, host + 1) for host in range(25, n_hosts - 1)] + [
        (25, 0),
        (3, n_hosts - 1),
    ]
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*pairs))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(adjacency: np.ndarray, seed: int) -> np.ndarray:
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(n_hosts) - 0.85 * transitions.T, np.eye(n_hosts)[seed]
        )

    edge_rows = [(str(host), str(target)) for host, target in pairs] + [("1", None)]
    # Use one task per stage, since the job runs many tiny iterations.
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = table(spark, "host string, target string", edge_rows)
    seeds = table(
        spark, "host string, trusted boolean", [("25", True), ("54", False)] * 2
    )
    scores = np.zeros((2, n_hosts))
    for host, *values in propagate_reputation(edges, seeds).collect():
        scores[:, int(host)] = values
    assert scores == pytest.approx(
        np.array([solve_pagerank(adjacency, 25), solve_pagerank(adjacency.T, 54)]),
        abs=1e-6,
    )
    assert scores[0, 53] > 0.005


def test_blocks_hosts_linking_to_distrusted_hosts_unless_trust_outweighs_distrust(
    spark,
):
    links = {
        "spam.test/": ["victim.test"],
        "farm.test/": ["spam.test"],
        "farm.test/about/": [],
        "farm.test/more": [],
        "feeder.test/": ["farm.test"],
        "victim.test/": [],
        "good.test/": ["news.test"],
        "news.test/": ["spam.test"],
        "shady.test/": ["listed.test"],
    }
    rows = [
        (page_id, f"http://{url}", "".join(f"<a href='//{host}/'>" for host in hosts))
        for page_id, (url, hosts) in enumerate(links.items())
    ]
    rules = [
        UrlRule("allow", "spam.test"),
        UrlRule("block", "spam.test"),
        UrlRule("allow", "good.test"),
        UrlRule("allow", "farm.test", "/about/"),
    ]
    pages = table(spark, PAGE_SCHEMA, rows)
    seeds = table(spark, "host string, trusted boolean", [("Listed.test", False)])
    allowed_ids = [2, 5, 6, 7]
    verdicts = collect_sorted_by_id(classify_urls(pages, rules, seeds))
    assert [row.page_id for row in verdicts if row.verdict == "allow"] == allowed_ids
    assert (verdicts[7].trust, verdicts[7].distrust) == (0.85, 0.425)
    assert collect_sorted_by_id(keep_allowed(pages, rules, seeds)) == [
        rows[page_id] for page_id in allowed_ids
    ]
