"""Tests for URL rule tables, checked against brute-force matching. All hosts are fictitious."""

from random import Random

import pytest

from tagtally.llm.rule_lists import match_best_rules
from tagtally.llm.url_filter import UrlRule, classify_urls, keep_allowed
from tests.llm.support import collect_sorted_by_id, table

RULE_SCHEMA = "verdict string, host string, path string"
ADDRESS_SCHEMA = "host string, path string"


def test_rule_lookup_matches_brute_force(shuffling_spark):
    rng = Random(3)

    def generate_host(max_labels: int) -> str:
        labels = rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(0, max_labels))
        return ".".join([*labels, "x"])

    def generate_path(max_length: int) -> str:
        return "".join(rng.choices("/ab😀", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(2), generate_path(3))
        for _ in range(150)
    ]
    addresses = [(generate_host(4), generate_path(5)) for _ in range(600)] + [
        ("a.x", "/a")
    ] * 300
    addresses += [("", ""), ("ax", "/"), ("a." * 50_000 + "x", "/" * 100_000)]
    expected = {}
    for host, path in set(addresses):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        if matching_rules:
            expected[host, path] = max(matching_rules)[2:]

    input_dfs = table(shuffling_spark, ADDRESS_SCHEMA, addresses), table(
        shuffling_spark, RULE_SCHEMA, rules
    )
    actual = match_best_rules(*input_dfs).collect()
    assert len(actual) == len(expected)
    assert {(row.host, row.path): (row.ruling, row.rule) for row in actual} == expected


def test_handles_large_rule_table_skewed_to_one_host(spark):
    rules = spark.range(0, 200_000, 2).selectExpr(
        "'block' AS verdict", "'videos.test' AS host", "concat('/', id, '/') AS path"
    )
    addresses = spark.range(200_000).selectExpr(
        "'m.videos.test' AS host", "concat('/', id, '/play') AS path"
    )
    matches = match_best_rules(addresses, rules)
    correct_matches = matches.filter("concat('m.', rule, 'play') = host || path")
    assert matches.count() == correct_matches.count() == 100_000


def test_rule_table_and_rule_list_classify_pages_identically(spark):
    rule_list = [
        UrlRule("block", "Spam.test"),
        UrlRule("allow", "spam.test", "/help"),
        UrlRule("allow", "farm.test", "/about"),
    ]
    rows = [
        (verdict, host, None if path == "/" else path, 0)
        for verdict, host, path in rule_list
    ]
    rules_df = table(spark, f"{RULE_SCHEMA}, domain int", rows * 2)
    urls = [
        "www.spam.test/",
        "spam.test/help",
        "farm.test/",
        "farm.test/about",
        "other.test/",
    ]
    pages = [
        (page_id, f"http://{url}", None, "mine") for page_id, url in enumerate(urls)
    ]
    pages += [
        (5, "http://farm.test/2", "<a href=//www.spam.test>", None),
        (6, None, "", None),
    ] * 2
    pages = table(spark, "page_id long, url string, html string, host string", pages)

    assert collect_sorted_by_id(classify_urls(pages, rules_df)) == collect_sorted_by_id(
        classify_urls(pages, rule_list)
    )
    assert collect_sorted_by_id(keep_allowed(pages, rules_df)) == collect_sorted_by_id(
        pages.filter("page_id IN (1, 3, 4, 6)")
    )


def test_empty_inputs_return_no_matches(spark):
    addresses = table(spark, ADDRESS_SCHEMA, [("a.test", "/")])
    rules = table(spark, RULE_SCHEMA, [("block", "test", "/")])
    assert match_best_rules(addresses, rules.limit(0)).isEmpty()
    assert match_best_rules(addresses.limit(0), rules).isEmpty()


@pytest.mark.parametrize(
    "rule", [("deny", "a"), (None, "a"), ("block", ""), ("block", None)]
)
def test_rejects_malformed_rules(spark, rule):
    rules = table(spark, RULE_SCHEMA, [(*rule, "/"), ("block", "a", "/")])
    with pytest.raises(ValueError, match="a rule needs a host"):
        match_best_rules(table(spark, ADDRESS_SCHEMA, []), rules)
