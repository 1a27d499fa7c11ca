"""Match each URL to its best rule in an arbitrarily large rule table.

Rules are matched with equi-joins rather than evaluated against each URL. Each host is expanded into
its domain suffixes, and each path is truncated to the prefix lengths used by those domains' rules
to form the join keys. The cost grows with the number of URLs plus rules, not with their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_count,
    sequence,
)

from tagtally.llm.columns import ascii_lower
from tagtally.operators.joins import join_parent
from tagtally.sources.files import materialize

ALLOW, BLOCK = "allow", "block"
INVALID_RULE_MESSAGE = f"a rule needs a host, and the verdict {ALLOW} or {BLOCK}"


def match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``ruling`` for each distinct matched ``host`` and ``path``.

    ``rules`` has ``verdict``, ``host`` and ``path`` (null means ``/``); other columns are ignored.
    The longest rule takes precedence, then the longer host, then block over allow. Rules are
    deduplicated, and an empty rule table matches nothing. A malformed rule raises ``ValueError``.
    """
    unique_rules = _deduplicate_rules(rules)
    if (
        invalid_rule := unique_rules.filter("malformed")
        .select("domain", "prefix")
        .first()
    ):
        raise ValueError(f"{INVALID_RULE_MESSAGE}: {invalid_rule}")
    max_labels = (
        unique_rules.select(F.max(_count_host_labels("domain"))).first()[0] or 1
    )
    # Each set's size is bounded by the domain's longest prefix, regardless of its number of rules.
    prefix_lengths = materialize(
        unique_rules.groupBy("domain").agg(
            collect_set(length("prefix")).alias("lengths")
        )
    )

    unique_urls = materialize(urls.select("host", "path").distinct())
    depths = sequence(lit(1), least(_count_host_labels("host"), lit(max_labels)))
    url_domains = unique_urls.withColumn("depth", explode(depths)).selectExpr(
        "host", "path", "substring_index(host, '.', -depth) AS domain"
    )
    candidates = materialize(
        join_parent(url_domains, prefix_lengths, "domain")
        .withColumn("cut", expr("explode(filter(lengths, cut -> cut <= length(path)))"))
        .selectExpr("host", "path", "domain", "left(path, cut) AS prefix")
    )
    priority = "struct(length(domain || prefix), length(domain), blocks, domain || prefix AS rule)"
    return materialize(
        join_parent(candidates, unique_rules.drop("malformed"), ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(expr(f"max({priority}) AS best"))
        .selectExpr(
            "host",
            "path",
            "best.rule",
            f"if(best.blocks, '{BLOCK}', '{ALLOW}') AS ruling",
        )
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``domain`` and ``prefix``, with ``blocks`` set if any duplicate blocks."""
    is_valid = f"verdict IN ('{ALLOW}', '{BLOCK}') AND host <> ''"
    return materialize(
        rules.groupBy(
            ascii_lower(col("host")).alias("domain"),
            expr("coalesce(path, '/') AS prefix"),
        ).agg(
            expr(f"bool_or(verdict = '{BLOCK}') AS blocks"),
            expr(f"bool_or(({is_valid}) IS NOT TRUE) AS malformed"),
        )
    )


def _count_host_labels(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\.")) + 1
