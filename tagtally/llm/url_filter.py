"""Allow or block web pages by URL rules, falling back to host reputation if no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from tagtally.llm.columns import ascii_lower, let, named_struct, text_or_empty
from tagtally.llm.link_graph import DAMPING, TOLERANCE, propagate_reputation
from tagtally.llm.rule_lists import ALLOW, BLOCK, INVALID_RULE_MESSAGE, match_best_rules
from tagtally.operators.joins import join_parent
from tagtally.sources.files import materialize

_URL_PATTERN = "://([^/?#]*)([^?#]*)"

# Captures the host of an absolute link. Comments and scripts match with no host and are skipped.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


# A sequence of rules is evaluated against every URL without a shuffle. Pass large rule sets as a
# lookup DataFrame with the columns of ``UrlRule``.
Rules = Sequence[UrlRule] | DataFrame


class PropagationConfig(NamedTuple):
    """Reputation propagation settings.

    A host is blocked if its distrust is at least ``least_distrust`` and exceeds its trust.
    """

    least_distrust: float = 0.1
    damping: float = DAMPING
    tolerance: float = TOLERANCE


def classify_urls(
    pages: DataFrame,
    rules: Rules,
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies. Ties go to the longer host, then to the blocking rule.
    Unmatched pages get a null rule and their host's verdict (see ``classify_hosts``).

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null or empty
    HTML has no links, and HTML is never truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input
    returns no rows.
    """
    urls = _apply_rules(pages, rules, "page_id")
    hosts = _classify_hosts(pages, urls, seeds, config)
    return join_parent(urls, hosts, "host", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(ruling, verdict, '{ALLOW}') AS verdict",
        "coalesce(trust, 0) AS trust",
        "coalesce(distrust, 0) AS distrust",
    )


def keep_allowed(
    pages: DataFrame,
    rules: Rules,
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, preserving all columns."""
    urls = _apply_rules(pages, rules)
    hosts = _classify_hosts(pages, urls, seeds, config)
    if isinstance(rules, DataFrame):
        return _drop_blocked_pages(pages, join_parent(urls, hosts, "host", "left"))
    blocked = materialize(hosts.filter(col("verdict") == BLOCK).select("host"))
    annotated = pages.select(
        struct("*").alias("page"), _match_best_rule(rules).alias("url")
    )
    # Both sides read directly from tables, so Spark can broadcast the hosts or split a skewed key.
    return (
        annotated.join(
            blocked,
            (annotated.url.host == blocked.host) & annotated.url.rule.isNull(),
            "left_anti",
        )
        .filter(~annotated.url.ruling.eqNullSafe(BLOCK))
        .select("page.*")
    )


def classify_hosts(
    pages: DataFrame,
    rules: Rules,
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``trust``, ``distrust`` and ``verdict`` for each ``host`` with a reputation score.

    Hosts with no score are allowed. A host becomes a trusted or blocked seed if the rules allow or
    block more than half of its pages. ``seeds`` can supply any number of additional seeds, with
    ``host`` and ``trusted`` columns.
    """
    return _classify_hosts(pages, _apply_rules(pages, rules), seeds, config)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return an edge from each page's ``host`` to each ``target`` host that the page links to."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_PATTERN), 1))
    return (
        pages.select(url_host("url").alias("host"), explode(targets).alias("target"))
        .filter("host <> '' AND target <> ''")
        .withColumn("target", ascii_lower(col("target")))
    )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(text_or_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def _classify_hosts(
    pages: DataFrame,
    urls: DataFrame,
    seeds: DataFrame | None,
    config: PropagationConfig,
) -> DataFrame:
    all_seeds = (
        urls.groupBy("host")
        .agg(
            expr(f"2 * count_if(ruling = '{ALLOW}') > count(*) AS trusted"),
            expr(f"2 * count_if(ruling = '{BLOCK}') > count(*) AS blocked"),
        )
        .filter("trusted OR blocked")
        .select("host", "trusted")
    )
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(ascii_lower(col("host")), "trusted").filter("host <> ''")
        )
    edges = extract_host_links(pages)
    scores = propagate_reputation(edges, all_seeds, config.damping, config.tolerance)
    is_blocked = (scores.distrust >= config.least_distrust) & (
        scores.distrust > scores.trust
    )
    return materialize(
        scores.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    )


def _drop_blocked_pages(pages: DataFrame, classified_urls: DataFrame) -> DataFrame:
    """Anti-join on host and path, so pages are shuffled only if many URLs are blocked."""
    is_blocked = f"coalesce(ruling, verdict) = '{BLOCK}'"
    blocked = materialize(
        classified_urls.filter(is_blocked).select("host", "path").distinct()
    )
    keyed_pages = pages.select(struct("*").alias("page"), *_host_and_path_columns())
    return keyed_pages.join(blocked, ["host", "path"], "left_anti").select("page.*")


def _apply_rules(pages: DataFrame, rules: Rules, *keep_cols: str) -> DataFrame:
    """Return each row's ``keep_cols``, ``host``, ``path``, best ``rule`` and ``ruling``."""
    if not isinstance(rules, DataFrame):
        return pages.select(*keep_cols, _match_best_rule(rules).alias("url")).select(
            *keep_cols, "url.*"
        )
    urls = pages.select(*keep_cols, *_host_and_path_columns())
    best_rules = match_best_rules(urls, rules)
    return materialize(join_parent(urls, best_rules, ["host", "path"], "left"))


def _host_and_path_columns() -> list[Column]:
    return [url_host("url").alias("host"), url_path("url").alias("path")]


def _match_best_rule(rules: Sequence[UrlRule]) -> Column:
    """Build a struct of the URL's ``host``, ``path``, best matching ``rule`` and ``ruling``."""
    if invalid := [
        rule for rule in rules if rule.verdict not in (ALLOW, BLOCK) or not rule.host
    ]:
        raise ValueError(f"{INVALID_RULE_MESSAGE}: {invalid[0]}")
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict == BLOCK,
        ),
    )[::-1]
    entries = (
        struct(lit(v), ascii_lower(lit(h)), lit(p)) for v, h, p in rules_by_priority
    )
    rule_array = array(*entries).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )

    def match_url(url: Column) -> Column:
        def is_match(rule: Column) -> Column:
            host_matches = (url.host == rule.host) | url.host.endswith(
                concat(lit("."), rule.host)
            )
            return host_matches & url.path.startswith(rule.path)

        return let(
            get(F.filter(rule_array, is_match), 0),
            lambda best_rule: named_struct(
                host=url.host,
                path=url.path,
                rule=concat(best_rule.host, best_rule.path),
                ruling=best_rule.verdict,
            ),
        )

    return let(named_struct(host=url_host("url"), path=url_path("url")), match_url)
