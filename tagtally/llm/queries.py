"""Queries that run each corpus operator with production settings on a directory of tables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tagtally.llm.columns import named_struct
from tagtally.llm.decontamination import find_overlap
from tagtally.llm.html.extraction import extract_text
from tagtally.llm.licenses.scanning import scan_licenses
from tagtally.llm.licenses.signatures import SIGNATURES
from tagtally.llm.mixing import MixPlan, MixConfig
from tagtally.llm.pii.candidates import CANDIDATE_PATTERNS, KINDS
from tagtally.llm.pii.detection import find_personal_data
from tagtally.llm.quality import assess_quality
from tagtally.llm.resampling import ResampleConfig, importance_scores
from tagtally.llm.simhash import near_duplicate_groups
from tagtally.llm.token_counts import count_tokens
from tagtally.llm.token_files import read_tokens, write_tokens
from tagtally.llm.toxicity.model import ToxicityModel
from tagtally.llm.toxicity.scoring import THRESHOLD, fit_toxicity, score_toxicity
from tagtally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tagtally.sources.files import resolve_output_dir

TOKEN_LIMIT = 1024
# SQL predicate for the 20% of documents held out from training as a test set.
HELD_OUT = "(crc32(CAST(doc_id AS string)) % 5 = 0) IS TRUE"
RECIPE = MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)
DRAW = ResampleConfig(
    share=Fraction(10, 100), longest_ngram=1, buckets=10_000, least_words=20, seed=2024
)
# Phrases that the license report always lists, even when they occur inside a stronger match.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, a too-short-or-repetitive flag and the rule results."""
    return assess_quality(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
        "array_join(failed, ',') AS failed",
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the labels that are not held out."""
    return fit_toxicity(docs, labels.filter(f"NOT ({HELD_OUT})"))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", counts.n_tokens > TOKEN_LIMIT)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's base PII matches (counts by kind, SHA-256) and selected spans."""
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(p.kind).alias(f"n_{p.kind}")
            for p in CANDIDATE_PATTERNS
            if p.is_base
        ),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and start."""
    ranked = transform(
        spans,
        lambda span: named_struct(
            rank=array_position(lit(list(KINDS)), span.kind),
            start=span.start,
            text=concat_ws(":", span.kind, span.start, span.end),
        ),
    )
    return array_join(sort_array(ranked).text, ",")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap, matched items and longest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_sql = "sort_array(array_distinct(array_compact(matches.item_id)))"
    return find_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        f"CAST(size({item_ids_sql}) AS long) AS n_items",
        f"sha2(array_join({item_ids_sql}, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )


def token_file_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's start offset, length and CRC-32.

    Without ``output_dir``, files go to a temporary directory that lasts until the application ends.
    """
    token_dir = resolve_output_dir(spark, output_dir).path
    write_tokens(read_table(spark, data_dir, "documents"), token_dir)
    return verify_tokens(spark, token_dir)


def verify_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return each document's start offset, length and CRC-32 from a directory of token files."""
    tokens = read_tokens(spark, token_dir, packed=True)
    return tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, or else by host reputation."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the ``RECIPE`` mix, and its source's target."""
    return MixPlan(read_table(spark, data_dir, "documents"), RECIPE).usage()


def importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank those sampled under ``DRAW``."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance_scores(docs, benchmark, DRAW)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where ``BASE_PHRASES`` occur in each document, along with all detected licenses."""
    rule_ids = [i for i, rule in enumerate(SIGNATURES) if rule.pattern in BASE_PHRASES]
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base", F.filter("matches", lambda match: match.rule.isin(rule_ids))
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(base) AS long) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
            "score",
            "array_join(licenses, ',') AS licenses",
        )
    )
