"""Sample documents that resemble a target corpus (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023), using only built-in functions.

Both corpora are modelled as bags of hashed word n-grams. A document's weight is the mean log ratio
of the two models over its features. Taking the top documents by weight plus Gumbel noise gives a
weighted sample without replacement.

Crawled text repeats menus, footers and whole pages, so features are extracted once per distinct
*segment* rather than per document, and weighted by the segment's occurrence count. A segment is
either a line or a *boundary segment*: the words on both sides of a line break, which contribute
only the n-grams that cross that break. The distinct segments are the only text that is shuffled.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tagtally.llm.columns import TERM_CHARACTER, TERM_GAP, let, terms, text_or_empty
from tagtally.llm.ordering import with_group_index
from tagtally.operators.joins import join_code_list, join_parent
from tagtally.session import run_concurrently
from tagtally.sources.files import materialize

# Logarithms are stored as fixed-point integers (thousandths), so sums are order-independent.
SCALE = 1000
# Capped because the gains of all buckets are computed in a single task.
MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class ResampleConfig:
    """Sampling and feature hashing settings.

    Features are n-grams of 1 to ``longest_ngram`` words, hashed into ``buckets`` buckets. Documents
    with at least ``least_words`` words are eligible, and ``share`` is the fraction of them to
    sample. The sample size is rounded down.
    """

    share: Fraction = Fraction(1, 10)
    longest_ngram: int = 2
    buckets: int = 10_000
    least_words: int = 20
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.share <= 1 or self.longest_ngram < 1:
            raise ValueError(
                "the share is from 0 to 1, and an n-gram has at least one word"
            )
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(f"there must be 1 to {MAX_BUCKETS} buckets")


def importance_scores(
    docs: DataFrame, target: DataFrame, config: ResampleConfig = ResampleConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` if sampled.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Neither corpus has its texts truncated; a null or empty text has no features and weight 0.
    Duplicate rows are counted and ranked individually. Ties are broken by ascending id (nulls
    last), then by text hash. A null id gets the same noise as an empty id. Other columns are
    ignored. An empty target is treated as uniform over the buckets, and an empty corpus returns no
    rows.
    """
    return _rank_documents(docs, target, config).drop("text_hash")


def resample(
    docs: DataFrame, target: DataFrame, config: ResampleConfig = ResampleConfig()
) -> DataFrame:
    """Return the rows sampled by ``importance_scores``, preserving all columns.

    Rows with the same id and text are all kept if any of them is sampled.
    """
    sampled = _rank_documents(docs, target, config).filter("rank IS NOT NULL")
    sampled_keys = materialize(
        sampled.selectExpr("struct(doc_id, text_hash) AS key").distinct()
    )
    keyed_docs = docs.selectExpr(
        "struct(doc_id, xxhash64(text) AS text_hash) AS key", "struct(*) AS document"
    )
    return keyed_docs.join(sampled_keys, "key", "left_semi").select("document.*")


def kl_divergence(
    docs: DataFrame, target: DataFrame, config: ResampleConfig = ResampleConfig()
) -> float:
    """Compute the Kullback-Leibler divergence KL(target || corpus) of the n-gram models, in nats.

    Measure it before and after ``resample``. Xie et al. found that samples with a larger reduction
    train better models, so settings can be compared without training. Only ``text`` is read, and it
    is handled as in ``importance_scores``. An empty corpus or target is uniform over the buckets.
    """
    counts = _bucket_counts(
        distinct_segments(docs, config), distinct_segments(target, config)
    )
    # A bucket that is empty in both corpora has a log ratio of 0, so it needs no row.
    log_ratios = "(target + 1) * ln((target + 1) / (corpus + 1))"
    sum_exprs = (
        f"coalesce(sum({term}), 0)" for term in (log_ratios, "corpus", "target")
    )
    weighted_sum, corpus_total, target_total = counts.selectExpr(*sum_exprs).first()
    corpus_total = corpus_total + config.buckets
    target_total = target_total + config.buckets
    return weighted_sum / target_total + math.log(corpus_total / target_total)


def split_segments(text: Column | str, longest_ngram: int) -> Column:
    """Return the lines that contain words, followed by the boundary segments between them.

    Only boundary segments contain a line break.
    """
    lines = F.filter(
        split(text_or_empty(text), "\n"), lambda line: line.rlike(TERM_CHARACTER)
    )
    if not (context_size := longest_ngram - 1):
        return lines

    def leading_words(line: Column) -> Column:
        return regexp_extract(
            line, f"^(?:{TERM_GAP}*+{TERM_CHARACTER}++){{1,{context_size}}}", 0
        )

    def append_boundaries(lines: Column) -> Column:
        def build_boundary(line: Column, i: Column) -> Column:
            # Every line has a word, so an n-gram spans at most ``context_size`` following lines.
            after = array_join(
                transform(F.slice(lines, i + 2, context_size), leading_words), " "
            )
            return concat(reverse(leading_words(reverse(line))), lit("\n"), after)

        non_final_lines = F.slice(lines, 1, greatest(size(lines) - 1, lit(0)))
        return concat(lines, transform(non_final_lines, build_boundary))

    return let(lines, append_boundaries)


def distinct_segments(docs: DataFrame, config: ResampleConfig) -> DataFrame:
    """Return ``key``, ``occurrences``, ``n_words`` and feature ``buckets`` per distinct segment."""
    line_terms = transform(split("segment", "\n"), lambda line: terms(line))
    is_line = size("sides") == 1
    line_ngrams = let(
        col("sides")[0], lambda words: _ngrams(words, config.longest_ngram)
    )
    boundary_ngrams = let(
        flatten("sides"),
        lambda words: _ngrams(
            words, config.longest_ngram, break_after=size(col("sides")[0])
        ),
    )
    buckets = transform(
        when(is_line, line_ngrams).otherwise(boundary_ngrams),
        lambda ngram: (crc32(ngram) % config.buckets).cast("int"),
    )
    return (
        docs.select(
            explode(split_segments("text", config.longest_ngram)).alias("segment")
        )
        .groupBy("segment")
        .agg(expr("count(*) AS occurrences"))
        .select(
            _segment_key(col("segment")).alias("key"),
            "occurrences",
            line_terms.alias("sides"),
        )
        .select(
            "key",
            "occurrences",
            when(is_line, size(col("sides")[0])).otherwise(0).alias("n_words"),
            buckets.alias("buckets"),
        )
    )


def bucket_gains(corpus: DataFrame, target: DataFrame, n_buckets: int) -> DataFrame:
    """Compute each non-empty ``bucket``'s ``gain`` from the ``distinct_segments`` of both corpora.

    The gain is the log ratio of the bucket's probability in the target to that in the corpus, with
    add-one smoothing.
    """

    def smoothed_total(name: str) -> Column:
        return (F.sum(name).over(Window.partitionBy(lit(0))) + n_buckets).cast("double")

    counts = _bucket_counts(corpus, target)
    ratio = (
        (counts.target + 1)
        * smoothed_total("corpus")
        / ((counts.corpus + 1) * smoothed_total("target"))
    )
    return counts.select("bucket", floor(SCALE * ln(ratio)).alias("gain"))


def _bucket_counts(corpus: DataFrame, target: DataFrame) -> DataFrame:
    def explode_buckets(segments: DataFrame, name: str) -> DataFrame:
        return segments.selectExpr(
            "explode(buckets) AS bucket", f"occurrences AS {name}"
        )

    return (
        explode_buckets(corpus, "corpus")
        .unionByName(explode_buckets(target, "target"), allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("corpus", "target")
            )
        )
    )


def _rank_documents(
    docs: DataFrame, target: DataFrame, config: ResampleConfig
) -> DataFrame:
    seeded_id = concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string"))
    uniform = (
        conv(substring(sha2(seeded_id, 256), 1, 8), 16, 10).cast("long") + 0.5
    ) / 2.0**32
    scored = _weights(docs, target, config).withColumns(
        {
            "score": col("weight") + floor(-SCALE * ln(-ln(uniform))),
            "eligible": col("n_words") >= config.least_words,
        }
    )
    sort_order = [desc("score"), asc_nulls_last("doc_id"), "text_hash"]
    fraction = Fraction(config.share).limit_denominator(10**6)
    is_sampled = (
        f"eligible AND index < total * {fraction.numerator} div {fraction.denominator}"
    )
    return with_group_index(materialize(scored), "eligible", sort_order).selectExpr(
        "doc_id",
        "n_features",
        "weight",
        "score",
        f"if({is_sampled}, index + 1, NULL) AS rank",
        "text_hash",
    )


def _weights(docs: DataFrame, target: DataFrame, config: ResampleConfig) -> DataFrame:
    # ``number`` distinguishes duplicate rows. It is materialized before use to keep it stable.
    doc_keys = docs.select(
        monotonically_increasing_id().alias("number"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        transform(split_segments("text", config.longest_ngram), _segment_key).alias(
            "keys"
        ),
    )
    doc_keys, segments = run_concurrently(
        docs.sparkSession,
        lambda: materialize(doc_keys),
        lambda: materialize(distinct_segments(docs, config)),
    )
    gains = materialize(
        bucket_gains(segments, distinct_segments(target, config), config.buckets)
    )
    features = segments.selectExpr("key", "n_words", "explode(buckets) AS bucket")
    totals = materialize(
        join_code_list(features, gains, "bucket")
        .groupBy("key", "n_words")
        .agg(expr("count(*) AS n_features"), expr("sum(gain) AS gain"))
    )
    row_key = ("number", "doc_id", "text_hash")
    doc_segments = doc_keys.select(*row_key, explode_outer("keys").alias("key"))
    return (
        join_parent(doc_segments, totals, "key", "left")
        .groupBy(*row_key)
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in totals.columns[1:]
            )
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            "n_words",
            "n_features",
            "if(n_features = 0, 0, (gain - pmod(gain, n_features)) div n_features) AS weight",
        )
    )


def _ngrams(
    words: Column, max_length: int, break_after: Column | None = None
) -> Column:
    """Return all n-grams of up to ``max_length`` words.

    If ``break_after`` is set, return only those that cross the line break after that many words.
    """

    def build_ngrams(length: int) -> Column:
        first, last = lit(1), size(words) - length + 1
        if break_after is not None:
            first = greatest(first, break_after - length + 2)
            last = least(last, break_after)
        ngrams = transform(
            sequence(first, last),
            lambda start: array_join(F.slice(words, start, length), " "),
        )
        return when(first <= last, ngrams).otherwise(array())

    unigrams = words if break_after is None else array().cast("array<string>")
    return concat(unigrams, *map(build_ngrams, range(2, max_length + 1)))


def _segment_key(segment: Column) -> Column:
    """Hash a segment to a 128-bit key. A 64-bit key would have collisions in a large corpus."""
    return unhex(substring(sha2(segment, 256), 1, 32))
