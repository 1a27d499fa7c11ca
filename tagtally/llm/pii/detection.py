"""Detect and redact PII. Inference over the corpus is a single projection of SQL functions."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    exists,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
    xxhash64,
)

from tagtally.llm.calibration import fit_sigmoid, sigmoid
from tagtally.llm.columns import let, named_struct, prefix_scan, text_or_empty
from tagtally.llm.pii.boosting import BoostedTrees, fit_trees
from tagtally.llm.pii.candidates import (
    KINDS,
    features,
    is_validated_match,
    find_candidates,
)
from tagtally.llm.pii.examples import generate_example_sentences

MAX_CANDIDATES = 50_000
PRECISION = 0.97


class SpanModel(NamedTuple):
    """A boosted-tree span classifier with sigmoid calibration and a threshold for each PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def spans(self, text: Column | str) -> Column:
        """Return detected spans (``kind``, ``start``, ``end``, ``probability``), sorted by start.

        Validated base-pattern matches are always kept and flagged ``is_base``. Any other span is
        kept if it meets its kind's threshold and is not contained in a selected span. If two cover
        the same range, the one with the higher probability is kept.
        """
        thresholds = create_map(
            *(lit(x) for entry in self.thresholds.items() for x in entry)
        )

        def score_candidate(candidate: Column) -> Column:
            logit = self.slope * self.trees.logit(features(candidate)) + self.intercept
            probability = when(
                candidate.is_base, is_validated_match(candidate).cast("double")
            ).otherwise(1 / (1 + exp(-logit)))
            # Field order matters: a span must sort after every span that could suppress it.
            return named_struct(
                start=candidate.start,
                minus_end=-candidate.end,
                is_added=~candidate.is_base,
                minus_probability=-probability,
                kind=candidate.kind,
            )

        def drop_nested_spans(sorted_spans: Column) -> Column:
            running_min = prefix_scan(sorted_spans.minus_end, least)
            return let(
                running_min,
                lambda minus_max_ends: F.filter(
                    sorted_spans,
                    lambda span, i: (i == 0)
                    | ~span.is_added
                    | (span.minus_end < get(minus_max_ends, i - 1)),
                ),
            )

        accepted_spans = F.filter(
            transform(find_candidates(text_or_empty(text)), score_candidate),
            lambda span: -span.minus_probability >= thresholds[span.kind],
        )
        return transform(
            let(sort_array(accepted_spans), drop_nested_spans),
            lambda span: named_struct(
                kind=span.kind,
                start=span.start,
                end=-span.minus_end,
                probability=-span.minus_probability,
                is_base=~span.is_added,
            ),
        )


def fit_span_model(
    labelled: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    min_precision: float = PRECISION,
) -> SpanModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Up to ``max_candidates`` candidates are sampled by hash and collected to the driver. Candidates
    from about two thirds of the texts train the trees. The rest are held out for calibration and to
    set each kind's threshold: the lowest probability, at least 0.5, that meets ``min_precision``.
    """
    candidate = col("candidate")
    is_positive = exists(
        "spans",
        lambda span: (span.kind == candidate.kind)
        & (span.start == candidate.start)
        & (span.end == candidate.end),
    )
    sample = (
        labelled.select("text", "spans")
        .withColumn("candidate", explode(find_candidates(text_or_empty("text"))))
        .filter(~candidate.is_base)
        .select(
            xxhash64("text", candidate).alias("pick"),
            coalesce(is_positive, lit(False)).alias("label"),
            (xxhash64("text") % 3 == 0).alias("held_out"),
            candidate.kind,
            features(candidate),
        )
        .orderBy("pick", "label")
        .take(max_candidates)
    )
    if not sample:
        raise ValueError("no span is proposed in the labelled texts")
    _, labels, held_out, kinds, feature_matrix = map(np.array, zip(*sample))
    trees, logits = fit_trees(feature_matrix, labels, weights=~held_out)
    slope, intercept = fit_sigmoid(
        logits[held_out], labels[held_out], np.array([1, 0])
    ).tolist()
    probs = sigmoid(slope * logits + intercept)
    thresholds = {
        kind: _select_threshold(probs[mask], labels[mask], min_precision)
        for kind, mask in ((kind, held_out & (kinds == kind)) for kind in KINDS)
    }
    return SpanModel(trees, slope, intercept, thresholds)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5]).tolist()]:
        selected = labels[probs >= threshold]
        if selected.sum() >= min_precision * len(selected):
            return threshold
    return 1.0


def default_span_model(spark: SparkSession) -> SpanModel:
    """Fit a model on synthetic sentences. Labelled texts from the corpus give a better model."""
    return fit_span_model(generate_example_sentences(spark))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in its untruncated text; see ``SpanModel.spans``.

    Null and empty texts have no spans. There is one output row per input row, including duplicates
    and rows with null ids. Other columns are ignored, and empty input produces no rows.
    """
    model = model or default_span_model(docs.sparkSession)
    return docs.select("doc_id", model.spans("text").alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. All rows and columns are preserved,
    and a null text stays null.
    """
    model = model or default_span_model(docs.sparkSession)
    text = col("text")

    def replace_spans(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chars = transform(sequence(start, end - 1), lambda i: parts.characters[i])
            return when(start < end, array_join(chars, "")).otherwise("")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(parts.reaches, i - 1), lit(0))
            tag = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), tag)
            )

        trailing_text = slice_text(
            element_at(parts.reaches, -1), size(parts.characters)
        )
        return concat_ws("", transform(parts.spans, redact_segment), trailing_text)

    def redact_text(spans: Column) -> Column:
        # Index into a character array, since each substring call rescans the string from the start.
        parts = named_struct(
            spans=spans,
            reaches=prefix_scan(spans.end, greatest),
            characters=split(text, ""),
        )
        return when(size(spans) == 0, text).otherwise(let(parts, replace_spans))

    return docs.withColumn("text", let(model.spans(text), redact_text))
