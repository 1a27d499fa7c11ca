"""Train a toxicity model on a bounded sample and use it to score full corpora."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, octet_length, xxhash64

from tagtally.llm.batches import map_texts, sanitize_utf8
from tagtally.llm.toxicity.model import ToxicityModel, fit_model
from tagtally.llm.toxicity.training import TrainingConfig
from tagtally.sources.files import materialize

THRESHOLD = 0.5
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 2_000_000
SPARE_SAMPLES = 3


def fit_toxicity(
    texts: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
    holdout_factor: int = SPARE_SAMPLES,
) -> ToxicityModel:
    """Fit a model on sentences or documents (``doc_id``, ``text``) with 0/1 ``toxic`` labels.

    Whole texts are sampled by a hash of the id, up to ``sample_rows`` texts and ``sample_bytes``
    total bytes per label. ``config`` limits how much of that sample is used. Additional clean
    texts, up to ``holdout_factor`` times those limits, are held out from the SVM to measure its
    false positives. Null ids, null labels and labels with no matching text are skipped. An id with
    multiple labels is toxic if any of them is, and texts are deduplicated. Unless the sample
    contains words for both labels, the model classifies nothing as toxic.
    """
    doc_labels = materialize(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("bool_or(CAST(toxic AS boolean)) AS toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    toxic, clean = (
        doc_labels.filter(doc_labels.toxic == label)
        .orderBy(xxhash64("doc_id"))
        .limit(factor * sample_rows)
        for label, factor in ((True, 1), (False, 1 + holdout_factor))
    )
    candidates = materialize(
        texts.select("doc_id", "text")
        .join(broadcast(toxic.union(clean)), "doc_id")
        .filter(octet_length("text").between(1, sample_bytes))
        .groupBy("toxic", sanitize_utf8("text").alias("text"))
        .agg(F.min(xxhash64("doc_id", "text")).alias("pick"))
    )
    sizes = candidates.select("pick", "toxic", octet_length("text")).orderBy("pick")
    sizes = sizes.take((2 + holdout_factor) * sample_rows)
    train_keys = _select_within_budget(sizes, sample_rows, sample_bytes)
    unused_clean = [
        row for row in sizes if not row.toxic and row.pick not in train_keys
    ]
    holdout_keys = _select_within_budget(
        unused_clean, holdout_factor * sample_rows, holdout_factor * sample_bytes
    )
    sample = candidates.filter(
        expr(f"pick IN ({', '.join(['NULL', *map(str, train_keys | holdout_keys)])})")
    )
    sample = sample.toArrow().sort_by("pick")
    texts = sample["text"].combine_chunks().cast(pa.string())
    is_holdout = np.isin(sample["pick"].to_numpy(), list(holdout_keys))
    return fit_model(
        texts.filter(~is_holdout),
        np.asarray(sample["toxic"], bool)[~is_holdout],
        config,
        toxic_share=doc_labels.selectExpr("avg(int(toxic))").first()[0],
        spare=texts.filter(is_holdout),
    )


def _select_within_budget(candidates: list, max_rows: int, max_bytes: int) -> set[int]:
    """Greedily select candidate keys, in order, within the per-label row and byte limits."""
    row_counts = [0, 0]
    byte_counts = [0, 0]
    selected_keys = set()
    for key, toxic, size in candidates:
        if row_counts[toxic] < max_rows and byte_counts[toxic] + size <= max_bytes:
            row_counts[toxic] += 1
            byte_counts[toxic] += size
            selected_keys.add(key)
    return selected_keys


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for the full, untruncated text.

    The score depends only on the text, so identical texts score the same. Null and empty texts
    score as texts with no toxic sentences. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", map_texts("text", model, "double", 4 << 20).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(map_texts("text", model, "double", 4 << 20) < threshold)
