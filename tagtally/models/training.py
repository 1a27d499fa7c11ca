"""Fit linear models on categorical features.

Features are hashed into one sparse vector, so missing or unseen values need no special handling
and no vocabulary is collected. Rows with identical features are first aggregated into one weighted
row. The loss is equivalent, and each solver iteration reads only the distinct feature combinations
rather than every fish. The pipeline includes feature derivation, so a saved one can score raw rows.
"""

from collections.abc import Mapping
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtally.operators.joins import input_bytes
from tagtally.sources.files import materialize

# Maps each feature name to the SQL expression that computes it.
FeatureExprs = Mapping[str, str]

_HASH_BUCKETS = 1 << 14
_SOLVER_PARAMS = {"weightCol": "weight", "regParam": 0.01, "maxIter": 50, "tol": 1e-4}

# Aggregated rows compress to a few bytes each. They are hash-partitioned by feature values and
# sorted, so the solver gets enough tasks and reads the rows in a deterministic order.
_BYTES_PER_TASK = 1 << 20


class FitResult(NamedTuple):
    """A fitted pipeline and its baseline prediction, the mean training label."""

    model: PipelineModel
    baseline: float


def fit_classifier(train_df: DataFrame, features: FeatureExprs) -> FitResult:
    """Fit a logistic regression on the 0/1 ``label`` column, skipping rows with a null label."""
    weighted_df = (
        _prepare_training_data(train_df, features)
        .groupBy(*features, "label")
        .agg(expr("double(count(*)) AS weight"))
    )
    return _fit(
        LogisticRegression(**_SOLVER_PARAMS), weighted_df, features, prior_labels=(0, 1)
    )


def fit_regressor(train_df: DataFrame, features: FeatureExprs) -> FitResult:
    """Fit a ridge regression on the ``label`` column, skipping rows with a null label."""
    weighted_df = (
        _prepare_training_data(train_df, features)
        .groupBy(*features)
        .agg(expr("avg(label) AS label"), expr("double(count(*)) AS weight"))
    )
    return _fit(
        LinearRegression(**_SOLVER_PARAMS), weighted_df, features, prior_labels=(-1, 1)
    )


def _build_feature_transformer(features: FeatureExprs) -> SQLTransformer:
    columns = ", ".join(
        f"coalesce(string({sql}), '?') AS {name}" for name, sql in features.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def _prepare_training_data(train_df: DataFrame, features: FeatureExprs) -> DataFrame:
    return _build_feature_transformer(features).transform(
        train_df.filter("label IS NOT NULL")
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    weighted_df: DataFrame,
    features: FeatureExprs,
    prior_labels: tuple[int, int],
) -> FitResult:
    # Two featureless rows of weight 0.5 keep the fit defined for constant labels or empty input.
    prior_df = weighted_df.sparkSession.sql(
        f"SELECT explode(array{prior_labels}) AS label, 0.5D AS weight"
    )
    weighted_df = materialize(weighted_df)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    train_df = (
        weighted_df.unionByName(prior_df, allowMissingColumns=True)
        .repartition(1 + input_bytes(weighted_df) // _BYTES_PER_TASK, *features)
        .sortWithinPartitions(*features, "label")
    )
    model = estimator.fit(hasher.transform(train_df))
    # Drop the training summary: its session can't be serialized once it has observed metrics.
    model._java_obj.setSummary(
        getattr(weighted_df.sparkSession._jvm, "scala.Option").empty()
    )
    mean_expr = f"coalesce(sum(label * weight) / sum(weight), {fmean(prior_labels)}D)"
    return FitResult(
        PipelineModel([_build_feature_transformer(features), hasher, model]),
        weighted_df.selectExpr(mean_expr).first()[0],
    )
