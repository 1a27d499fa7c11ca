"""Model jobs. Each trains on earlier run years and scores the held-out latest year.

Under ``output_dir``, each job writes the pipeline to ``model``, the scores to
``reports/predictions``, and the held-out error of both the model and a training-mean baseline to
``reports/evaluation``.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtally.codes import (
    CLIPPED,
    MAX_FISH_LENGTH_CM,
    NO_TAG,
    NOT_CLIPPED,
    SCOPE,
    SNOUT_RECEIVED,
)
from tagtally.functions.formulas import with_factor
from tagtally.models.training import (
    FitResult,
    FeatureExprs,
    fit_classifier,
    fit_regressor,
)
from tagtally.operators.counts import with_mark
from tagtally.operators.factors import gather_unpooled_inputs
from tagtally.operators.joins import join_parent, materialize_for_size_stats
from tagtally.session import run_concurrently
from tagtally.sources.outputs import JobOutput
from tagtally.sources.tables import Tables

_SHARED_FISH_TRAITS = {
    "fishery": "fishery_id",
    "species": "species_id",
    "selective": "selective_fishery_type_code",
    "detection": "detect_method_code",
    "length_band": f"fork_length_cm div if(fork_length_cm > {MAX_FISH_LENGTH_CM}, 100, 10)",
}

# Cross clip status with detection method, since visual samplers collect snouts based on the clip.
NO_TAG_TRAITS = {
    **_SHARED_FISH_TRAITS,
    "agency": "sample_agency_code",
    "clip_by_detection": "concat_ws('/', detect_method_code, clip_status)",
}

CLIP_TRAITS = {**_SHARED_FISH_TRAITS, "sex": "sex_code"}

CATCH_TRAITS = {
    "fishery": "fishery_id",
    "species": "species_id",
    "agency": "sample_agency_code",
    "pooled": "pooled_data_indicator",
    "season_part": "concat_ws('/', time_period_type_code, time_period_number div 4)",
    "sample_size": "floor(log2(tag_checked_count))",
}

_FISH_COLUMNS = (
    "recovery_id",
    "expansion_id",
    "fork_length_cm",
    "sex_code",
    "clip_status",
)
_STRATUM_COLUMNS = (
    "expansion_id",
    "fishery_id",
    "species_id",
    "selective_fishery_type_code",
    "detect_method_code",
    "sample_agency_code",
)


def no_tag_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each fish in the latest year, read or unread, has no tag."""
    label_expr = f"if(result_type_code IN {SNOUT_RECEIVED}, int(result_type_code = {NO_TAG}), NULL)"
    return _classify_fish(
        "no_tag_model", Tables(spark, data_dir), output_dir, label_expr, NO_TAG_TRAITS
    )


def clip_status_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each fish in the latest year is clipped, ignoring its mark."""
    label_expr = f"CASE clip_status WHEN {CLIPPED} THEN 1 WHEN {NOT_CLIPPED} THEN 0 END"
    tables = Tables(spark, data_dir)
    return _classify_fish(
        "clip_status_model", tables, output_dir, label_expr, CLIP_TRAITS
    )


def missing_catch_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the catch of each sampled stratum in the latest year from its sample and features.

    The target is the log of the catch-to-sample ratio, so every predicted catch is positive.
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(tables, output_dir, ["expansion"], "missing_catch_model")
    is_holdout = _is_latest_year(tables.strata)
    sampled = tables.strata.filter("tag_checked_count > 0").withColumn(
        "label",
        F.expr("if(catch_count > 0, ln(catch_count / tag_checked_count), NULL)"),
    )
    fit = fit_regressor(sampled.filter(~is_holdout), CATCH_TRAITS)
    scored = fit.model.transform(sampled.filter(is_holdout)).selectExpr(
        "expansion_id",
        "tag_checked_count",
        "catch_count",
        "tag_checked_count * exp(prediction) AS predicted_catch",
    )
    error_template = "if(catch_count > 0, abs(ln({guess} / catch_count)), NULL)"
    prediction_exprs = (
        "predicted_catch",
        f"tag_checked_count * exp({fit.baseline!r}D)",
    )
    return _save_model_outputs(
        output, fit, scored, "mean_absolute_log_error", error_template, prediction_exprs
    )


def clip_apportionment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the latest year's clipped fish per scope, apportioning unknowns by probability."""
    per_stratum = (
        clip_status_model(spark, data_dir, output_dir)
        .groupBy("expansion_id")
        .agg(
            F.expr("count(*) AS fish"),
            F.expr("count_if(label = 1) AS known_clipped"),
            F.expr("count_if(label IS NULL) AS status_unknown"),
            F.expr("sum(coalesce(label, probability)) AS estimated_clipped"),
        )
    )
    return (
        per_stratum.join(Tables(spark, data_dir).strata, "expansion_id")
        .groupBy(*SCOPE)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in per_stratum.columns[1:]))
    )


def provisional_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute factors from predicted catch for the latest year's unpooled strata with no catch."""
    tables = Tables(spark, data_dir)
    predicted = (
        missing_catch_model(spark, data_dir, output_dir)
        .filter("coalesce(catch_count, 0) <= 0")
        .selectExpr(
            "expansion_id",
            "greatest(bigint(rint(predicted_catch)), tag_checked_count) AS catch_count",
        )
    )
    strata = tables.strata.drop("catch_count").join(predicted, "expansion_id")
    inputs = gather_unpooled_inputs(strata, tables["expansion_adjustment"]).drop(
        "source"
    )
    return with_factor(inputs).withColumnRenamed("catch_count", "predicted_catch")


def _classify_fish(
    job: str,
    tables: Tables,
    output_dir: str | None,
    label_expr: str,
    features: FeatureExprs,
) -> DataFrame:
    output = JobOutput(
        tables, output_dir, ["expansion", "recovery_fish", "mark_lut"], job
    )
    is_holdout = _is_latest_year(tables.strata)
    scan = tables["recovery_fish"]
    fish = with_mark(scan, tables["mark_lut"]).selectExpr(
        *_FISH_COLUMNS, f"{label_expr} AS label"
    )
    train_strata = tables.strata.filter(~is_holdout).select(*_STRATUM_COLUMNS)
    labelled = fish.filter("label IS NOT NULL").drop("recovery_id")
    fit = fit_classifier(
        join_parent(labelled, train_strata, "expansion_id", scan=scan), features
    )

    holdout_strata = materialize_for_size_stats(
        tables.strata.filter(is_holdout).select(*_STRATUM_COLUMNS)
    )
    scored = fit.model.transform(
        join_parent(fish, holdout_strata, "expansion_id", scan=scan)
    ).select(
        "recovery_id",
        "expansion_id",
        "label",
        vector_to_array("probability")[1].alias("probability"),
    )
    error_template = (
        "-ln(1e-15 + CASE label WHEN 1 THEN {guess} WHEN 0 THEN 1 - {guess} END)"
    )
    return _save_model_outputs(
        output,
        fit,
        scored,
        "log_loss",
        error_template,
        ("probability", f"{fit.baseline!r}D"),
    )


def _is_latest_year(strata: DataFrame) -> Column:
    return col("run_year") == strata.agg(F.max("run_year")).first()[0]


def _save_model_outputs(
    output: JobOutput,
    fit: FitResult,
    scored: DataFrame,
    metric: str,
    error_template: str,
    prediction_exprs: tuple[str, str],
) -> DataFrame:
    """Write the model, its predictions, and the mean error of the model and the baseline.

    ``error_template`` is a SQL expression with a ``{guess}`` placeholder for the prediction. It
    evaluates to null for rows without ground truth.
    """
    model_error, baseline_error = (
        error_template.format(guess=expr) for expr in prediction_exprs
    )

    def save_model() -> None:
        if not (output.root / "model").exists():
            with (output.root / "model").staged() as staging_dir:
                fit.model.write().session(output.spark).save(staging_dir.path)

    def save_scores() -> DataFrame:
        predictions = output.report("predictions", lambda: scored)
        evaluation = predictions.selectExpr(
            f"'{metric}' AS metric",
            f"count({model_error}) AS held_out_rows",
            f"avg({model_error}) AS model_error",
            f"avg({baseline_error}) AS baseline_error",
        )
        output.report("evaluation", lambda: evaluation)
        return predictions

    _, predictions = run_concurrently(output.spark, save_model, save_scores)
    output.finish()
    return predictions
