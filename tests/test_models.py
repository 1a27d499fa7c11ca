"""Test that models beat their baselines on the holdout year without data leakage."""

from math import isfinite, log
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tagtally.models import jobs
from tagtally.models.training import fit_classifier
from tagtally.sources.tables import Tables
from tests.support import collect_multiset, fish, rows, run_sql, stratum, write_tables
from tests.unruly import generate_edge_case_tables

PRIOR_YEARS_FILTER = "run_year < (SELECT max(run_year) FROM expansion)"
PRIOR_YEARS_FISH_SQL = f"""
    FROM recovery_fish JOIN expansion e ON e.id = expansion_id
    LEFT JOIN mark_lut m ON m.id = external_mark_id WHERE {PRIOR_YEARS_FILTER}"""
TRAINING_RATE_QUERIES = {
    jobs.no_tag_model: f"""
        SELECT avg((result_type_code = 2)::INT) {PRIOR_YEARS_FISH_SQL}
        AND result_type_code IN (1, 2, 3, 4, 7, 9)""",
    jobs.clip_status_model: f"""
        SELECT avg((m.code[1] = '5')::INT) {PRIOR_YEARS_FISH_SQL} AND m.code[1] IN ('5', '0')""",
}


def assert_reported_errors(
    spark, output_dir, model_error: float, baseline_error: float
) -> None:
    report = spark.read.parquet(f"{output_dir}/reports/evaluation").first()
    assert (report.model_error, report.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )


@pytest.mark.parametrize("job", TRAINING_RATE_QUERIES)
def test_classifier_beats_base_rate_baseline(spark, sample_dir, tmp_path, job):
    base_rate = run_sql(sample_dir, TRAINING_RATE_QUERIES[job])[0][0].as_py()
    labelled_rows = (
        job(spark, sample_dir, str(tmp_path)).filter("label IS NOT NULL").collect()
    )
    model_error = fmean(
        -log(r.probability if r.label else 1 - r.probability) for r in labelled_rows
    )
    baseline_error = fmean(
        -log(base_rate if r.label else 1 - base_rate) for r in labelled_rows
    )
    assert len(labelled_rows) >= 1000 and model_error <= 0.95 * baseline_error
    assert_reported_errors(spark, tmp_path, model_error, baseline_error)


def test_catch_model_beats_mean_ratio_baseline_and_reloads(spark, sample_dir, tmp_path):
    sql = f"""
        SELECT avg(ln(catch_count / tag_checked_count)) FROM expansion
        WHERE catch_count > 0 AND tag_checked_count > 0 AND {PRIOR_YEARS_FILTER}"""
    mean_log_ratio = run_sql(sample_dir, sql)[0][0].as_py()
    known_catch_df = jobs.missing_catch_model(spark, sample_dir, str(tmp_path)).filter(
        "catch_count > 0"
    )
    predictions = known_catch_df.collect()
    model_error = fmean(
        abs(log(r.predicted_catch / r.catch_count)) for r in predictions
    )
    baseline_error = fmean(
        abs(mean_log_ratio - log(r.catch_count / r.tag_checked_count))
        for r in predictions
    )
    assert len(predictions) >= 100 and model_error <= 0.9 * baseline_error
    assert_reported_errors(spark, tmp_path, model_error, baseline_error)

    strata_df = Tables(spark, sample_dir).strata.join(
        known_catch_df, "expansion_id", "left_semi"
    )
    rescored_df = PipelineModel.load(f"{tmp_path}/model").transform(strata_df)
    assert collect_multiset(
        rescored_df.selectExpr("expansion_id", "tag_checked_count * exp(prediction)")
    ) == collect_multiset(known_catch_df, "expansion_id", "predicted_catch")


@pytest.mark.parametrize(
    ("job", "table", "relabel", "score"),
    [
        (jobs.no_tag_model, "recovery_fish", {"result_type_code": 2}, "probability"),
        (
            jobs.clip_status_model,
            "recovery_fish",
            {"external_mark_id": "intact"},
            "probability",
        ),
        (jobs.missing_catch_model, "expansion", {"catch_count": 7}, "predicted_catch"),
    ],
)
def test_holdout_labels_do_not_affect_predictions(
    spark, unruly_dir, tmp_path, job, table, relabel, score
):
    tables = generate_edge_case_tables(seed=1)
    holdout_ids = {row["id"] for row in tables["expansion"] if row["run_year"] == 2020}
    tables[table] = [
        row | relabel if row.get("id", row.get("expansion_id")) in holdout_ids else row
        for row in tables[table]
    ]
    scores_before, scores_after = (
        [
            row[score]
            for row in job(spark, data_dir).sort("expansion_id", score).collect()
        ]
        for data_dir in (unruly_dir, write_tables(tmp_path, **tables))
    )
    assert scores_before and all(
        isfinite(value) and value > 0 for value in scores_before
    )
    assert scores_after == scores_before


def test_unknown_clip_status_is_split_evenly_without_training_data(spark, tmp_path):
    recoveries = fish("a", copies=3) + fish("a", external_mark_id="unknown", copies=2)
    data_dir = write_tables(
        tmp_path, expansion=[stratum("a")], recovery_fish=recoveries
    )
    assert collect_multiset(jobs.clip_apportionment(spark, data_dir)) == rows(
        (2018, "bay", "chinook", 5, 3, 2, 4)
    )


def test_provisional_factor_uses_predicted_ratio_when_catch_is_missing(spark, tmp_path):
    holdout_fields = {"run_year": 2019, "tag_checked_count": 16}
    data_dir = write_tables(
        tmp_path,
        expansion=[
            *(stratum(f"s{n}") for n in range(50)),
            stratum("lacking", catch_count=None, **holdout_fields),
            stratum("complete", **holdout_fields),
            stratum("pooled", "p", catch_count=None, **holdout_fields),
        ],
        expansion_adjustment=[("x", "lacking", 8, "1.500")],
    )
    actual = collect_multiset(
        jobs.provisional_factors(spark, data_dir),
        "expansion_id",
        "predicted_catch",
        "factor",
    )
    assert actual == rows(("lacking", 80, "7.50"))


@pytest.mark.parametrize("job", [jobs.no_tag_model, jobs.missing_catch_model])
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_classifier_predicts_in_session_with_observed_metrics(spark):
    train_df = spark.newSession().range(8).selectExpr("id", "double(id % 2) AS label")
    train_df.observe(Observation(), count("*")).collect()
    predictions_df = fit_classifier(train_df, {"parity": "id % 2"}).model.transform(
        train_df
    )
    assert collect_multiset(predictions_df, "label", "prediction") == {
        (0, 0): 4,
        (1, 1): 4,
    }
