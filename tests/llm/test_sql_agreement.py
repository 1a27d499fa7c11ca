"""Tests that corpus reports match their reference SQL queries, where one exists."""

import duckdb
import pyarrow as pa
import pytest

from tagtally.llm import queries, queries_sql
from tests.support import assert_same_table


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    "name", ["quality_report", "contamination_report", "importance_report"]
)
def test_report_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(queries_sql, name.upper()))
    assert_same_table(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_license_report_preserves_base_phrases_and_adds_labels(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.LICENSE_PHRASES)
    report = queries.license_report(spark, sample_dir).toArrow()
    assert_same_table(report.select(expected.column_names), expected)
    label_pairs = {(row["base_labels"], row["labels"]) for row in report.to_pylist()}
    assert {
        ("", ""),
        ("", "mit"),
        ("gpl", "gpl,gpl-3.0"),
        ("cc-by", "cc-by,cc-by-nc-4.0"),
    } <= label_pairs
