"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tagtally.functions.stamps import RunStamp
from tagtally.sources.schemas import ALL_SCHEMAS, UPDATED_COLUMNS
from tagtally.sources.tables import Tables

STAMP = RunStamp(datetime(2024, 3, 1, 12), "o'neil")

LOOKUP_ROWS = {
    "fishery_lut": [
        ("bay", "45", "Bay sport"),
        ("old-bay", "45 ", None),
        ("strait", "11", "Strait transport troll"),
    ],
    "species_lut": [("chinook", "1", "chinook"), ("coho", "4", "coho")],
    "result_type_lut": [(code, f"type {code}") for code in range(1, 10)],
    "mark_lut": [
        ("clip", "5000", None),
        ("clip-again", "5000", None),
        ("intact", "0013", None),
        ("unknown", "9", None),
        ("undt", "UNDT", None),
        ("padded", "UNDT ", None),
        ("wide-digit", "５000", None),
        ("codeless", None, None),
    ],
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def stratum(name: str, pool: str | None = None, **columns) -> dict:
    """Build a sampled stratum row. Defaults to scope (2018, '45', '1'), catch 100 and sample 20."""
    return {
        "id": name,
        "pooled_expansion_id": pool,
        "pooled_data_indicator": pool is not None,
        "run_year": 2018,
        "fishery_id": "bay",
        "species_id": "chinook",
        "category_code": 1,
        "expansion_location_code": "DOCK",
        "time_period_type_code": 1,
        "time_period_number": 1,
        "catch_count": 100,
        "tag_checked_count": 20,
        **columns,
    }


def fish(
    stratum_id: str | None, result_type: int | None = 1, copies: int = 1, **columns
) -> list:
    """Build ``copies`` identical recovery records, for a clipped fish by default."""
    record = {
        "recovery_id": 1,
        "expansion_id": stratum_id,
        "result_type_code": result_type,
        "external_mark_id": "clip",
        "tag_code": "AB0001",
        "recovery_date": date(2018, 6, 1),
        "create_datetime": utc(2018, 7, 1),
    }
    return [record | columns] * copies


def build_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Decimals may be strings."""
    schema = to_arrow_schema(ALL_SCHEMAS[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    records = [
        {
            column: (
                Decimal(value)
                if column in decimal_columns and value is not None
                else value
            )
            for column, value in (
                row.items() if isinstance(row, dict) else zip(schema.names, row)
            )
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all tables as Parquet. Omitted tables use the default lookup rows or are left empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in ALL_SCHEMAS:
        rows = (LOOKUP_ROWS | tables).get(name, [])
        if rows is not None:
            pq.write_table(build_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in ALL_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset, with decimals as strings, for comparison with ``rows``."""
    return Counter(
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*columns or df.columns).collect()
    )


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def state(spark: SparkSession, data_dir: str) -> dict[str, Counter]:
    """Return a snapshot of the rows in each table that a run updates."""
    tables = Tables(spark, data_dir)
    return {table: collect_multiset(tables[table]) for table in UPDATED_COLUMNS}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return each file's modification time, to verify that a job did not modify a directory."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].to_pylist() == [
            None if value is None else pytest.approx(value, rel=1e-9)
            for value in expected[name].to_pylist()
        ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]
