"""Test that the CLI validates arguments and passes them to the jobs."""

import pytest

from tagtally.cli import build_parser, main
from tagtally.sources.tables import Tables
from tests.support import collect_multiset, fish, rows, stratum, utc, write_tables


def test_cli_runs_scoped_expansion(spark, tmp_path, capsys):
    strata = [stratum("a"), stratum("b", run_year=2019), stratum("c", run_year=2020)]
    data_dir = write_tables(tmp_path / "in", expansion=strata, recovery_fish=fish("a"))
    main(
        f"""expansion_run_scoped --data {data_dir} --output {tmp_path}/out --save {tmp_path}/rows
        --scope 2018:45:1 --scope 2019:45:1 --run-time 2024-05-01T02:00+02:00 --run-user kim
        """.split()
    )
    saved = spark.read.parquet(f"{tmp_path}/rows")
    assert collect_multiset(saved, "expansion_id", "expansion_factor_qty") == rows(
        ("a", "5.00"), ("b", "5.00")
    )
    (mark,) = Tables(spark, f"{tmp_path}/out")["checked_mark"].toArrow().to_pylist()
    assert (mark["create_datetime"], mark["create_user"]) == (utc(2024, 5, 1), "kim")
    assert "expansion_factor_qty" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "result_sync --data in",
        "expansion_run --data in --output out --run-user kim",
        "expansion_run_scoped --data in --output out --run-time 2024-01-01 --run-user kim",
        "stratum_scope --data in --scope 2018:45",
    ],
)
def test_rejects_missing_or_malformed_arguments(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())
