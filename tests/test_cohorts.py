"""Test cohort reconstruction against hand-computed results."""

import pytest

from tagtally.plans.estimates import cohort_reconstruction
from tests.support import collect_multiset, fish, rows, stratum, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    def make_stratum(
        stratum_id: str, year: int, factor: str | None, fishery: str = "bay"
    ) -> dict:
        return stratum(
            stratum_id, run_year=year, expansion_factor_qty=factor, fishery_id=fishery
        )

    return write_tables(
        tmp_path_factory.mktemp("cohorts"),
        expansion=[
            make_stratum("young", 2015, "5.00"),
            make_stratum("unlisted", 2015, "6.00", "no-such-fishery"),
            make_stratum("jacks", 2016, "4.00", "strait"),
            make_stratum("old", 2018, "1.00"),
            make_stratum("spawners", 2018, "1.50", "strait"),
            make_stratum("unexpanded", 2019, None),
            make_stratum("negative", 2019, "-2.00"),
        ],
        recovery_fish=[
            *(
                row
                for stratum_id in ("young", "spawners")
                for row in fish(stratum_id, copies=2)
            ),
            *(
                fish(stratum_id)[0]
                for stratum_id in ("unlisted", "jacks", "old", "unexpanded", "negative")
            ),
            *fish("old", result_type=7),
            *fish("old", tag_code=""),
            *fish("young", tag_code="ab0001"),
        ],
    )


def test_back_calculates_cohort_size_across_missing_years(spark, data_dir):
    assert collect_multiset(
        cohort_reconstruction(spark, data_dir, 0.5, ["11"])
    ) == rows(
        ("AB0001", 2018, "1.00", "3.00", 0.0, 4.0, 0.25, 1.0),
        ("AB0001", 2016, "0.00", "4.00", 16.0, 20.0, 0.0, 0.2),
        ("AB0001", 2015, "16.00", "0.00", 40.0, 56.0, 16 / 56, 0.0),
        ("ab0001", 2015, "5.00", "0.00", 0.0, 5.0, 1.0, None),
    )


@pytest.mark.parametrize("survival", [0, -0.1, 1.2])
def test_rejects_out_of_range_survival_rate(spark, data_dir, survival):
    with pytest.raises(ValueError):
        cohort_reconstruction(spark, data_dir, survival)
