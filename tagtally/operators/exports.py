"""Export records for the database shared with other agencies."""

from pyspark.sql import DataFrame

from tagtally.codes import SCOPE, TYPE_COLUMNS
from tagtally.operators.counts import with_mark
from tagtally.operators.estimates import IS_DECODED
from tagtally.operators.joins import join_parent
from tagtally.operators.results import stratum_totals
from tagtally.operators.scopes import with_scope_codes


def build_catch_sample_records(
    strata: DataFrame,
    results: DataFrame,
    fishery_lut: DataFrame,
    species_lut: DataFrame,
) -> DataFrame:
    """Build one record per stratum of a known fishery and species, with its stored result counts."""
    key_columns = (
        "run_year",
        "fishery_code",
        "species_code",
        "time_period_number",
        "expansion_location_code",
    )
    count_columns = ("catch_count", "tag_checked_count")
    strata_with_codes = with_scope_codes(strata, fishery_lut, species_lut)
    return stratum_totals(
        strata_with_codes, results, *key_columns, *count_columns, "expansion_factor_qty"
    ).select(
        "expansion_id",
        *key_columns,
        "category_code",
        *count_columns,
        *TYPE_COLUMNS.values(),
        "expansion_factor_qty",
    )


def find_strata_without_codes(
    strata: DataFrame, fishery_lut: DataFrame, species_lut: DataFrame
) -> DataFrame:
    """Return the strata that ``build_catch_sample_records`` excludes, with the reason."""
    return (
        with_scope_codes(strata, fishery_lut, species_lut, "left")
        .filter("fishery_known IS NULL OR species_known IS NULL")
        .selectExpr(
            "expansion_id",
            *SCOPE,
            "if(fishery_known, 'unknown_species', 'unknown_fishery') AS reason",
        )
    )


def build_recovery_records(
    fish: DataFrame,
    strata: DataFrame,
    fishery_lut: DataFrame,
    species_lut: DataFrame,
    mark_lut: DataFrame,
) -> DataFrame:
    """Build one record per decoded fish in a known stratum, with the number of fish it represents."""
    decoded = fish.filter(IS_DECODED).select(
        "recovery_id", "expansion_id", "external_mark_id", "tag_code", "recovery_date"
    )
    # Replace long ids with short codes on both sides before the only shuffle join.
    fish_with_marks = with_mark(decoded, mark_lut).drop(
        "external_mark_id", "clip_status"
    )
    strata_with_codes = with_scope_codes(
        strata, fishery_lut, species_lut, "left"
    ).select(
        "expansion_id",
        "run_year",
        "fishery_code",
        "species_code",
        "expansion_factor_qty",
    )
    return join_parent(
        fish_with_marks, strata_with_codes, "expansion_id", scan=decoded
    ).selectExpr(
        "recovery_id",
        "expansion_id",
        "run_year",
        "fishery_code",
        "species_code",
        "tag_code",
        "mark_code",
        "recovery_date",
        "expansion_factor_qty AS estimated_number",
    )
