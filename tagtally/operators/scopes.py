"""Filter strata and their related rows to the scopes of a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tagtally.codes import ADJUSTED_CATEGORIES, SAMPLED_CATCH, Scope
from tagtally.operators.joins import join_code_list, join_parent
from tagtally.sources.schemas import POOL_JOIN_KEYS, with_run_year


def with_scope_codes(
    df: DataFrame, fishery_lut: DataFrame, species_lut: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``fishery_code`` and ``species_code``, and flag ids found in the lookup tables."""
    for name, lookup in (("fishery", fishery_lut), ("species", species_lut)):
        codes = lookup.selectExpr(
            f"id AS {name}_id", f"code AS {name}_code", f"true AS {name}_known"
        )
        df = join_code_list(df, codes, f"{name}_id", how)
    return df


def filter_by_scopes(
    expansion: DataFrame,
    fishery_lut: DataFrame,
    species_lut: DataFrame,
    scopes: Sequence[Scope],
) -> DataFrame:
    """Return the rows of ``expansion`` in any of the given scopes. Codes must match exactly."""
    scope_keys = [lit([str(part) for part in scope]) for scope in scopes]
    year_filtered = expansion.filter(
        col("run_year").isin({scope.run_year for scope in scopes})
    )
    return (
        with_scope_codes(year_filtered, fishery_lut, species_lut)
        .filter(
            expr("array(string(run_year), fishery_code, species_code)").isin(scope_keys)
        )
        .select(*expansion.columns)
    )


def candidates(
    strata: DataFrame, fishery_lut: DataFrame, species_lut: DataFrame
) -> DataFrame:
    """Return the strata to adjust, with their adjustment level and factor eligibility."""
    eligible = strata.filter(f"category_code IN {ADJUSTED_CATEGORIES}")
    return with_scope_codes(eligible, fishery_lut, species_lut).selectExpr(
        "expansion_id",
        "run_year",
        "fishery_code",
        "species_code",
        "category_code",
        "pooled_expansion_id",
        "catch_count",
        "tag_checked_count",
        "if(pooled_expansion_id IS NULL, 'stratum', 'pool') AS adjustment_level",
        f"category_code = {SAMPLED_CATCH} AS factor_candidate",
    )


def get_referenced_pool_ids(expansion: DataFrame) -> DataFrame:
    """Return the distinct pool ids these strata reference, whether or not the pools exist."""
    return expansion.selectExpr("pooled_expansion_id AS id").dropna().distinct()


def semi_join_parents(df: DataFrame, foreign_key: str, parents: DataFrame) -> DataFrame:
    """Return the rows whose ``foreign_key`` matches an ``id`` in ``parents``."""
    return join_parent(
        df, parents.selectExpr(f"id AS {foreign_key}"), foreign_key, "left_semi"
    )


def anti_join_parents(df: DataFrame, foreign_key: str, parents: DataFrame) -> DataFrame:
    """Return the rows with no matching parent, the complement of ``semi_join_parents``."""
    return join_parent(
        df, parents.selectExpr(f"id AS {foreign_key}"), foreign_key, "left_anti"
    )


def with_partition_year(table: str, df: DataFrame, expansion: DataFrame) -> DataFrame:
    """Add the ``run_year`` of each row's stratum, or the earliest run year of its pool.

    The year is null if ``expansion`` has no matching stratum. Marks must include ``expansion_id``.
    """
    columns = with_run_year(table).names
    if table == "expansion":
        return df.select(*columns)
    if join_key := POOL_JOIN_KEYS.get(table):
        pools = expansion.groupBy(col("pooled_expansion_id").alias(join_key))
        years = pools.agg(F.min("run_year").alias("run_year"))
    else:
        join_key = "expansion_id"
        years = expansion.selectExpr("id AS expansion_id", "run_year")
    projected = df.select(*dict.fromkeys([*columns[:-1], join_key]))
    return join_parent(projected, years, join_key, "left").select(*columns)
