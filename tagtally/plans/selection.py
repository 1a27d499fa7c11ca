"""Select the strata for a partial run and extract their related rows from the stored tables."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from tagtally.codes import SCOPE, Scope
from tagtally.operators.adjustments import POOL, STRATUM
from tagtally.operators.audits import find_stale_scopes
from tagtally.operators.joins import join_ids, join_parent, prefilter, shuffle_if_large
from tagtally.operators.linkage import with_linked_scopes
from tagtally.operators.results import stratum_totals
from tagtally.operators.scopes import (
    filter_by_scopes,
    get_referenced_pool_ids,
    anti_join_parents,
    semi_join_parents,
)
from tagtally.session import run_concurrently
from tagtally.sources.files import materialize
from tagtally.sources.outputs import JobOutput
from tagtally.sources.schemas import POOL_JOIN_KEYS, UPDATED_COLUMNS
from tagtally.sources.tables import Tables, as_strata
from tagtally.sources.year_tables import build_year_filter, collect_run_years

DEFAULT_SCOPES = (Scope(run_year=2018, fishery_code="45", species_code="1"),)


@dataclass(frozen=True)
class Selection:
    """A named filter on ``expansion`` and the lookup tables that it reads.

    If ``may_be_broad`` is set, ledgers may also contain unselected rows with the ``keep`` action.
    """

    name: str
    choose: Callable[[Tables], DataFrame]
    reads: tuple[str, ...] = ()
    may_be_broad: bool = False


def build_scope_selection(scopes: Sequence[Scope] | None) -> Selection | None:
    """Build a selection of the strata in the given scopes. None means all strata."""
    if scopes is None:
        return None
    unique_scopes = sorted({Scope(*scope) for scope in scopes})
    lookups = ("fishery_lut", "species_lut")

    def select_strata(tables: Tables) -> DataFrame:
        return filter_by_scopes(
            tables["expansion"], *(tables[name] for name in lookups), unique_scopes
        )

    return Selection(json.dumps(unique_scopes), select_strata, lookups)


def _select_stale_strata(tables: Tables) -> DataFrame:
    stale_scopes = find_stale_scopes(
        tables.strata, tables["recovery_fish"], tables["expansion_result"]
    )
    scopes_to_refresh = materialize(with_linked_scopes(stale_scopes, tables.strata))
    return join_parent(tables["expansion"], scopes_to_refresh, SCOPE, "left_semi")


# Scopes with stale counts, plus all scopes that share pools with them.
STALE_SCOPES = Selection("stale scopes", _select_stale_strata, may_be_broad=True)


class TableSubset:
    """The rows of ``target_tables`` that belong to the selected strata and their pools.

    The rows are materialized once, so every merge in the run works on small tables. Reads of
    year-partitioned tables are pruned to the years of those strata. A pool can span other years,
    which are looked up in the pool index. Without an index, all partitions are scanned for pools
    and the rows that reference them.

    If a ``may_be_broad`` selection covers most strata, splitting a table costs more than merging
    it. The tables in ``whole`` are then merged in full: only the selected strata are counted, and
    a merge leaves rows without a matching count unchanged.
    """

    def __init__(
        self,
        output: JobOutput,
        selection: Selection,
        target_tables: Sequence[str],
        stratum_columns: Sequence[str] = (),
    ):
        self._output = output
        self._tables = output.tables
        columns = dict.fromkeys(stratum_columns or self._tables["expansion"].columns)
        self._strata = output.step(
            "selected_expansion",
            lambda: selection.choose(self._tables).select(*columns),
        )
        self._pools = get_referenced_pool_ids(self._strata)
        self.inside = {"expansion": self._strata}
        self._owners = {"expansion": ("id", self._strata)}
        self.whole = self._not_worth_cutting() if selection.may_be_broad else set()

        def copy_tags_and_marks() -> None:
            if "checked_tag" in target_tables:
                self._copy("checked_tag", "expansion_id", self._strata)
                self._copy("checked_mark", "checked_tag_id", self.inside["checked_tag"])

        # The first task returns the unselected strata that share a pool with selected ones.
        self.outside_members, *_ = run_concurrently(
            output.spark,
            partial(output.step, "outside_members", self._find_outside_members),
            copy_tags_and_marks,
            partial(self._copy, "expansion_result", "expansion_id", self._strata),
            partial(self._copy, STRATUM.table, STRATUM.key, self._strata),
            *(
                partial(self._copy, table, join_key, self._pools)
                for table, join_key in POOL_JOIN_KEYS.items()
            ),
        )

    @cached_property
    def years(self) -> list[int | None]:
        """The run years of the selected strata."""
        return collect_run_years(self._strata)

    def fish(self) -> DataFrame:
        """Return the selected strata's ``recovery_fish`` rows. Other rows may also be included."""
        fish = self._near("recovery_fish")
        return (
            fish
            if self.whole
            else prefilter(fish, as_strata(self._strata), "expansion_id")
        )

    def selected(self, table: str, ledger: DataFrame) -> DataFrame:
        """Filter a child table's ledger to the rows of the selected strata or pools."""
        if table not in self.whole:
            return ledger
        selected_ids = as_strata(self._strata).select("expansion_id")
        return join_ids(ledger, selected_ids, "expansion_id", "left_semi")

    def outside(self, table: str, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` outside the selection, which the run must not modify."""
        return anti_join_parents(df, *self._owners[table])

    def strata_filing(self, table: str) -> DataFrame:
        """Return the strata that determine the year partitions of a table's selected rows."""
        strata = self._strata.select("id", POOL.key, "run_year")
        return (
            strata.union(self.outside_members.select(*strata.columns))
            if table in POOL_JOIN_KEYS
            else strata
        )

    def years_touched(self, table: str) -> list[int | None]:
        """Return the year partitions that hold a table's selected rows before or after the run."""
        before_df = self.inside[table]
        after_df = self.strata_filing(table)
        return collect_run_years(
            before_df.select("run_year").union(after_df.select("run_year"))
        )

    def outside_member_totals(self) -> DataFrame:
        """Compute ``stratum_totals`` for ``outside_members`` from their stored results.

        They contribute to a pool's adjustments, but their category is set to null so they do not
        trigger any.
        """

        def compute_totals() -> DataFrame:
            members = self.outside_members.selectExpr("*", "int(NULL) AS category_code")
            results = semi_join_parents(
                self._near("expansion_result", members), "expansion_id", members
            )
            return stratum_totals(as_strata(members), results)

        return self._output.step("outside_totals", compute_totals)

    @cached_property
    def _pool_years(self) -> list[int | None] | None:
        """The years spanned by the selected strata's pools, if available from the pool index."""
        index = self._tables.pool_index
        return index.years_of(self._strata) if index else None

    def _not_worth_cutting(self) -> set[str]:
        """Return the tables to merge in full.

        These are ``expansion`` and its child tables, provided that most strata are selected and
        partition pruning is not possible.
        """
        tables = UPDATED_COLUMNS.keys() - POOL_JOIN_KEYS.keys()
        if any(map(self._tables.by_year, tables)):
            return set()
        return (
            tables
            if 2 * self._strata.count() > self._tables["expansion"].count()
            else set()
        )

    def _find_outside_members(self) -> DataFrame:
        expansion = self._tables["expansion"]
        memberships = expansion.select(
            "id", POOL.key, "pooled_data_indicator", "run_year"
        )
        if self._pool_years is not None:
            memberships = memberships.filter(build_year_filter(self._pool_years))
        selected_ids = shuffle_if_large(
            self._strata.dropna(subset=POOL.key).select("id")
        )
        return semi_join_parents(memberships, POOL.key, self._pools).join(
            selected_ids, "id", "left_anti"
        )

    def _near(self, table: str, strata: DataFrame | None = None) -> DataFrame:
        """Read a table, pruned where possible to the partitions for the selection or ``strata``."""
        if not (partitioned_table := self._tables.by_year(table)):
            return self._tables[table]
        if table not in POOL_JOIN_KEYS:
            return self._tables.of_years(
                table, self.years if strata is None else collect_run_years(strata)
            )
        if self._pool_years is None or not self._tables.is_filed_as_now(table):
            return partitioned_table.read()
        return partitioned_table.read().filter(build_year_filter(self._pool_years))

    def _copy(self, table: str, join_key: str, parents: DataFrame) -> None:
        if table in self.whole:
            self.inside[table] = self._tables[table]
            return
        self._owners[table] = (join_key, parents)
        self.inside[table] = self._output.step(
            f"selected_{table}",
            lambda: semi_join_parents(self._near(table), join_key, parents),
        )
