"""Test the iterative pooling and connected components operators against sequential references."""

from collections import Counter
from fractions import Fraction
from itertools import groupby, pairwise
from random import Random

import pytest

from tagtally.operators import linkage, proposals
from tagtally.plans.monitoring import linked_scope_groups
from tagtally.sources.tables import Tables
from tests.support import collect_multiset, stratum, write_tables


def count_calls(monkeypatch, module, func_name: str) -> list:
    calls, original = [], getattr(module, func_name)
    monkeypatch.setattr(
        module, func_name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def group_sequentially(strata: list[dict], target_rate: Fraction) -> Counter:
    def sum_counts(group):
        return [
            sum(s[name] or 0 for s in group)
            for name in ("catch_count", "tag_checked_count")
        ]

    def meets_target(group):
        catch, sample = sum_counts(group)
        return sample > 0 and sample >= target_rate * catch

    expected = Counter()
    sorted_strata = sorted(
        strata, key=lambda s: (s["run_year"], s["time_period_number"], s["id"])
    )
    for _, series in groupby(sorted_strata, key=lambda s: s["run_year"]):
        groups = [[]]
        for row in series:
            groups[-1].append(row)
            if meets_target(groups[-1]):
                groups.append([])
        if len(groups) > 1:
            groups[-2:] = [groups[-2] + groups[-1]]
        for group in groups:
            summary = (
                group[0]["id"],
                len(group),
                *sum_counts(group),
                meets_target(group),
            )
            expected.update((row["id"], *summary) for row in group)
    return expected


def random_series(catch_counts: list, sample_counts: list) -> list[dict]:
    choice = Random(7).choice
    return [
        stratum(
            f"s{n}",
            run_year=choice([2018, 2018, 2019, choice(range(1900, 1930))]),
            expansion_location_code=None,
            time_period_number=choice(range(5)),
            catch_count=choice(catch_counts),
            tag_checked_count=choice(sample_counts),
        )
        for n in range(900)
    ]


def test_long_series_converges_in_two_passes(shuffling_spark, tmp_path, monkeypatch):
    strata = random_series([None, 0, 5, 10, 20, 60], [None, 0, 1, 2, 4, 15])
    next_guesses_calls = count_calls(monkeypatch, proposals, "_next_guesses")
    strata_df = Tables(shuffling_spark, write_tables(tmp_path, expansion=strata)).strata
    proposed = proposals.propose_pools(strata_df, Fraction(1, 5), piece_size=16)
    assert collect_multiset(proposed) == group_sequentially(strata, Fraction(1, 5))
    assert len(next_guesses_calls) == 3


def test_long_series_with_negative_counts_matches_reference(spark, tmp_path):
    strata = random_series([-9, -1, -1, 0, 3, 20], [-2, 0, 0, 0, 1, 7])
    strata_df = Tables(spark, write_tables(tmp_path, expansion=strata)).strata
    proposed = proposals.propose_pools(strata_df, Fraction(3, 10), piece_size=16)
    assert collect_multiset(proposed) == group_sequentially(strata, Fraction(3, 10))


def test_long_scope_chains_converge_in_few_iterations(spark, tmp_path, monkeypatch):
    years = Random(1).sample(range(1000, 1400), 400)
    chains = [years[:300], years[300:399], years[399:]]
    strata = [stratum("alone", run_year=years[399])] + [
        stratum(f"{pool}:{year}", f"pool{pool}", run_year=year)
        for chain in chains
        for pool in pairwise(chain)
        for year in pool
    ]
    large_star_calls = count_calls(monkeypatch, linkage, "_large_star")
    groups = linked_scope_groups(spark, write_tables(tmp_path, expansion=strata))
    assert collect_multiset(groups, "run_year", "group_year", "group_size") == Counter(
        (year, min(chain), len(chain)) for chain in chains for year in chain
    )
    assert len(large_star_calls) <= 12


@pytest.mark.parametrize("hub", [0, 30, 59])
def test_star_graph_forms_one_component_regardless_of_hub_id(shuffling_spark, hub):
    edges = shuffling_spark.range(60).selectExpr(
        f"greatest(id, {hub}) AS node", f"least(id, {hub}) AS parent"
    )
    assert collect_multiset(linkage.connected_components(edges)) == Counter(
        (n, 0) for n in range(1, 60)
    )
