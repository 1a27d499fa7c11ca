"""Synthetic edge-case tables that satisfy only the guaranteed constraints of the real data.

Values are drawn from small sets so that duplicate keys, ties, nulls, negative counts, orphaned
foreign keys and totals that sum to zero are all common. Keys are skewed: a third of the rows in
each table share one parent.
"""

from datetime import date
from random import Random

from tests.support import LOOKUP_ROWS, utc

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "back\\slash\\",
    "\\N",
    "two\nlines\r\nor\rthree",
    "\ttab\x00nul",
    "鮭 4°C 🐟",
    '"',
]


def generate_edge_case_tables(seed: int, num_strata: int = 400) -> dict[str, list]:
    choice = Random(seed).choice

    def sample_skewed_id(ids: list[str]) -> str:
        return choice([ids[0], choice(ids), choice([*ids, "nowhere"])])

    stratum_ids = [f"s{n}" for n in range(num_strata)]
    pool_ids = [f"p{n}" for n in range(num_strata // 8)]
    tag_ids = [f"t{n}" for n in range(num_strata * 3 // 2)]
    mark_ids = [row[0] for row in LOOKUP_ROWS["mark_lut"]]
    counts = [None, -2, -1, 0, 0, 1, 1, 2, 3, 16]
    sizes = [None, -1, 0, 1, 4, 8, 16, 20, 25, 100, 101]
    quantities = [None, "0.000", "0.500", "1.000", "1.062", "1.500", "2.000"]
    # Cover both sides of a UTC year boundary, where the wrong time zone changes the year.
    entry_times = [
        utc(2018, 12, 31, 23, 59, 59, 999999),
        utc(2019, 1, 1),
        utc(2022, 1, 1),
    ]

    def make_stratum(stratum_id: str) -> dict:
        run_year = choice([2017, 2018, 2018, 2019, 2020])
        pool_id = choice([None, sample_skewed_id(pool_ids)])
        pooled_indicator = choice([pool_id is not None] * 9 + [None])
        if run_year == 2019:
            pooled_indicator = choice([pooled_indicator] * 6 + [True, False])
        return {
            "id": stratum_id,
            "pooled_expansion_id": pool_id,
            "pooled_data_indicator": pooled_indicator,
            "run_year": run_year,
            "fishery_id": choice(
                ["bay"] * 5 + ["old-bay", "strait", "strait", "nowhere"]
            ),
            "species_id": choice(["chinook"] * 6 + ["coho", "coho", "nowhere"]),
            "category_code": choice([1, 1, 1, 1, 2, 2, 3, 5, None]),
            "expansion_location_code": choice(["DOCK"] * 4 + [" dock", "", None]),
            "time_period_type_code": choice([1, 1, 1, 1, 2, None]),
            "time_period_number": choice([1, 2, 3, 4, 9, None]),
            "sample_agency_code": choice(["A", "a", None]),
            "selective_fishery_type_code": choice(["S", "N", None]),
            "catch_count": choice([*sizes, 3_000_000]),
            "catch_coefficient_of_variation_qty": choice([None, "0.25"]),
            "tag_checked_count": choice(sizes),
            "snout_count": choice(counts),
            "awareness_qty": choice([None, None, None, "0.000", "0.500", "1.000"]),
            "expansion_factor_qty": choice(
                [None, "-1.00", "0.00", "0.50", "5.00", "9999.00"]
            ),
            "sample_pst_datetime": choice([None, *entry_times]),
            "comment_txt": choice(EDGE_CASE_STRINGS),
        }

    def make_fish() -> dict:
        return {
            "recovery_id": choice(
                [0, choice(range(num_strata * 4)), choice(range(num_strata * 4))]
            ),
            "expansion_id": choice([sample_skewed_id(stratum_ids)] * 30 + [None]),
            "result_type_code": choice([1, 1, 1, 1, 2, 3, 4, 5, 7, 8, 9, 99, None]),
            "external_mark_id": choice([*mark_ids, "nowhere", None]),
            "tag_code": choice(
                [None, "", "a", "A", "A ", "～", "🐟", *map(str, range(12))]
            ),
            "fork_length_cm": choice([None, 60, 600]),
            "recovery_date": choice(
                [None, date(2018, 10, 2), date(2018, 12, 30), date(2030, 1, 7)]
            ),
            "create_datetime": choice(entry_times),
            "comment_txt": choice(EDGE_CASE_STRINGS),
        }

    def make_adjustments(id_prefix: str, parent_ids: list[str]) -> list[tuple]:
        return [
            (
                f"{id_prefix}{n}",
                sample_skewed_id(parent_ids),
                choice([2, 3, 3, 4, 8, 8]),
                choice(quantities),
            )
            for n in range(3 * len(parent_ids))
        ]

    tables = {
        "expansion": [make_stratum(stratum_id) for stratum_id in stratum_ids],
        "recovery_fish": [make_fish() for _ in range(num_strata * 6)],
        "expansion_result": [
            (
                sample_skewed_id(stratum_ids),
                choice([1, 1, 2, 3, 4, 5, 8, 9, 99]),
                choice(counts),
            )
            for _ in range(num_strata * 4)
        ],
        "checked_tag": [
            (tag_id, sample_skewed_id(stratum_ids), choice([1, 1, 1, 2, 3]))
            for tag_id in tag_ids
        ],
        "checked_mark": [
            (
                f"m{n}",
                sample_skewed_id(tag_ids),
                choice(range(6)),
                choice(counts),
                choice(entry_times),
                "clerk",
            )
            for n in range(num_strata * 4)
        ],
        "pooled_expansion": [
            (
                pool_id,
                choice([None, 1]),
                choice([None, 9]),
                choice(sizes),
                choice([None, "0.10"]),
                choice(sizes),
            )
            for pool_id in pool_ids[:-1]
        ],
        "expansion_adjustment": make_adjustments("a", stratum_ids),
        "pooled_adjustment": make_adjustments("b", pool_ids),
    }

    def make_history_record() -> dict:
        return {
            "checked_mark_id": sample_skewed_id(
                [f"m{n}" for n in range(0, num_strata * 5, 7)]
            ),
            "checked_tag_id": choice([None, sample_skewed_id(tag_ids)]),
            "adipose_clip_status_code": choice([None, 1, 2]),
            "fish_count": choice([None, -1, 3]),
            "create_datetime": choice([None, *entry_times]),
            "create_history_datetime": choice(entry_times),
        }

    def to_numeric_id(string_id: str | None) -> int | None:
        return string_id and (-1 if string_id == "nowhere" else int(string_id[1:]))

    return tables | {
        "checked_mark_history": [make_history_record() for _ in range(num_strata * 3)],
        "sport_expansion": [
            row
            | {key: to_numeric_id(row[key]) for key in ("id", "pooled_expansion_id")}
            for row in tables["expansion"]
        ],
        # Some counts are large enough that their adjustments overflow the column type.
        "sport_result": [
            (to_numeric_id(stratum_id), code, choice([count] * 15 + [123_456]))
            for stratum_id, code, count in tables["expansion_result"]
        ],
        "sport_adjustment": [
            (to_numeric_id(adjustment_id), to_numeric_id(stratum_id), *rest)
            for adjustment_id, stratum_id, *rest in make_adjustments("c", stratum_ids)
        ],
    }
