"""Tests for the helpers shared by all vectorised operators."""

import operator
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tagtally.llm.batches import MemoizedFunction, slice_by_size, split_words
from tagtally.llm.columns import WORD, prefix_scan

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("ab é\t\n\x0b\x1c\xa0🐟")))
def test_split_words_matches_word_regex(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.values[a:b].to_pylist() for a, b in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall(WORD, text) for text in texts]


def test_slice_by_size_respects_limit_and_covers_all_items():
    slices = slice_by_size(np.array([4, 4, 0, 30, 0, 9, 2]), 10)
    assert [(s.start, s.stop) for s in slices] == [(0, 3), (3, 4), (4, 6), (6, 7)]


def test_memoized_function_bounds_cache_and_retains_frequent_keys():
    computed = []

    def compute_lengths(values):
        computed.extend(values.to_pylist())
        return pc.utf8_length(values)

    memoized = MemoizedFunction(compute_lengths, capacity_bytes=400)
    for start in range(0, 500, 50):
        batch = ["the"] * 9 + [str(number) for number in range(start, start + 50)]
        assert memoized(pa.array(batch)).to_pylist() == list(map(len, batch))
    memoized(pa.array([str(number) for number in range(500)]))
    assert computed.count("the") == 1 and len(computed) > 900


def test_prefix_scan_computes_running_totals_for_any_length(spark):
    arrays = spark.range(20).selectExpr("slice(sequence(1, 20), 1, id) AS numbers")
    for numbers, totals in arrays.select(
        "*", prefix_scan(col("numbers"), operator.add)
    ).collect():
        assert totals == list(accumulate(numbers))
