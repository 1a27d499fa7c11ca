"""Hamming-distance self-join on 64-bit values, using a covering code to generate join keys.

Anchors are the codewords of a covering code. Each value is bucketed by its nearest anchor, which is
within the covering radius. If two values are within the threshold of each other, each is within
radius plus threshold of the other's anchor. Each value therefore probes all anchors within that
distance and is compared with the values in their buckets (Afrati et al., "Fuzzy Joins Using
MapReduce", 2012).

A code with fewer anchors needs fewer probes but produces larger buckets, so the code is selected by
the number of values. Values in buckets that are still oversized are joined with each other under
the finest code instead, whose bucket size is capped by construction. Either way, the work per value
is bounded. A fixed-size bitmap filters out probes of empty buckets before the shuffle, although
false positives may pass.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bitmap_construct_agg, col, expr, lit

from tagtally.llm.batches import sizes_to_offsets, concat_ranges, ship_package
from tagtally.operators.joins import join_parent, shuffle_tasks
from tagtally.sources.files import materialize

MAX_BUCKET_SIZE = 1024
# Above this average bucket size, comparisons cost more than the extra probes of a finer code.
TARGET_BUCKET_SIZE = 32

# Each additional bit multiplies the number of probes by 4 to 15.
MAX_HAMMING_DISTANCE = 3

_BATCH_SIZE = 256
# The bucket bitmap is 2 MB, one bit per coarse anchor. Spark builds it in 4 KB pages.
_SLOTS, _SLOTS_PER_PAGE = 1 << 24, 1 << 15


class CoveringCode(NamedTuple):
    """A direct sum of copies of a perfect cyclic code in the low bits. Higher bits are ignored."""

    length: int
    generator: int
    field_radius: int
    fields: int

    @property
    def radius(self) -> int:
        return self.fields * self.field_radius

    @property
    def anchors(self) -> int:
        return 1 << self.fields * (self.length - self._check_bits)

    def slots(self, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's index in the bucket bitmap by XOR-folding its data bits to fit."""
        data_bits = np.zeros(len(anchors), np.int64)
        for _, field in self._split(anchors):
            data_bits = (
                data_bits << self.length - self._check_bits | field >> self._check_bits
            )
        return (data_bits ^ data_bits // _SLOTS) % _SLOTS

    def homes(self, values: np.ndarray) -> np.ndarray:
        """Return the nearest anchor for each value."""
        errors, bounds = _error_patterns(self, self.field_radius)
        anchors = np.zeros(len(values), np.int64)
        for shift, field in self._split(values):
            anchors |= (field ^ errors[bounds[self.syndromes(field), 0]]) << shift
        return anchors

    def within(
        self, values: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (value indices, anchors) for all anchors within ``max_distance`` of each value."""
        errors, bounds = _error_patterns(self, max_distance)
        value_indices = np.arange(len(values))
        anchors = np.zeros(len(values), np.int64)
        bit_budget = np.full(len(values), max_distance)
        for shift, field in self._split(values):
            syndromes = self.syndromes(field)[value_indices]
            starts = bounds[syndromes, 0]
            counts = bounds[syndromes, bit_budget + 1] - starts
            flips = errors[concat_ranges(starts, counts)]
            value_indices = np.repeat(value_indices, counts)
            anchors = (
                np.repeat(anchors, counts) | (field[value_indices] ^ flips) << shift
            )
            bit_budget = np.repeat(bit_budget, counts) - np.bitwise_count(flips)
        return value_indices, anchors

    def syndromes(self, fields: np.ndarray) -> np.ndarray:
        """Return each field's remainder modulo the generator polynomial (0 for codewords)."""
        degree = self._check_bits
        for bit in range(self.length - 1, degree - 1, -1):
            fields = fields ^ (fields >> bit & 1) * (self.generator << (bit - degree))
        return fields

    @property
    def _check_bits(self) -> int:
        return self.generator.bit_length() - 1

    def _split(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for shift in range(0, self.fields * self.length, self.length):
            yield shift, values >> shift & ((1 << self.length) - 1)


# Two Golay codes: 2^24 anchors, radius 6, and on average 78 probes for a threshold of 2.
COARSE_CODE = CoveringCode(
    length=23, generator=0b110001110101, field_radius=3, fields=2
)
# Three Hamming codes: 2^33 anchors, radius 3, and 338 probes.
MEDIUM_CODE = CoveringCode(length=15, generator=0b10011, field_radius=1, fields=3)
# One long Hamming code: 2^57 anchors, radius 1, 652 probes, and at most 128 values per bucket.
FINE_CODE = CoveringCode(length=63, generator=0b1000011, field_radius=1, fields=1)


def select_code(n_values: int) -> CoveringCode:
    """Return the coarsest code whose average bucket size is at most ``TARGET_BUCKET_SIZE``."""
    eligible = (
        x
        for x in (COARSE_CODE, MEDIUM_CODE)
        if n_values <= TARGET_BUCKET_SIZE * x.anchors
    )
    return next(eligible, FINE_CODE)


@cache
def _error_patterns(
    code: CoveringCode, most_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a field's error patterns up to weight ``most_bits``, sorted by syndrome, then weight.

    Patterns with syndrome s and weight below w are ``patterns[bounds[s, 0]:bounds[s, w]]``.
    """
    levels = [np.zeros(1, np.int64)]
    for _ in range(most_bits):
        prev = levels[-1]
        levels.append(
            np.hstack([prev[prev < 1 << bit] | 1 << bit for bit in range(code.length)])
        )
    patterns = np.hstack(levels)
    width = most_bits + 2
    n_syndromes = 1 << (code.generator.bit_length() - 1)
    keys = code.syndromes(patterns) * width + np.bitwise_count(patterns)
    bounds = sizes_to_offsets(np.bincount(keys, minlength=n_syndromes * width))[:-1]
    return patterns[np.argsort(keys.astype(np.uint16), kind="stable")], bounds.reshape(
        -1, width
    )


def find_close_pairs(
    values: DataFrame,
    threshold: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    code: CoveringCode | None = None,
) -> DataFrame:
    """Find all pairs of the distinct longs in ``value`` within Hamming distance ``threshold``.

    Each pair is returned once, as ``lesser`` and ``greater``. ``values`` is read several times, so
    it should be materialized. ``max_bucket_size`` and ``code`` affect execution, never the result.
    """
    if not 0 <= threshold <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"the threshold must be from 0 to {MAX_HAMMING_DISTANCE} bits")
    ship_package(values.sparkSession)
    code = code or select_code(values.count())
    bucketed = _assign_buckets(values, code)
    hot_keys = bucketed.groupBy("anchor").count().filter(col("count") > max_bucket_size)
    hot_keys = materialize(hot_keys.select("anchor", lit(True).alias("crowded")))
    if hot_keys.isEmpty():
        return _join_close_pairs(
            bucketed, bucketed.withColumn("crowded", lit(False)), code, threshold
        )

    bucketed = materialize(
        join_parent(bucketed, hot_keys, "anchor", "left").fillna(False)
    )
    skewed = bucketed.filter("crowded").select("value", lit(False).alias("crowded"))
    coarse_pairs = _join_close_pairs(
        bucketed.filter("NOT crowded"), bucketed, code, threshold
    )
    return coarse_pairs.unionByName(
        _join_close_pairs(
            _assign_buckets(skewed, FINE_CODE), skewed, FINE_CODE, threshold
        )
    )


def _assign_buckets(values: DataFrame, code: CoveringCode) -> DataFrame:
    @arrow_udf("anchor long, slot long")
    def find_bucket(batch: pa.Array) -> pa.Array:
        anchors = code.homes(batch.to_numpy())
        return pa.StructArray.from_arrays(
            [anchors, code.slots(anchors)], ["anchor", "slot"]
        )

    return materialize(
        values.select("value", find_bucket("value").alias("at")).select("value", "at.*")
    )


def _build_bucket_bitmap(bucketed: DataFrame) -> np.ndarray:
    pages = bucketed.groupBy(expr(f"slot div {_SLOTS_PER_PAGE}")).agg(
        bitmap_construct_agg(bucketed.slot % _SLOTS_PER_PAGE)
    )
    bitmap = np.zeros((_SLOTS // _SLOTS_PER_PAGE, _SLOTS_PER_PAGE // 8), np.uint8)
    for page_index, bits in pages.collect():
        bitmap[page_index] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _join_close_pairs(
    bucketed: DataFrame, probe_values: DataFrame, code: CoveringCode, threshold: int
) -> DataFrame:
    """Join probe values to bucketed values within Hamming distance ``threshold``.

    Probe values flagged as ``crowded`` must not appear in ``bucketed``.
    """
    bitmap = bucketed.sparkSession.sparkContext.broadcast(
        _build_bucket_bitmap(bucketed)
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                chunk = batch.slice(start, _BATCH_SIZE)
                value_indices, anchors = code.within(
                    chunk["value"].to_numpy(), code.radius + threshold
                )
                slots = code.slots(anchors)
                hits = np.flatnonzero(bitmap.value[slots >> 3] >> (slots & 7) & 1)
                yield chunk.take(value_indices[hits]).append_column(
                    "anchor", pa.array(anchors[hits])
                )

    probes = (
        probe_values.select("value", "crowded")
        .repartition(shuffle_tasks(probe_values), "value")
        .mapInArrow(generate_probes, "value long, crowded boolean, anchor long")
    )
    # Spark can't estimate the number of probes and must not broadcast them. Both join inputs come
    # directly from a shuffle, so Spark can split a skewed anchor across several tasks.
    return (
        probes.hint("merge")
        .join(bucketed.selectExpr("anchor", "value AS host"), "anchor")
        .filter(f"(crowded OR value < host) AND bit_count(value ^ host) <= {threshold}")
        .selectExpr("least(value, host) AS lesser", "greatest(value, host) AS greater")
    )
