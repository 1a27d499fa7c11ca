"""Mix sources according to target weights, using only built-in Spark functions.

Each source's documents are put in a random order, which is repeated for each epoch and split into
blocks of equal word count. A source's quota is the number of blocks needed to reach its target. A
splitting tree allocates the quotas to the output shards, each shard draws its blocks from a
permutation of them, and the documents are shuffled within each shard.

Documents are never split: each is assigned to the block containing its midpoint. A source's final,
partial epoch contains the documents that ``filling`` selects to meet the target, so repeat counts
within a source differ by at most one.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    least,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tagtally.llm.columns import words
from tagtally.llm.filling import fill_quotas, with_running_totals
from tagtally.llm.ordering import deduplicate_by_key
from tagtally.llm.splitting_tree import assign_blocks_to_shards
from tagtally.operators.joins import join_parent, shuffle_tasks
from tagtally.sources.files import materialize

_log = logging.getLogger(__name__)

# Limited because sources are ranked in a single task and every tree node lists all of them.
MOST_SOURCES = 20_000

# _KEYS identifies a distinct (doc_id, source, text); _ORDER identifies one copy of it.
_KEYS = ["row_hash", "id_hash"]
_ORDER = ["turn", *_KEYS, "copy"]

_COPIES_AT_ONCE = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the composition and shard layout of a mix.

    ``weights`` maps sources to weights, with unlisted sources defaulting to 0. It can also be a
    sequence, which is cycled over the sources in code-point order, nulls last. The word budget is
    ``share`` times the corpus word count. Each source is capped at ``max_epochs`` times its own
    word count, and any shortfall is redistributed to the other sources by weight. The shard count
    is chosen to give about ``shard_words`` words per shard, with a minimum of ``least_shards``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_words: int = 16_000_000
    least_shards: int = 32
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in [*weights, self.share]
        ):
            raise ValueError(
                "a recipe needs weights; they and the share are finite, not negative"
            )
        if (
            min(self.max_epochs, self.block_words, self.shard_words, self.least_shards)
            < 1
        ):
            raise ValueError(
                "epochs, block and shard sizes and the number of shards start at 1"
            )


class MixPlan:
    """A plan for mixing documents by ``source``. Planning does not shuffle the text column.

    A document's size is the word count of its full, untruncated text. Null and empty texts have
    size 0 and are never selected. Null sources and ids are treated as ordinary values. Rows with
    the same id, source and text are duplicates: each is counted, selected and placed independently.
    Other columns have no effect, and empty input produces an empty mix. The result is deterministic
    for the same rows and config, regardless of input order or partitioning.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._docs, self._recipe = docs, config
        size = F.size(words("text")).cast("long").alias("size")
        # Struct equality treats null fields as equal, which makes this a null-safe join key.
        source_key = struct(col("source").cast("string").alias("source")).alias(
            "origin"
        )
        distinct = materialize(
            docs.groupBy("doc_id", source_key, size, *self._keys()).agg(
                expr("count(*) AS copies")
            )
        )
        self._has_copies = not distinct.filter("copies > 1").isEmpty()
        sources = distinct.groupBy("origin").agg(
            expr("sum(size * copies) AS source_size")
        )
        if sources.count() > MOST_SOURCES:
            raise ValueError(
                f"a mix takes at most {MOST_SOURCES} sources; group them first"
            )
        if isinstance(config.weights, Mapping):
            if missing := config.weights.keys() - {
                row.origin.source for row in sources.collect()
            }:
                _log.warning(
                    "the recipe weighs sources that no document has: %s", missing
                )
        self._targets = materialize(_with_targets(sources, config))

        total_blocks = self._targets.agg(F.sum("quota")).first()[0] or 0
        required_shards = math.ceil(
            total_blocks * config.block_words / config.shard_words
        )
        self.shards = max(required_shards, config.least_shards)

        epochs = self._targets.selectExpr(
            "origin",
            "source_number",
            "source_size",
            "target",
            "quota",
            "coalesce(floor(try_divide(target, source_size)), 0) AS whole_epochs",
            "target - whole_epochs * source_size AS wanted",
        )
        self._choice = fill_quotas(self._each_copy(distinct), epochs, _ORDER)

    def targets(self) -> DataFrame:
        """Return ``weight``, ``source_size``, ``target`` and block ``quota`` per ``source``."""
        return self._targets.select(
            "origin.source", "weight", "source_size", "target", "quota"
        )

    def usage(self) -> DataFrame:
        """Return usage statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (in words).
        """
        repeats = self._placements.groupBy(*_ORDER).agg(expr("count(*) AS repeats"))
        return self._choice.join(repeats.hint("merge"), _ORDER, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(repeats, 0) AS taken",
        )

    def documents(self, position_column: str | None = None) -> DataFrame:
        """Return the mixed rows with all their columns, one randomly ordered partition per shard.

        If given, ``position_column`` is added or replaced with a sort key for that order. If
        duplicates differ in their other columns, one representative row is used for all of them.
        """
        keyed = self._docs.select(struct("*").alias("document"), *self._keys())
        if self._has_copies:
            keyed = deduplicate_by_key(keyed, _KEYS, "document")
        sort_hash = shiftrightunsigned(xxhash64(*_ORDER, "epoch"), 24)
        sharded = (
            join_parent(self._placements, keyed, _KEYS)
            .withColumn("place", shiftleft(col("shard").cast("long"), 40) + sort_hash)
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("place", *_KEYS)
        )
        if position_column:
            sharded = sharded.withColumn(
                "document", sharded.document.withField(position_column, sharded.place)
            )
        return sharded.select("document.*")

    def _keys(self) -> list[Column]:
        row_hash = xxhash64(lit(self._recipe.seed), "doc_id", "source", "text")
        id_hash = xxhash64("doc_id", isnull("source"), isnull("text"))
        return [row_hash.alias("row_hash"), id_hash.alias("id_hash")]

    def _each_copy(self, distinct: DataFrame) -> DataFrame:
        """Expand to one row per ``copy`` and add the pseudorandom sort key ``turn``.

        Heavily duplicated rows are expanded in batches across tasks to avoid skew.
        """
        copies = distinct.filter("copies = 1").selectExpr("*", "0L AS copy")
        if self._has_copies:
            batch_starts = expr(f"explode(sequence(0, copies - 1, {_COPIES_AT_ONCE}))")
            copy_ids = expr(
                f"explode(sequence(copy, least(copy + {_COPIES_AT_ONCE}, copies) - 1))"
            )
            batches = distinct.filter("copies > 1").withColumn("copy", batch_starts)
            repartitioned = batches.repartition(shuffle_tasks(distinct), *_KEYS, "copy")
            copies = materialize(
                copies.union(repartitioned.withColumn("copy", copy_ids))
            )
        return copies.drop("copies").withColumn("turn", xxhash64("row_hash", "copy"))

    @cached_property
    def _placements(self) -> DataFrame:
        """The ``shard`` of each selected document per ``epoch``, looked up through its block."""
        nonempty = self._choice.filter("size > 0").selectExpr(
            "*", "if(chosen, size, 0) AS part"
        )
        end_offset = (
            "epoch * source_size + if(epoch < whole_epochs, size_end, part_end)"
        )
        block = f"least(floor(({end_offset} - size / 2) / {self._recipe.block_words}), quota - 1)"
        # Force a sort-merge join: the blocks are generated from a single row, so Spark would
        # underestimate their size and broadcast them.
        block_shards = assign_blocks_to_shards(
            self._targets, self.shards, self._recipe.seed
        ).hint("merge")
        return materialize(
            with_running_totals(nonempty, _ORDER, "part")
            .withColumn("epoch", expr("explode(sequence(0, whole_epochs))"))
            .filter("epoch < whole_epochs OR chosen")
            .withColumn("block", expr(block))
            .join(block_shards, ["source_number", "block"])
            .select(*_ORDER, "epoch", "shard")
        )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add per-source targets by water-filling: ``min(level * weight, cap)`` for a common level.

    Sources reach their caps in order of cap / weight. Assuming that exactly the preceding sources
    are capped gives a lower bound on the level, which is exact for the first uncapped source.
    """
    by_name = Window.orderBy(col("origin.source").asc_nulls_last())
    by_cap_ratio = Window.orderBy(try_divide("cap", "weight"), "source_number")
    preceding_rows = by_cap_ratio.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = by_cap_ratio.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_rows = Window.orderBy(
        try_divide("cap", "weight").desc(), desc("source_number")
    )
    budget = config.share * F.sum("source_size").over(all_rows)
    remaining_budget = budget - coalesce(F.sum("cap").over(preceding_rows), lit(0))
    level = coalesce(F.max("level").over(all_rows), lit(0.0))
    return (
        sources.withColumn("source_number", row_number().over(by_name) - 1)
        .withColumn("weight", _weight(config.weights))
        .withColumn(
            "cap", expr(f"if(weight > 0, {config.max_epochs} * source_size, 0)")
        )
        .withColumn(
            "level", try_divide(remaining_budget, F.sum("weight").over(remaining_rows))
        )
        .withColumn("target", least(level * col("weight"), col("cap")))
        .withColumn("quota", ceil(col("target") / config.block_words))
        .drop("cap", "level")
    )


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_number") % len(weights)
        ]
    source = col("origin.source")
    cases = (
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))
