"""Merkle trees stored as append-only logs in postorder, with each node after its last child.

This layout needs no pointers: a node's position is derived from the sizes of the preceding complete
subtrees. Each builder processes an aligned block of leaves that forms its own subtree, so it writes
one *segment* of the log independently of other builders. The block roots are the inputs to the next
*tier* of builders, which write the few nodes between segments.

A parent's digest is the SHA-256 of its children's concatenated lowercase hex digests. Digests are
stored in the same format, so computing a parent or a proof needs no conversion.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_insert,
    array_join,
    array_remove,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    get,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tagtally.llm.columns import let, named_struct
from tagtally.operators.joins import join_parent, prefilter
from tagtally.sources.files import Location, materialize, write_parquet

# One entry per level, from the leaf up: the node's index among its siblings, and their digests.
PROOF_TYPE = "array<struct<place: int, siblings: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and the number of levels each builder computes."""

    arity: int = 8
    builder_levels: int = 3

    def __post_init__(self):
        if self.arity < 2 or not 2 <= self.block_size <= 1 << 12:
            raise ValueError(
                "a node has at least 2 children, and a builder 2 to 4096 inputs"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.builder_levels

    def tiers(self, n_leaves: int) -> int:
        """Return the number of builder tiers needed for a tree with ``n_leaves`` leaves."""
        return (
            1
            if n_leaves <= self.block_size
            else 1 + self.tiers(-(-n_leaves // self.block_size))
        )

    def position(self, level: Column | int, last_leaf: Column, height: int) -> Column:
        """Return the log position of the node at ``level`` whose subtree ends at ``last_leaf``.

        ``height`` is an upper bound on the tree's height. Each base-``arity`` digit of the leaf's
        index counts the preceding full subtrees of one size. The nodes that the leaf completes come
        immediately after it, one per level.
        """
        preceding_sizes = (
            _div(last_leaf, self.arity**exponent)
            % self.arity
            * self._full_size(exponent)
            for exponent in range(height)
        )
        return sum(preceding_sizes, start=lit(0)) + level

    def _full_size(self, height: int) -> int:
        return (self.arity ** (height + 1) - 1) // (self.arity - 1)


class Log:
    """Persisted logs for any number of trees, stored as one segment table per tier."""

    def __init__(self, tiers: Sequence[DataFrame], shape: TreeShape):
        self.tiers, self.shape = tiers, shape

    @classmethod
    def write(cls, leaves: DataFrame, folder: Location, shape: TreeShape) -> "Log":
        """Build and write trees from leaves with ``tree``, ``index``, ``total`` and ``digest``."""
        tiers, inputs = [], leaves
        for tier in range(shape.tiers(leaves.agg(F.max("total")).first()[0] or 0)):
            tiers.append(
                write_parquet(
                    _build_segments(inputs, shape), folder / f"tier-{tier:02d}"
                )
            )
            inputs = _filter_non_root_segments(tiers[-1]).selectExpr(
                "tree",
                "block AS index",
                f"(total - 1) div {shape.block_size} + 1 AS total",
                "root AS digest",
            )
        return cls(tiers, shape)

    @classmethod
    def read(cls, folder: Location, shape: TreeShape) -> "Log":
        paths = [(folder / name).path for name in folder.names("tier-*")]
        return cls([folder.spark.read.parquet(path) for path in paths], shape)

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``."""
        segments = reduce(DataFrame.union, self.tiers)
        return segments.filter("size = total").selectExpr("tree", "root AS digest")

    def unshared(self, leaves: DataFrame, other: "Log") -> DataFrame:
        """Return the leaves whose block has no identical block at that position in ``other``."""
        join_keys = ["tree", "block", "size", "root"]
        left, right = (log.tiers[0].select(*join_keys) for log in (self, other))
        changed_blocks = materialize(
            left.join(right, join_keys, "left_anti").select("tree", "block")
        )
        keyed_leaves = leaves.withColumn(
            "block", _div(col("index"), self.shape.block_size)
        )
        return keyed_leaves.join(changed_blocks, ["tree", "block"], "left_semi").select(
            *leaves.columns
        )

    def nodes(self) -> DataFrame:
        """Return the ``tree``, ``position``, ``level`` and ``digest`` of every node."""
        shape, tier_nodes = self.shape, []
        height = shape.builder_levels * len(self.tiers)
        leaf_counts = (
            self.tiers[0].filter("block = 0").selectExpr("tree", "total AS n_leaves")
        )
        for tier, segments in enumerate(self.tiers):
            # Higher tiers skip level 0 because the tier below already wrote those nodes.
            levels = sequence(lit(min(tier, 1)), col("height"))
            span = F.pow(shape.arity, "own_level").cast("long")
            last_input = least(col("first") + span, col("size")) - 1
            cumulative_inputs = col("block") * shape.block_size + last_input + 1
            last_leaf = (
                least(cumulative_inputs * shape.block_size**tier, col("n_leaves")) - 1
            )
            level = col("own_level") + tier * shape.builder_levels
            tier_nodes.append(
                join_parent(segments, leaf_counts, "tree")
                .withColumn("own_level", explode(levels))
                .withColumn("first", explode(sequence(lit(0), col("size") - 1, span)))
                .select(
                    "tree",
                    shape.position(level, last_leaf, height).alias("position"),
                    level.alias("level"),
                    self._node(col("own_level"), last_input).alias("digest"),
                )
            )
        return reduce(DataFrame.union, tier_nodes)

    def with_proofs(self, targets: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add the ``proof`` for each row's leaf, keyed by ``tree`` and ``index``, or null if absent.

        ``root_proofs`` has one row per ``tree``, with the ``proof`` that continues from its root.
        Its other columns are also propagated to the result. All leaves in a block share the proof
        above it, so that part is looked up once per segment, from the highest tier down.
        """
        inherited_cols = root_proofs.drop("tree").columns
        targets = targets.withColumn("block", _div(col("index"), self.shape.block_size))
        parents = None
        for segments in reversed(
            [prefilter(self.tiers[0], targets, "block"), *self.tiers[1:]]
        ):
            segment_proofs = segments.filter("size = total").join(root_proofs, "tree")
            if parents is not None:
                inputs = _filter_non_root_segments(segments).select(
                    "tree",
                    col("block").alias("index"),
                    _div(col("block"), self.shape.block_size).alias("block"),
                    struct("*").alias("segment"),
                )
                extended = self._extend(inputs.join(parents, ["tree", "block"]))
                segment_proofs = segment_proofs.unionByName(
                    extended.select("segment.*", *inherited_cols)
                )
            parents = segment_proofs.select(
                "tree", "block", "size", "height", "nodes", *inherited_cols
            )
            # Never broadcast segments: they are much larger in memory than Spark estimates.
            parents = parents.hint("merge")
        rows = targets.select("tree", "block", "index", struct("*").alias("row"))
        leaf_proofs = self._extend(
            join_parent(rows, parents, ["tree", "block"], "left")
        )
        return leaf_proofs.select("row.*", *inherited_cols).drop("block")

    def _extend(self, joined: DataFrame) -> DataFrame:
        """Prepend the steps from each input to its segment root to that root's ``proof``."""
        arity = self.shape.arity
        offset = col("index") % self.shape.block_size

        def build_step(level: int) -> Column:
            span = arity**level
            node_index = _div(offset, span)
            start = node_index - node_index % arity
            indices = sequence(
                start, least(start + arity - 1, _div(col("size") - 1, span))
            )

            def get_sibling_digest(sibling_index: Column) -> Column:
                last_input = least((sibling_index + 1) * span, col("size")) - 1
                return let(last_input, lambda last: self._node(level, last))

            siblings = transform(array_remove(indices, node_index), get_sibling_digest)
            return named_struct(
                place=(node_index % arity).cast("int"), siblings=siblings
            )

        steps = F.slice(
            array(*map(build_step, range(self.shape.builder_levels))), 1, col("height")
        )
        return joined.withColumn("proof", concat(steps, "proof"))

    def _node(self, level: Column | int, last_input: Column) -> Column:
        position = self.shape.position(level, last_input, self.shape.builder_levels)
        return get("nodes", position.cast("int"))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root digest from a leaf and its inclusion proof, without reading the tree."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(
            array_join(array_insert(step.siblings, step.place + 1, digest), ""), 256
        )

    return aggregate(proof, leaf, hash_parent)


def _build_segments(inputs: DataFrame, shape: TreeShape) -> DataFrame:
    """Build one row per block with its ``size``, ``height``, postorder ``nodes`` and ``root``."""

    def merge_subtrees(subtrees: Column) -> Column:
        children = transform(subtrees, lambda log: element_at(log, -1))
        return array_append(flatten(subtrees), sha2(array_join(children, ""), 256))

    def build_next_level(logs: Column, _: Column) -> Column:
        starts = sequence(lit(1), size(logs), lit(shape.arity))
        sibling_groups = transform(
            starts, lambda start: F.slice(logs, start, shape.arity)
        )
        return transform(sibling_groups, merge_subtrees)

    # A tree's last block has the same height as the others, even if it is only partially filled.
    spans = lit([shape.arity**level for level in range(shape.builder_levels)])
    levels = F.filter(spans, lambda span: span < col("total"))
    logs = transform("inputs.digest", lambda digest: array(digest))
    return (
        inputs.withColumn("block", _div(col("index"), shape.block_size))
        .repartition("tree", "block")
        .groupBy("tree", "block", "total")
        .agg(sort_array(collect_list(struct("index", "digest"))).alias("inputs"))
        .select(
            "tree",
            "block",
            "total",
            size("inputs").cast("long").alias("size"),
            size(levels).alias("height"),
            aggregate(levels, logs, build_next_level)[0].alias("nodes"),
        )
        .withColumn("root", element_at("nodes", -1))
    )


def _filter_non_root_segments(segments: DataFrame) -> DataFrame:
    """Return the segments that do not contain their tree's root."""
    return segments.filter("size < total")


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
