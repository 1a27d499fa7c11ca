"""Tests for Merkle manifests against sequentially built reference trees, using synthetic rows."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, expr

from tagtally.llm.merkle.log import TreeShape, compute_root_from_proof
from tagtally.llm.merkle.manifest import Manifest, write_manifest
from tagtally.llm.ordering import with_group_index
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_multiset, rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# With nine leaves per builder, these groups cover one, two and three tiers, both full and partial.
SHAPE = TreeShape(arity=3, builder_levels=2)
GROUP_SIZES = {
    None: 10,
    "": 1,
    "a": 82,
    "b": 9,
    "c": 2,
    "d": 28,
    "e": 3,
    "z": 1,
    "￿": 4,
    "😀": 1,
}


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree_levels(nodes: list[str]) -> list[list[str]]:
    if len(nodes) == 1:
        return [nodes]
    starts = range(0, len(nodes), SHAPE.arity)
    return [
        nodes,
        *build_tree_levels(
            [digest(*nodes[start : start + SHAPE.arity]) for start in starts]
        ),
    ]


def siblings(tree: list[list[str]], index: int) -> list[str]:
    sibling_hashes = []
    for nodes in tree:
        first = index - index % SHAPE.arity
        sibling_hashes += nodes[first:index] + nodes[index + 1 : first + SHAPE.arity]
        index //= SHAPE.arity
    return sibling_hashes


def traverse_postorder(
    tree: list[list[str]], level: int, index: int = 0
) -> list[tuple[int, str]]:
    children = range(len(tree[level - 1]) if level else 0)[index * SHAPE.arity :][
        : SHAPE.arity
    ]
    descendants = [
        node
        for child in children
        for node in traverse_postorder(tree, level - 1, child)
    ]
    return [*descendants, (level, tree[level][index])]


def corpus() -> list[tuple]:
    rng = Random(3)
    choice = rng.choice
    groups = [name for name, size in GROUP_SIZES.items() for _ in range(size)]
    texts = [None, "", "-", "Ünï 1:x", "long " * 50_000]
    random_rows = [
        (doc_id, choice(["web", None]), group, choice([7, None]), choice(texts))
        for doc_id, group in zip(rng.sample(range(-50, 500), len(groups)), groups)
    ]
    edge_cases = [
        (None, None, "odd", None, None),
        *((900, "web", "odd", 1, text) for text in "xy"),
    ]
    return random_rows + edge_cases + [(901, "web", "odd", 1, "copy")] * 20


ROWS = corpus()


@pytest.fixture(scope="module")
def forest() -> dict:
    """Map each group, in sorted order, to its sorted rows and Merkle tree levels."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf(row),
        )

    groups = {
        name: list(group)
        for name, group in groupby(sorted(ROWS, key=sort_key), lambda row: row[2])
    }
    return {
        name: (group_rows, build_tree_levels(list(map(leaf, group_rows))))
        for name, group_rows in groups.items()
    }


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory) -> Manifest:
    manifest_dir = str(tmp_path_factory.mktemp("release") / "manifest")
    docs = with_conflicting_columns(table(spark, SCHEMA, ROWS))
    docs = docs.selectExpr("*", "1 AS tree", "2 AS index")
    write_manifest(docs, manifest_dir, shape=SHAPE)
    with pytest.raises(FileExistsError):
        write_manifest(docs, manifest_dir)
    return Manifest(spark, manifest_dir)


def test_roots_and_proofs_match_reference_trees(manifest, forest):
    top_tree = build_tree_levels([tree[-1][0] for _, tree in forest.values()])
    assert manifest.root == top_tree[-1][0]
    assert collect_multiset(manifest.subroots()) == rows(*zip(forest, top_tree[0]))
    proofs = manifest.proofs().select(
        "doc_id",
        "leaf",
        "subroot",
        expr("array_join(flatten(proof.siblings), '') AS path"),
        compute_root_from_proof("leaf", "proof").alias("folded"),
    )
    assert collect_multiset(proofs) == rows(
        *(
            (
                row[0],
                leaf(row),
                top_tree[0][g],
                "".join(siblings(tree, i) + siblings(top_tree, g)),
                *top_tree[-1],
            )
            for g, (group_rows, tree) in enumerate(forest.values())
            for i, row in enumerate(group_rows)
        )
    )


def test_distributed_log_matches_sequential_postorder_log(manifest, forest):
    assert collect_multiset(manifest.log()) == rows(
        *(
            (name, position, *node)
            for name, (_, tree) in forest.items()
            for position, node in enumerate(traverse_postorder(tree, len(tree) - 1))
        )
    )


def test_audit_detects_changed_added_and_deleted_rows(spark, manifest):
    changed = (*ROWS[0][:4], "edited")
    moved = (*ROWS[1][:2], "a", *ROWS[1][3:])
    added = (777, "web", "a", 1, "new")
    unchanged = ROWS[3:]
    modified_df = with_conflicting_columns(
        table(spark, SCHEMA, [changed, moved, added, *unchanged])
    )
    assert collect_multiset(
        manifest.audit(modified_df), "doc_id", "leaf", "verified"
    ) == rows(
        *((row[0], leaf(row), False) for row in ROWS[:2]),
        (777, None, False),
        *((row[0], leaf(row), True) for row in unchanged),
    )
    assert collect_multiset(manifest.missing(modified_df)) == rows(
        *((row[0], leaf(row)) for row in ROWS[:3])
    )


def test_manifest_diff_reports_edited_added_and_removed_ids(spark, manifest):
    edited = (*ROWS[40][:4], "edited")
    moved = (*ROWS[1][:2], "new", *ROWS[1][3:])
    removed = (ROWS[40], ROWS[1], ROWS[10], (None, None, "odd", None, None))
    unchanged = [row for row in ROWS[:-2] if row not in removed]
    updated = table(
        spark, SCHEMA, [*unchanged, edited, moved, *[(777, "web", "a", 1, "new")] * 2]
    )
    updated = write_manifest(updated, shape=SHAPE)
    assert collect_multiset(updated.changes_since(manifest)) == rows(
        (edited[0], 1, 1),
        (moved[0], 1, 1),
        (ROWS[10][0], 0, 1),
        (None, 0, 1),
        (901, 0, 2),
        (777, 2, 0),
    )
    compared_leaves = updated._groups.unshared(
        updated._leaves, manifest._groups
    ).filter("tree.group = 'a'")
    assert compared_leaves.count() <= 2 * SHAPE.block_size
    assert manifest.changes_since(manifest).isEmpty()


def test_manifest_rejects_mismatched_root_or_fields(spark, manifest, tmp_path):
    manifest_dir = str(tmp_path / "manifest")
    root = write_manifest(
        table(spark, SCHEMA, ROWS[:1]), manifest_dir, ["doc_id", "lang"]
    ).root
    with pytest.raises(ValueError, match="has the root"):
        Manifest(spark, manifest_dir, published_root=manifest.root)
    with pytest.raises(ValueError, match="different fields"):
        Manifest(spark, manifest_dir, published_root=root).changes_since(manifest)


def test_proofs_can_be_filtered_by_id(spark, manifest):
    proofs = manifest.proofs(
        table(spark, "doc_id long", [(900,), (900,), (None,), (12345,)])
    )
    computed_roots = proofs.select(
        "doc_id", compute_root_from_proof("leaf", "proof").alias("root")
    )
    assert collect_multiset(computed_roots) == rows(
        *((doc_id, manifest.root) for doc_id in (900, 900, None))
    )


@pytest.mark.parametrize("size", [0, 1])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark, size):
    docs = table(spark, SCHEMA, ROWS[:1])
    manifest = write_manifest(docs.limit(size))
    assert manifest.root == (leaf(ROWS[0]) if size else None)
    assert collect_multiset(manifest.audit(docs), "verified") == rows((bool(size),))


def test_group_index_distributes_identical_rows_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = session.range(0, 8000, 1, 16).selectExpr(
        "int(id % 10 = 0) AS kind", "0 AS value"
    )
    result = with_group_index(input_df, "kind", ["value"])
    summary = result.groupBy("kind", "total").agg(
        countDistinct("index").alias("indexes"), F.max("index").alias("last")
    )
    assert collect_multiset(summary) == rows((0, 7200, 7200, 7199), (1, 800, 800, 799))
    partition_sizes = (
        session.read.parquet(*result.inputFiles()).groupBy("_stretch").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) <= 2000
