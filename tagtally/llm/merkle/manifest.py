"""Build a Merkle commitment to a dataset and verify copies against it row by row.

Each row is a leaf. The leaves of each group, such as a language, form a tree ordered by ``doc_id``.
The roots of those trees, the *subroots*, form a top-level tree ordered by group. A manifest is a
folder with this layout::

    manifest.json   the root digest and the parameters used to compute it
    leaves/         each row's id, digest and index in its group's tree
    subroots/       each group's digest and index
    group_log/      the nodes of the per-group trees
    top_log/        the nodes of the top-level tree

Rows are hashed map-side, so only ids and digests are shuffled. Skewed groups and any number of
groups are supported.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)

from tagtally.llm.columns import named_struct
from tagtally.llm.merkle.log import PROOF_TYPE, Log, TreeShape, compute_root_from_proof
from tagtally.llm.ordering import with_group_index
from tagtally.operators.joins import join_parent
from tagtally.sources.files import (
    Location,
    materialize,
    create_scratch_dir,
    write_parquet,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_FILE = "manifest.json"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's hex SHA-256, encoding each field as ``<bytes>:<text>``, or ``-`` if null."""
    texts = (col(name).cast("string") for name in fields)
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def write_manifest(
    docs: DataFrame,
    output_dir: str | None = None,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    shape: TreeShape = TreeShape(),
) -> "Manifest":
    """Atomically write a manifest of ``docs`` to a new folder and return it.

    Every row becomes a leaf, including duplicates. Texts are hashed in full regardless of length,
    and null and empty texts hash differently. Groups are sorted by the UTF-8 bytes of their names.
    The null group and null ids sort first, and rows with the same id are sorted by digest, so the
    result is independent of input order and partitioning. Columns not in ``fields`` are ignored. The
    root is None for empty input. Without ``output_dir``, the manifest is temporary and lasts until
    the application ends.
    """
    if not {"doc_id", group_by} <= set(fields):
        raise ValueError(
            "a leaf must cover the id and the group that it is filed under"
        )
    spark = docs.sparkSession
    folder = (
        Location(spark, output_dir)
        if output_dir
        else create_scratch_dir(spark) / "manifest"
    )
    if folder.exists():
        raise FileExistsError(folder.path)

    # Struct fields compare null-safely, so the null group joins like any other.
    tree = named_struct(group=col(group_by).cast("string"))
    hashed = docs.select(tree.alias("tree"), "doc_id", _digest(fields))
    with folder.staged() as staging:
        leaves = with_group_index(materialize(hashed), "tree", ["doc_id", "digest"])
        group_log = Log.write(
            write_parquet(leaves, staging / "leaves"), staging / "group_log", shape
        )
        subroots = group_log.roots().selectExpr(
            "0 AS tree", "tree AS subtree", "digest"
        )
        subroots = write_parquet(
            with_group_index(subroots, "tree", ["subtree"]), staging / "subroots"
        )
        top_log = Log.write(subroots, staging / "top_log", shape)
        root = top_log.roots().agg(F.max("digest")).first()[0]
        summary = {
            "root": root,
            "fields": fields,
            "group_by": group_by,
            "shape": asdict(shape),
        }
        (staging / _SUMMARY_FILE).write_json(summary)
    return Manifest(spark, folder.path)


class Manifest:
    """A stored manifest. ``root`` is the digest to publish; all digests are hexadecimal.

    Anyone who can tamper with a copy of the data can also write a matching manifest. Pass
    ``published_root`` when opening a manifest that came with the data; a mismatched root raises
    ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, manifest_dir: str, published_root: str | None = None
    ):
        folder = Location(spark, manifest_dir)
        summary = (folder / _SUMMARY_FILE).read_json()
        if published_root not in (None, summary["root"]):
            raise ValueError(
                f"{folder.path} has the root {summary['root']}, not {published_root}"
            )
        self.root: str | None = summary["root"]
        self.fields: list[str] = summary["fields"]
        self._leaves = spark.read.parquet((folder / "leaves").path)
        self._subroots = spark.read.parquet((folder / "subroots").path)
        self._groups = Log.read(folder / "group_log", TreeShape(**summary["shape"]))
        self._top = Log.read(folder / "top_log", TreeShape(**summary["shape"]))

    def subroots(self) -> DataFrame:
        """Return each ``group`` and its ``subroot``. Equal subroots mean the group is unchanged."""
        return self._subroots.select("subtree.group", col("digest").alias("subroot"))

    def log(self) -> DataFrame:
        """Return each node's ``group``, ``position`` in the group log, ``level`` and ``digest``."""
        return self._groups.nodes().select("tree.group", "position", "level", "digest")

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot`` and ``proof`` for ``ids``, or for all leaves.

        Use ``compute_root_from_proof`` to recompute the root from a leaf and its proof.
        """
        leaves = self._leaves
        if ids is not None:
            keys = ids.select(_id_key()).distinct()
            leaves = join_parent(leaves.select("*", _id_key()), keys, "id", "left_semi")
            leaves = materialize(leaves)
        return self._with_proofs(leaves).selectExpr(
            "doc_id", "digest AS leaf", "subroot", "proof"
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify each row of a copy of the dataset against the root.

        Returns the ``proofs`` columns for the row's expected leaf, the ``folded_root`` computed from
        that proof and the row's actual digest, and a ``verified`` flag. The expected leaf is the
        first with the same digest, falling back to the first with the same id; null is a valid id.
        Rows with an unknown id get nulls and fail verification. Each input row produces one output
        row, including duplicates, and empty input returns no rows. Unhashed columns are ignored.
        """
        hashed = materialize(docs.select(_id_key(), _digest(self.fields)))
        first_leaf = F.min(struct("tree", "index", "digest"))
        by_digest = self._leaves.groupBy("digest").agg(first_leaf.alias("equal"))
        by_id = self._leaves.groupBy(_id_key()).agg(first_leaf.alias("namesake"))
        matched = join_parent(
            join_parent(hashed, by_digest, "digest", "left"),
            by_id,
            "id",
            "left",
            scan=hashed,
        )
        expected_leaves = materialize(
            matched.selectExpr(
                "id", "digest", "coalesce(equal, namesake) AS entry"
            ).selectExpr("id.doc_id", "digest AS found", "entry.*")
        )
        return (
            self._with_proofs(expected_leaves)
            .select(
                "doc_id",
                col("digest").alias("leaf"),
                "subroot",
                "proof",
                compute_root_from_proof("found", "proof").alias("folded_root"),
            )
            .withColumn(
                "verified", (col("folded_root") == lit(self.root)).eqNullSafe(True)
            )
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for leaves whose rows were deleted or changed in ``docs``."""
        digests = docs.select(_digest(self.fields)).distinct()
        unmatched = join_parent(
            self._leaves.select("doc_id", "digest"), digests, "digest", "left_anti"
        )
        return unmatched.select("doc_id", col("digest").alias("leaf"))

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each ``doc_id`` that changed since a previous release, using only the manifests.

        ``added`` and ``removed`` are row counts. An edited row counts once in each, and duplicates
        are counted individually. Null is a valid id. Blocks with an unchanged root are skipped, so
        edits and appends shuffle only the affected blocks. An insertion shifts the rest of its group.
        """
        if self.fields != previous.fields:
            raise ValueError("the leaves of the two manifests cover different fields")
        current_leaves, previous_leaves = (
            manifest._groups.unshared(manifest._leaves, other._groups).withColumn(
                "sign", lit(sign)
            )
            for manifest, other, sign in ((self, previous, 1), (previous, self, -1))
        )
        return (
            current_leaves.unionByName(previous_leaves)
            .groupBy("doc_id", "digest")
            .agg(expr("sum(sign) AS surplus"))
            .filter("surplus <> 0")
            .groupBy("doc_id")
            .agg(
                expr("sum(greatest(surplus, 0)) AS added"),
                expr("sum(greatest(-surplus, 0)) AS removed"),
            )
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        root_proofs = self._top.roots().select(
            "tree", array().cast(PROOF_TYPE).alias("proof")
        )
        subroot_proofs = self._top.with_proofs(self._subroots, root_proofs).select(
            col("subtree").alias("tree"), col("digest").alias("subroot"), "proof"
        )
        return self._groups.with_proofs(leaves, materialize(subroot_proofs))


def _digest(fields: Sequence[str]) -> Column:
    return leaf_digest(fields).alias("digest")


def _id_key() -> Column:
    return struct("doc_id").alias("id")
