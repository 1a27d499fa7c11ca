"""Connected components of scopes that share pools, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from tagtally.codes import SCOPE
from tagtally.operators.joins import join_parent
from tagtally.sources.files import IterativeMaterializer, materialize


def find_scope_groups(strata: DataFrame) -> DataFrame:
    """Return each scope with the root (minimum scope) and size of its connected component."""
    scope_pools = materialize(
        strata.select(*SCOPE, "pooled_expansion_id")
        .distinct()
        .select(struct(*SCOPE).alias("node"), "pooled_expansion_id")
    )
    members = scope_pools.filter("pooled_expansion_id IS NOT NULL")
    # Link each pool's scopes to its minimum scope to avoid generating all pairwise edges.
    shared_pools = (
        members.groupBy("pooled_expansion_id")
        .agg(expr("min(node) AS parent"), expr("count(*) AS scopes"))
        .filter("scopes > 1")
    )
    roots = connected_components(
        join_parent(members, shared_pools, "pooled_expansion_id")
    )
    sizes = roots.groupBy("parent").agg(expr("count(*) + 1 AS group_size"))
    components = join_parent(roots, sizes, "parent").unionByName(
        sizes.withColumn("node", col("parent"))
    )
    return (
        scope_pools.select("node")
        .distinct()
        .join(components, "node", "left")
        .withColumn("root", coalesce("parent", "node"))
        .selectExpr(
            "node.*",
            "root.run_year AS group_year",
            "root.fishery_id AS group_fishery_id",
            "root.species_id AS group_species_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def with_linked_scopes(scopes: DataFrame, strata: DataFrame) -> DataFrame:
    """Expand ``scopes`` to all scopes in the same connected components."""
    group_keys = ["group_year", "group_fishery_id", "group_species_id"]
    groups = materialize(find_scope_groups(strata))
    matched_groups = (
        groups.join(scopes, list(SCOPE), "left_semi").select(*group_keys).distinct()
    )
    return join_parent(groups, matched_groups, group_keys, "left_semi").select(*SCOPE)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node, as ``parent``; roots have no row.

    Each edge must satisfy ``parent <= node``. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which shorten long
    chains geometrically and never collect all of a node's neighbours in one task.
    """
    materializer = IterativeMaterializer()
    edges = materializer.advance(_clean_edges(edges))
    while not _is_star_forest(edges):
        edges = materializer.advance(
            _small_star(materializer.advance(_large_star(edges)))
        )
    return edges


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "parent").filter("node <> parent").distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(parent) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_parent(edges, min_parents, "parent", "left")
    return _clean_edges(joined.selectExpr("node", "coalesce(least, parent) AS parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    joined = join_parent(edges, _get_min_parents(edges), "node")
    return _clean_edges(
        joined.selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edges."""
    return (
        edges.selectExpr("stack(2, node, true, parent, false) AS (node, is_child)")
        .groupBy("node")
        .agg(expr("bool_or(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
