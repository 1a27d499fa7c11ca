"""Propagate trust and distrust scores over the host link graph.

Trust is personalized PageRank seeded with the trusted hosts, and flows along outgoing links
(Gyöngyi et al., "Combating Web Spam with TrustRank", 2004). Distrust is seeded with the blocked
hosts and runs on the reversed graph, so a host is penalized for its outgoing links, not its
incoming ones (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, expr, lit

from tagtally.operators.joins import join_parent, shuffle_tasks
from tagtally.sources.files import materialize, create_scratch_dir, write_parquet

DAMPING = 0.85
TOLERANCE = 1e-6

# Approximate links per adjacency list bucket ("fan"). Bucketing spreads a hub's links across tasks.
FAN_LINKS = 4096

_NODE = ["trusted", "host"]


def propagate_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute each host's ``trust`` and ``distrust`` to within ``tolerance`` of the exact values.

    ``edges`` link a ``host`` to a ``target``. They are deduplicated, and self-loops and edges with
    a null endpoint are dropped. ``seeds`` has a ``host`` and a boolean ``trusted`` column. Each seed
    starts with a score of 1. In each iteration, a host multiplies the mass it just received by
    ``damping`` and splits it evenly among its neighbors. Its final score is the total mass received.
    This is PageRank scaled by a constant, so thresholds are independent of graph size.

    Iteration stops once the residual mass could add less than ``tolerance`` to the sum of all
    scores. Hosts not reached by then are omitted from the result.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must be from 0 to below 1, and the tolerance above 0"
        )
    adjacency, hubs = _build_adjacency_lists(edges, damping)
    # Each iteration shuffles only the frontier. Lost cached partitions are reread from storage.
    adjacency = adjacency.repartition(
        shuffle_tasks(adjacency), *_NODE, "fan"
    ).sortWithinPartitions(*_NODE, "fan")
    adjacency.persist(StorageLevel.DISK_ONLY)

    scratch_dir = create_scratch_dir(edges.sparkSession)
    frontier = seeds.select(*_NODE).dropna().distinct().withColumn("score", lit(1.0))
    for step in count():
        observation = Observation()
        observed = frontier.observe(
            observation, expr("coalesce(sum(score), 0) AS mass")
        )
        frontier = write_parquet(observed, scratch_dir / f"step={step}")
        if observation.get["mass"] * damping / (1 - damping) < tolerance:
            break
        frontier = (
            frontier.join(hubs, _NODE, "left")
            .withColumn("fan", expr("explode(sequence(0, coalesce(fans, 1) - 1))"))
            .join(adjacency, [*_NODE, "fan"])
            .selectExpr("trusted", "explode(targets) AS host", "score * share AS score")
            .groupBy(*_NODE)
            .agg(F.sum("score").alias("score"))
        )
    adjacency.unpersist()

    # Round so that floating-point summation order does not decide ties.
    return (
        edges.sparkSession.read.schema(frontier.schema)
        .parquet(scratch_dir.path)
        .groupBy("host")
        .agg(
            expr("round(sum(if(trusted, score, 0)), 9) AS trust"),
            expr("round(sum(if(trusted, 0, score)), 9) AS distrust"),
        )
    )


def _build_adjacency_lists(
    edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return the bucketed adjacency lists and the hubs that span multiple buckets.

    Each bucket (``fan``) has its ``targets`` and their edge weight (``share``). Each hub has its
    bucket count (``fans``).
    """
    bidirectional_edges = materialize(
        edges.select("host", "target")
        .filter("host <> target")
        .distinct()
        .selectExpr(
            "stack(2, true, host, target, false, target, host) AS (trusted, host, target)"
        )
    )
    degrees = bidirectional_edges.groupBy(*_NODE).agg(
        (damping / F.count("*")).alias("share"),
        ceil(F.count("*") / FAN_LINKS).alias("fans"),
    )
    adjacency = materialize(
        join_parent(bidirectional_edges, degrees, _NODE)
        .groupBy(*_NODE, expr("pmod(xxhash64(target), fans) AS fan"), "share", "fans")
        .agg(collect_list("target").alias("targets"))
    )
    return adjacency.drop("fans"), materialize(
        adjacency.filter("fans > 1").select(*_NODE, "fans").distinct()
    )
