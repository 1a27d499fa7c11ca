"""Assign blocks from multiple sources to shards, emulating a global shuffle without running one.

Each tree node holds a shard range and the number of blocks allocated to it from each source. The
left child takes a multivariate hypergeometric sample of those blocks and the right child takes the
rest, so every source quota is met exactly and shard sizes differ by at most one block (Sanders et
al., "Efficient Parallel Random Sampling", 2018). All randomness comes from hashing the seed and the
node's position in the tree, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from tagtally.llm.columns import let, named_struct
from tagtally.operators.joins import shuffle_tasks

# Tree levels between repartitions. A task expands each node into at most 2 ** levels nodes.
_LEVELS_PER_STAGE = 3
_PERMUTATION_ROUNDS = 48
# Appending to an array copies it, so each node samples its sources in batches of this size.
_SOURCE_BATCH_SIZE = 128


def assign_blocks_to_shards(
    quotas_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in ``[0, quota)`` for each ``source_number``."""
    shares_df = split_quotas(quotas_df, n_shards, seed)
    slots = sequence("first", col("first") + col("blocks") - 1)
    key = xxhash64(lit(seed), "source_number")
    return (
        shares_df.withColumn("slot", explode(slots))
        .withColumn("block", permute(col("slot"), col("quota"), key))
        .select("source_number", "block", "shard")
    )


def split_quotas(quotas_df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Return the number of ``blocks`` and the ``first`` slot for each source in each ``shard``.

    A source's slots cover ``[0, quota)``, and each slot belongs to exactly one shard.
    """
    root_share = expr("struct(source_number, quota, 0L AS first, quota AS blocks)")
    nodes_df = quotas_df.agg(
        sort_array(collect_list(root_share)).alias("shares")
    ).select(lit(0).alias("low"), lit(n_shards).alias("high"), "shares")
    children = inline(_bisect_shard_range(col("low"), col("high"), col("shares"), seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.select(children).filter("low < high")
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                min(1 << level, shuffle_tasks(nodes_df)), "low"
            )
    return nodes_df.selectExpr("low AS shard", "inline(shares)").filter("blocks > 0")


def _bisect_shard_range(low: Column, high: Column, shares: Column, seed: int) -> Column:
    middle = shiftright(low + high, 1)

    def sample_source(acc: Column, share: Column) -> Column:
        key = xxhash64(lit(seed), low, high, share.source_number)
        return let(
            sample_hypergeometric(acc.population, share.blocks, acc.draws, key),
            lambda count: named_struct(
                population=acc.population - share.blocks,
                draws=acc.draws - count,
                counts=array_append(acc.counts, count),
            ),
        )

    def sample_batch(acc: Column, start: Column) -> Column:
        batch = F.slice(shares, start, _SOURCE_BATCH_SIZE)
        sampled = aggregate(batch, acc.withField("counts", empty_counts), sample_source)
        return let(
            sampled, lambda x: x.withField("counts", concat(acc.counts, x.counts))
        )

    def make_node(start: Column, end: Column, node_shares: Column) -> Column:
        return named_struct(
            low=start,
            high=end,
            shares=F.filter(node_shares, lambda share: share.blocks > 0),
        )

    def split_node(counts: Column) -> Column:
        left = zip_with(
            shares, counts, lambda share, count: share.withField("blocks", count)
        )
        right = zip_with(
            shares,
            counts,
            lambda share, count: share.withField(
                "first", share.first + count
            ).withField("blocks", share.blocks - count),
        )
        return array(make_node(low, middle, left), make_node(middle, high, right))

    empty_counts = array().cast("array<long>")
    total_blocks = aggregate(
        shares, lit(0).cast("long"), lambda acc, share: acc + share.blocks
    )
    draws = call_function("div", total_blocks * (middle - low), high - low)
    batch_starts = sequence(
        lit(1), greatest(F.size(shares), lit(1)), lit(_SOURCE_BATCH_SIZE)
    )
    initial_state = named_struct(
        population=total_blocks, draws=draws, counts=empty_counts
    )
    return let(aggregate(batch_starts, initial_state, sample_batch).counts, split_node)


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, seeded by ``key``.

    Uses single-pass weighted reservoir sampling over the possible counts. This needs only the ratio
    of adjacent probabilities, which can't overflow. By Hoeffding's bound, counts outside the
    scanned range have a probability below 1e-17.
    """
    mean = successes / greatest(population, lit(1)) * draws
    max_deviation = 4.5 * sqrt(least(successes, draws))
    min_count = greatest(
        lit(0), successes + draws - population, floor(mean - max_deviation)
    )
    max_count = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(acc: Column, count: Column) -> Column:
        ratio = (successes - count + 1) / count * (draws - count + 1)
        odds = acc.share * ratio / (population - successes - draws + count)
        uniform = shiftrightunsigned(xxhash64(key, count), 11) / float(1 << 53)
        return let(
            odds / (1 + odds),
            lambda accept_prob: named_struct(
                share=accept_prob,
                choice=when(uniform < accept_prob, count).otherwise(acc.choice),
            ),
        )

    initial_state = named_struct(share=lit(1.0), choice=min_count)
    sampled = aggregate(
        sequence(min_count + 1, max_count), initial_state, update_reservoir
    ).choice
    return when(min_count < max_count, sampled).otherwise(min_count)


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of ``[0, size)``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(_PERMUTATION_ROUNDS)), index, swap_or_not)
