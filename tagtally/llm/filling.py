"""Choosing whole documents that add up to a number of words, in built-in functions only.

A source's documents are taken in their random order for as long as they fit. That leaves a gap as
large as the first one that doesn't, so it is passed over and later ones fill up. Documents that are
*small* beside the target can fill any gap closely. Where there are too few of those, the *large*
ones around the cut are chosen by the trimmed subset-sum search of Ibarra and Kim (1975).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    col,
    concat,
    expr,
    floor,
    get,
    greatest,
    lit,
    row_number,
    shiftright,
    sort_array,
    transform,
    when,
)

from tagtally.llm.columns import let, named_struct
from tagtally.operators.joins import join_code_list, shuffle_tasks
from tagtally.sources.files import materialize

# A source that is within this share of its target is near enough, and a document up to it is small.
TOLERANCE = 0.002

# Fewer than half of this many large documents fit into a target. The others are a reserve.
_MAX_LARGE_CANDIDATES = round(2 / TOLERANCE)
# This many large documents before the cut may give way to later ones that fit better.
_MAX_SUBSET_CANDIDATES = 12


def fill_quotas(copies: DataFrame, sources: DataFrame, order: list[str]) -> DataFrame:
    """Add to each document the columns of its source, and whether it is ``chosen``.

    ``copies`` have an ``origin`` and a ``size``, and are told apart and ordered by the columns
    ``order``, the first of which is a hash. ``sources`` have, per origin, a ``target`` and the
    words ``wanted`` of this choice. Both are read several times.
    """
    small = expr(f"if(size <= {TOLERANCE} * target, size, 0)")
    sized = join_code_list(copies, sources, "origin").withColumn("small", small)
    ended = materialize(with_running_totals(sized, order, "size", "small"))

    rank = row_number().over(Window.partitionBy("origin").orderBy("size_end"))
    choices = materialize(
        ended.filter("size > small AND size < 2 * wanted")
        .withColumn("rank", rank)
        .filter(col("rank") <= _MAX_LARGE_CANDIDATES)
        .groupBy("origin", "target", "wanted", "small_total")
        .agg(expr("sort_array(collect_list(struct(size_end AS end, size))) AS large"))
        .select("origin", _select_large_documents(col("large")).alias("choice"))
        .selectExpr(
            "origin", "choice.words AS large_words", "choice.ends AS large_ends"
        )
    )
    chosen = """if(
        size > small,
        array_contains(large_ends, size_end) IS TRUE,
        size > 0 AND small_end - small / 2 < wanted - coalesce(large_words, 0)
    )"""
    return join_code_list(ended, choices, "origin").selectExpr(
        *sized.drop("small").columns, "size_end", f"{chosen} AS chosen"
    )


def with_running_totals(rows: DataFrame, order: list[str], *sizes: str) -> DataFrame:
    """Add each size's running and final total in its source: ``<size>_end`` and ``<size>_total``.

    The totals run within stretches of the order, so a source of any size is spread over all tasks.
    """
    stretch = shiftright(order[0], 64 - (8 * shuffle_tasks(rows)).bit_length())
    rows = rows.withColumn("stretch", stretch)
    keys = ["origin", "stretch"]
    source = Window.partitionBy("origin")
    up_to_here = source.orderBy("stretch")
    bases = (
        rows.groupBy(*keys)
        .agg(*(F.sum(size).alias(size) for size in sizes))
        .select(
            *keys,
            *((F.sum(x).over(up_to_here) - col(x)).alias(f"{x}_end") for x in sizes),
            *(F.sum(size).over(source).alias(f"{size}_total") for size in sizes),
        )
    )
    so_far = Window.partitionBy(*keys).orderBy(*order)
    # The window needs the same shuffle and order as a merge join, so a broadcast saves nothing.
    return rows.join(bases.hint("merge"), keys).withColumns(
        {f"{size}_end": col(f"{size}_end") + F.sum(size).over(so_far) for size in sizes}
    )


def _select_large_documents(large: Column) -> Column:
    """The ``words`` and ``ends`` of the large documents that leave the small ones the best gap.

    All that come before the cut are taken if that will do. Otherwise each further document doubles
    the choices at hand, of which one is kept per narrow range of totals, until one is near enough.
    """
    wanted = col("wanted")
    slack = TOLERANCE * col("target")

    def miss(choice: Column) -> Column:
        short = wanted - col("small_total") - choice.words
        return greatest(choice.words - wanted, short, lit(0.0))

    def plus(choice: Column, document: Column) -> Column:
        ends = array_append(choice.ends, document.end)
        return named_struct(words=choice.words + document.size, ends=ends)

    def trimmed(choices: Column) -> Column:
        def band(choice: Column) -> Column:
            return floor(choice.words / slack)

        return F.filter(
            choices, lambda it, i: ~band(it).eqNullSafe(band(get(choices, i + 1)))
        )

    def consider(choices: Column, document: Column) -> Column:
        def widened(least: Column) -> Column:
            more = transform(choices, lambda choice: plus(choice, document))
            useful = F.filter(more, lambda choice: choice.words - wanted <= least)
            is_settled = (document.end > wanted) & (least <= slack)
            merged = let(sort_array(concat(choices, useful)), trimmed)
            return when(is_settled, choices).otherwise(merged)

        return let(array_min(transform(choices, miss)), widened)

    def search(fixed: Column) -> Column:
        words = aggregate(
            fixed.size, lit(0).cast("long"), lambda total, size: total + size
        )
        start = array(named_struct(words=words, ends=array().cast("array<long>")))
        choices = aggregate(
            F.slice(large, F.size(fixed) + 1, F.size(large)), start, consider
        )
        ranked = transform(
            choices, lambda it: named_struct(miss=miss(it), less=-it.words, choice=it)
        )
        return let(
            array_min(ranked).choice,
            lambda best: named_struct(
                words=best.words, ends=concat(fixed.end, best.ends)
            ),
        )

    fitting = F.size(F.filter(large, lambda document: document.end <= wanted))
    return let(
        F.slice(large, 1, greatest(fitting - _MAX_SUBSET_CANDIDATES, lit(0))), search
    )
