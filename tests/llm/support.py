"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "size shard score spans verdict document fingerprint n_words kept place order_key host page "
    "repeat found counts epoch a.b"
).split()


def table(
    spark: SparkSession, schema: str, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    columns = (
        dict(zip(names, map(list, zip(*rows)))) if rows else dict.fromkeys(names, [])
    )
    return spark.createDataFrame(pa.table(columns), schema).coalesce(num_partitions)


def documents(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 2
) -> DataFrame:
    return table(
        spark, "doc_id long, text string", list(enumerate(texts)), num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"map('own', 1) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by their first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0], str(row)))


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate sentences of pseudowords mixed with a few English stop words."""
    syllables = "ba ne ri ko lu ma te vo sha pen".split()
    tokens = []
    for _ in range(num_words):
        pseudoword = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice([pseudoword] * 3 + [rng.choice(["the", "of", "and"])])
        tokens.append(word + rng.choice([" "] * 20 + [". ", ". ", ", ", ".\n"]))
    return "".join(tokens).strip()
