"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the output of the previous stage and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input schema. Nulls, empty and very long
texts, duplicate rows, extra columns and empty tables are handled as documented for the operators
in ``tagtally.llm``; see each stage's docstring for details.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtally.llm.decontamination import decontaminate
from tagtally.llm.mixing import MixPlan
from tagtally.llm.queries import RECIPE, read_table, toxicity_model, verify_tokens
from tagtally.llm.simhash import drop_near_duplicates
from tagtally.llm.token_files import MANIFEST_FILE, write_tokens
from tagtally.llm.toxicity.scoring import drop_toxic
from tagtally.session import session_builder
from tagtally.sources.files import fingerprint, resolve_output_dir, write_parquet
from tagtally.sources.outputs import claim_output_dir

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags.

    Null and empty texts are kept. Long texts are scored in full, and one clear insult is enough to
    flag them. A score of exactly 0.5 counts as toxic, and duplicate rows get the same result.
    Nothing is dropped unless the labels contain both classes.
    """
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates.

    Null and empty texts form one group, and long texts are fingerprinted in full. Ties on id are
    broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, regardless of position or text length.

    Null and empty texts are kept. Rows are checked independently, so duplicates get the same result
    and no tie-breaking is needed. An empty benchmark drops nothing.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and shuffle documents to meet each source's target, preserving ids.

    Null and empty texts are dropped, and a null source counts as its own source. Long texts are
    never truncated, and are skipped if they would exceed the target. Duplicate rows are sampled
    individually, and ties are broken by hash.
    """
    return MixPlan(docs, RECIPE).documents()


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return each row's location.

    Rows keep the order of the stored mix, with one token shard per input file, so the same mix
    produces the same tokens and offsets on any cluster. A null or empty text encodes to just the
    end token, long texts are encoded in full, and null ids are kept. Empty input yields no shards.
    """
    output_location = resolve_output_dir(spark, output_dir)
    if not (output_location / MANIFEST_FILE).exists():
        write_tokens(docs, output_location.path, keep_order=True)
    return verify_tokens(spark, output_location.path)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the last one.

    Each result is checkpointed to ``<stage>.parquet`` under ``output_dir``, and token files go in
    ``tokens``. After a failure, rerun with the same directories to resume from the last completed
    stage. Without ``output_dir``, output goes to scratch space that lasts until the application ends.
    """
    output_location = resolve_output_dir(spark, output_dir)
    input_fingerprint = fingerprint(
        spark, [f"{sf_dir}/{name}.parquet" for name in INPUT_TABLES]
    )
    claim_output_dir(output_location, {"job": "corpus", "inputs": input_fingerprint})

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = output_location / f"{name}.parquet"
        if stage is encode_tokens:
            stage = partial(stage, output_dir=(output_location / "tokens").path)
        if not checkpoint.exists():
            write_parquet(stage(spark, docs, sf_dir), checkpoint)
        docs = spark.read.parquet(checkpoint.path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args()
    run(session_builder("tagtally corpus").getOrCreate(), args.data, args.output)


if __name__ == "__main__":
    main()
