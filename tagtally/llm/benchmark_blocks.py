"""Partition a benchmark of any size into blocks of items, each indexed by word n-gram hashes.

Tasks build the blocks and write them to storage. Spark then copies the files to each executor's
disk once, and lookups read them one at a time, so no process loads the whole benchmark into memory.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from tagtally.llm.batches import (
    concat_ranges,
    sanitize_utf8,
    ship_package,
    split_words,
    texts_to_bytes,
)
from tagtally.sources.files import create_scratch_dir

# Byte lookup table that marks non-alphanumeric ASCII characters.
_IS_DELIMITER = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_SCHEMA = "lengths array<long>, hashes binary, owners binary, items binary"


class Words(NamedTuple):
    """Tokenized texts: ``numbers`` indexes into ``vocabulary``, and ``bounds`` delimits each text."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words = split_words(pc.ascii_lower(texts), _IS_DELIMITER.take)
        encoded = pc.dictionary_encode(words.values)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), words.bounds)

    def window_hashes(self, lengths: list[int]) -> Iterator[np.ndarray]:
        """Yield the n-gram hashes at every word position for each length, in ascending order."""
        word_bytes, offsets = texts_to_bytes(self.vocabulary)
        sizes = np.diff(offsets)
        powers = np.cumprod(np.full(sizes.max(initial=0), _HASH_MULTIPLIER))
        sums = np.add.reduceat(
            word_bytes * powers[concat_ranges(np.zeros_like(sizes), sizes)],
            offsets[:-1],
        )
        word_hashes = (sums ^ sums >> np.uint64(29))[self.numbers]
        hashes = word_hashes
        for length in range(1, max(lengths, default=0) + 1):
            if length in lengths:
                yield hashes
            hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]


class Block(NamedTuple):
    """Items with their n-gram ``lengths`` and sorted ``hashes``; ``owners`` maps hashes to items."""

    lengths: list[int]
    hashes: np.ndarray
    owners: np.ndarray
    items: pa.Table

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "Block":
        words = Words.of(items["text"].combine_chunks())
        word_counts = np.diff(words.bounds)
        ngram_sizes = np.minimum(word_counts, window)
        lengths = np.unique(ngram_sizes[ngram_sizes > 0]).tolist()
        hashes = [np.zeros(0, np.uint64)]
        item_indices = [np.zeros(0, np.int32)]
        for length, ngram_hashes in zip(lengths, words.window_hashes(lengths)):
            indices = np.flatnonzero(ngram_sizes == length).astype(np.int32)
            hashes.append(
                ngram_hashes[
                    concat_ranges(
                        words.bounds[indices], word_counts[indices] - length + 1
                    )
                ]
            )
            item_indices.append(np.repeat(indices, word_counts[indices] - length + 1))
        order = np.argsort(hashes := np.concatenate(hashes))
        return cls(lengths, hashes[order], np.concatenate(item_indices)[order], items)

    def candidates(self, hashes: np.ndarray) -> pa.Table:
        """Return the items with an n-gram hash in ``hashes``, which must be sorted and distinct."""
        if not len(self.hashes):
            return self.items[:0]
        starts = np.searchsorted(self.hashes, hashes)
        matches = np.flatnonzero(self.hashes.take(starts, mode="clip") == hashes)
        counts = (
            np.searchsorted(self.hashes, hashes[matches], "right") - starts[matches]
        )
        return self.items.take(
            np.unique(self.owners[concat_ranges(starts[matches], counts)])
        )


class StoredBlocks(NamedTuple):
    """A benchmark's block file names and the distinct n-gram lengths across all blocks."""

    files: list[str]
    lengths: list[int]

    @classmethod
    def write(
        cls, benchmark_df: DataFrame, window: int, block_bytes: int
    ) -> "StoredBlocks":
        """Deduplicate (``item_id``, ``text``) rows and write blocks of about ``block_bytes``."""
        spark = benchmark_df.sparkSession
        ship_package(spark)
        items_df = benchmark_df.select(
            col("item_id").cast("string"), sanitize_utf8("text").alias("text")
        )
        total_bytes = items_df.selectExpr(
            "sum(octet_length(concat_ws(' ', item_id, text)))"
        ).first()[0]
        block_id = pmod(
            xxhash64("item_id", "text"),
            lit(math.ceil((total_bytes or 1) / block_bytes)),
        )
        grouped_items = (
            items_df.distinct().withColumn("block", block_id).groupBy("block")
        )
        path = (create_scratch_dir(spark) / "blocks").path

        def build_block(block_items: pa.Table) -> pa.Table:
            return _serialize_block(
                Block.of(block_items.select(["item_id", "text"]), window)
            )

        blocks_df = grouped_items.applyInArrow(build_block, _BLOCK_SCHEMA)
        blocks_df.write.option("maxRecordsPerFile", 1).parquet(path, compression="none")

        stored_df = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
        for file in stored_df.inputFiles():
            spark.sparkContext.addFile(file)
        length_rows = stored_df.select(explode("lengths")).distinct().collect()
        file_names = sorted(file.rsplit("/", 1)[1] for file in stored_df.inputFiles())
        return cls(file_names, sorted(length for (length,) in length_rows))

    def read(self) -> Iterator[Block]:
        """Yield the blocks one at a time. Call this from within a Spark task."""
        for file_name in self.files:
            with pq.ParquetFile(SparkFiles.get(file_name), memory_map=True) as file:
                table = file.read(use_threads=False)
            for lengths, hashes, item_indices, items in zip(*table.columns):
                yield Block(
                    lengths.as_py(),
                    np.frombuffer(hashes.as_buffer(), np.uint64),
                    np.frombuffer(item_indices.as_buffer(), np.int32),
                    pa.ipc.open_stream(items.as_buffer()).read_all(),
                )


def _serialize_block(block: Block) -> pa.Table:
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, block.items.schema) as writer:
        writer.write_table(block.items)
    buffers = (
        block.hashes.tobytes(),
        block.owners.tobytes(),
        stream.getvalue().to_pybytes(),
    )
    lengths = pa.array([block.lengths], pa.list_(pa.int64()))
    return pa.table([lengths, *([buffer] for buffer in buffers)], names=Block._fields)
