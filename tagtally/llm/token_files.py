"""Read and write token ids as flat binary files that a training job can memory-map.

A directory contains ``manifest.json`` and these headerless little-endian arrays for each shard:

``<shard>.bin``  token ids, as uint16, or uint32 if the vocabulary requires it
``<shard>.idx``  each document's start offset, plus the final end offset, as uint64
``<shard>.ids``  document ids, as int64
``<shard>.nul``  indices of documents with a null id, as uint64; omitted if there are none

The manifest lists the shards in order. A shard's ``base`` is the total token count of the preceding
shards, so tasks need no coordination. Each task attempt writes to unique file names, and the
manifest is written last and references only the successful attempts.
"""

import hashlib
import re
from array import array
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cache, cached_property
from itertools import accumulate, chain, groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from tagtally.llm.batches import (
    MemoizedFunction,
    sizes_to_offsets,
    sanitize_utf8,
    ship_package,
    slice_by_size,
)
from tagtally.llm.tokenizing import TokenizerFile
from tagtally.sources.files import Location

MANIFEST_FILE = "manifest.json"

_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 20
_SHARD_SCHEMA = (
    "origin string, name string, n_documents long, n_null_ids long, n_tokens long"
)


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shards: int | None = None,
    keep_order: bool = False,
) -> dict:
    """Tokenize each text in full, append ``end_id``, and write the tokens ordered by ``doc_id``.

    Returns the manifest. A null or empty text encodes to just ``end_id``, and a text never spans
    shards. Every row is written: null ids sort first, and ties on id are broken by a hash of the
    text. Other columns are ignored, and empty input produces a manifest with no shards.
    If ``shards`` is not set, Spark sizes the shards like any other shuffle partitions.

    Use ``keep_order`` to skip the shuffle when rows are already in training order. File-backed
    rows are ordered by file name, with one shard per file or per split of a large file; the tokens
    and their offsets don't depend on how Spark splits and packs the files. Other inputs get one
    shard per partition.
    """
    if keep_order and shards:
        raise ValueError("rows that keep their order have one shard per partition")
    spark = docs.sparkSession
    location = Location(spark, output_dir)
    if (location / MANIFEST_FILE).exists():
        raise FileExistsError(location.path)
    ship_package(spark)
    encoder = TokenEncoder(TokenizerFile.read(spark, tokenizer_path), end_id)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    path = location.path

    origin = (_origin(docs) if keep_order else lit("")).alias("origin")
    df = docs.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text"), origin
    )
    if not keep_order:
        sort_keys = [col("doc_id"), xxhash64("text")]
        df = df.repartitionByRange(*([shards] if shards else []), *sort_keys)
        df = df.sortWithinPartitions(*sort_keys)
    shard_rows = df.mapInArrow(
        lambda batches: _write_shards(batches, broadcast_encoder.value, path),
        _SHARD_SCHEMA,
    ).collect()
    shard_rows.sort(key=lambda shard: _natural_sort_key(shard.origin))
    base_offsets = list(accumulate((shard.n_tokens for shard in shard_rows), initial=0))
    entries = [
        shard.asDict() | {"base": base} for shard, base in zip(shard_rows, base_offsets)
    ]
    manifest = {
        "dtype": encoder.dtype.str,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(encoder.file.json.encode()).hexdigest(),
        "n_tokens": base_offsets[-1],
        "shards": [
            {key: shard[key] for key in shard if key != "origin"} for shard in entries
        ],
    }
    (location / MANIFEST_FILE).write_json(manifest)
    return manifest


def read_tokens(spark: SparkSession, token_dir: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values.
    """
    location = Location(spark, token_dir)
    manifest = (location / MANIFEST_FILE).read_json()
    path = location.path
    dtype = np.dtype(manifest["dtype"])
    shards = manifest["shards"]
    schema = "doc_id long, start long, n_tokens long, token_ids "
    schema += "binary" if packed else "array<int>"
    if not shards:
        return spark.createDataFrame([], schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(f"{path}/{shard['name']}", shard, dtype, packed)

    ship_package(spark)
    shard_table = pa.Table.from_pylist(
        [shard | {"number": i} for i, shard in enumerate(shards)]
    )
    return (
        spark.createDataFrame(shard_table)
        .repartitionById(len(shards), col("number").cast("int"))
        .mapInArrow(read_partition, schema)
    )


class TokenEncoder:
    """Encodes an array of texts into a flat array of token ids and per-text offsets."""

    def __init__(self, tokenizer_file: TokenizerFile, end_id: int):
        if not 0 <= end_id < 1 << 31:
            raise ValueError(f"{end_id} is not a token id")
        self.file, self.end_id = tokenizer_file, end_id
        max_id = max(end_id, *tokenizer_file.tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = self.file.pieces(texts)
        encoded = self._piece_ids(pieces.values)
        offsets = encoded.offsets.to_numpy()[pieces.bounds].astype(np.int64)
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
        return token_ids.astype(self.dtype, copy=False), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _piece_ids(self) -> MemoizedFunction:
        return MemoizedFunction(self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        encode = self.file.tokenizer.encode
        tokenize = self.file.tokenizer.model.tokenize
        token_ids, offsets = array("I"), [0]
        for piece, pre_token in self.file.with_pre_tokens(pieces):
            if pre_token:
                token_ids.fromlist([token.id for token in tokenize(pre_token)])
            else:
                token_ids.fromlist(encode(piece, add_special_tokens=False).ids)
            offsets.append(len(token_ids))
        return pa.ListArray.from_arrays(offsets, np.array(token_ids, self.dtype))


def _origin(docs: DataFrame) -> Column:
    """Return each row's source file path and split offset, or an empty string if unavailable."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return lit("")
    return concat_ws(" ", metadata.file_path, metadata.file_block_start)


def _natural_sort_key(origin: str) -> list[str | int]:
    """Return a natural sort key, so that part-99999 sorts before part-100000."""
    return [
        int(part) if i % 2 else part
        for i, part in enumerate(re.split("([0-9]+)", origin))
    ]


def _write_shards(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, output_dir: str
) -> Iterator[pa.RecordBatch]:
    """Write one shard for each run of consecutive rows with the same origin in a partition."""

    def split_by_origin(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = pc.run_end_encode(batch["origin"]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *run_ends]))

    task = TaskContext.get()
    runs = groupby(
        chain.from_iterable(map(split_by_origin, batches)),
        lambda rows: rows["origin"][0].as_py(),
    )
    for run_index, (origin, run) in enumerate(runs):
        name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}-{run_index}"
        shard = _write_shard(run, encoder, output_dir, name)
        yield pa.RecordBatch.from_pylist([{"origin": origin} | shard])


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, output_dir: str, name: str
) -> dict:
    shard = {"name": name, "n_documents": 0, "n_null_ids": 0, "n_tokens": 0}
    file_system, directory = _resolve_filesystem(output_dir)
    file_system.create_dir(directory)
    with ExitStack() as stack:

        @cache
        def get_stream(ext: str) -> pa.NativeFile:
            return stack.enter_context(
                file_system.open_output_stream(f"{directory}/{name}.{ext}")
            )

        token_file, offset_file, doc_id_file = map(get_stream, ("bin", "idx", "ids"))
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                token_ids, offsets = encoder(batch["text"][rows])
                token_file.write(token_ids)
                offset_file.write((shard["n_tokens"] + offsets[1:]).astype("<u8"))
                shard["n_tokens"] += len(token_ids)
            doc_id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            if batch["doc_id"].null_count:
                null_indices = shard["n_documents"] + np.flatnonzero(
                    batch["doc_id"].is_null()
                )
                get_stream("nul").write(null_indices.astype("<u8"))
            shard["n_documents"] += len(batch)
            shard["n_null_ids"] += batch["doc_id"].null_count
    return shard


def _read_shard(
    stem: str, shard: dict, dtype: np.dtype, packed: bool
) -> Iterator[pa.RecordBatch]:
    offsets = _read_longs(f"{stem}.idx")
    doc_ids = _read_longs(f"{stem}.ids")
    sizes = np.diff(offsets)
    is_null = np.zeros(len(doc_ids), bool)
    if shard["n_null_ids"]:
        is_null[_read_longs(f"{stem}.nul")] = True
    documents = pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=is_null),
            "start": shard["base"] + offsets[:-1],
            "n_tokens": sizes,
        }
    )
    with _open(f"{stem}.bin") as token_file:
        if (
            len(sizes) != shard["n_documents"]
            or token_file.size() != offsets[-1] * dtype.itemsize
        ):
            raise OSError(
                f"the files of {stem} don't have the sizes that the manifest gives"
            )
        for rows in slice_by_size(sizes, _SLICE_TOKENS):
            row_offsets = sizes_to_offsets(sizes[rows]).astype(np.int32)
            values = np.frombuffer(
                token_file.read_buffer(int(row_offsets[-1]) * dtype.itemsize), dtype
            )
            if packed:
                buffers = [
                    None,
                    pa.py_buffer(4 * row_offsets),
                    pa.py_buffer(values.astype("<u4")),
                ]
                column = pa.Array.from_buffers(
                    pa.binary(), len(row_offsets) - 1, buffers
                )
            else:
                column = pa.ListArray.from_arrays(row_offsets, values.astype(np.int32))
            yield documents[rows].append_column("token_ids", column)


def _read_longs(path: str) -> np.ndarray:
    with _open(path) as file:
        return np.frombuffer(file.read_buffer(), "<i8").astype(np.int64)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path string (an unescaped URI) to an Arrow file system and path."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a:", "s3:", 1), safe=":/@")
    )


def _open(path: str) -> pa.NativeFile:
    """Open a file, memory-mapping it if it is locally mounted and streaming it otherwise."""
    file_system, file_path = _resolve_filesystem(path)
    return file_system.open_input_file(file_path)
