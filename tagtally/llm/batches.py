"""Helpers for running NumPy and Arrow code on a text column in batches of a few megabytes."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tagtally.llm.columns import text_or_empty
from tagtally.sources.files import create_scratch_dir

SLICE_BYTES = 2 << 20

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not it is installed on the executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Use a unique name: Spark rejects one already added by another thread or by --py-files.
    zip_location = (
        create_scratch_dir(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    zip_location.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_location.path)
    _shipped_app_ids.add(sc.applicationId)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty(text))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorized function to a text column, passing it arrays of complete, non-null texts.

    The function is broadcast, so its size must be bounded. Each worker reuses its copy across
    tasks, including any state that copy has cached.
    """
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield broadcast_func.value(texts[row_slice])

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    return map_batches.asNondeterministic()(sanitize_utf8(text))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``texts_to_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert to a list like ``to_pylist``, but without creating an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


class TextParts(NamedTuple):
    """Flattened parts of a batch of texts. Text i maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(
    texts: pa.Array, is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space
) -> TextParts:
    """Split each text into words at delimiter bytes."""
    data, offsets = texts_to_bytes(texts)
    in_word = ~is_delimiter(data)
    is_boundary = np.concatenate([[True], ~in_word])
    is_boundary[offsets] = True
    is_start = in_word & is_boundary[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    return TextParts(
        bytes_to_texts(word_bytes, word_offsets),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


class MemoizedFunction:
    """Memoize a vectorized string function so that it is evaluated once per distinct string.

    When the cache exceeds ``capacity_bytes``, the least frequently used entries are evicted.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity_bytes: int = 12 << 20
    ):
        self._function = func
        self._capacity_bytes = capacity_bytes
        self._keys = pa.array([], pa.string())
        self._results = func(self._keys)
        self._uses = np.zeros(0)

    def __call__(self, values: pa.Array) -> pa.Array:
        num_cached = len(self._keys)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._keys, values]))
        indices = encoded.indices[num_cached:]
        self._keys = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._function(self._keys[num_cached:])]
        )
        self._uses = np.pad(self._uses, (0, len(self._keys) - num_cached))
        self._uses += np.bincount(indices.to_numpy(), minlength=len(self._keys))
        results = self._results.take(indices)
        while (
            len(self._keys)
            and self._keys.nbytes + self._results.nbytes > self._capacity_bytes
        ):
            self._forget_some()
        return results

    def _forget_some(self) -> None:
        """Evict the least used 25% of entries, and decay usage counts so old entries age out."""
        num_retained = len(self._keys) * 3 // 4
        retained = np.sort(np.argpartition(-self._uses, num_retained)[:num_retained])
        self._keys, self._results = self._keys.take(retained), self._results.take(
            retained
        )
        self._uses = 0.95 * self._uses[retained]
