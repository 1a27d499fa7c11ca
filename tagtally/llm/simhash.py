"""Near-duplicate detection with SimHash (Charikar 2002; Manku et al. 2007).

Texts are read once and reduced to fingerprints. Fingerprints are deduplicated before the pair
search, so a group of exact duplicates costs the same as a single document.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64
from xxhash import xxh64_intdigest

from tagtally.llm.batches import (
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    split_words,
    texts_to_bytes,
)
from tagtally.llm.columns import named_struct
from tagtally.llm.covering import find_close_pairs
from tagtally.llm.ordering import deduplicate_by_key
from tagtally.operators.joins import join_parent
from tagtally.operators.linkage import connected_components
from tagtally.sources.files import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Approximate number of edges a task contracts at once, before the global connected components step.
LINKS_AT_ONCE = 1_000_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its component.

    Documents are connected if the Hamming distance of their fingerprints is at most
    ``max_distance``. Texts are never truncated. Null texts and texts without words have fingerprint
    0, which is matched like any other. Every input row, including duplicates, produces one output
    row. A row with a null id still connects others, but ``component_id`` is null only if all ids in
    the component are null. Other columns are ignored, and empty input returns no rows.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "member.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group found by ``near_duplicate_groups``, preserving all columns.

    The row with the minimum id is kept (nulls last). Ties are broken by text hash, then row hash.
    Selection uses only ids and hashes. Texts are shuffled only if the set of keys to drop is too
    large to broadcast, or if a retained row has duplicates.
    """
    join_keys = ["id_hash", "text_hash"]
    duplicates = materialize(
        _with_representatives(docs, shingle_words, max_distance)
        .groupBy(expr("xxhash64(member.doc_id) AS id_hash"), "member.text_hash")
        .agg(expr("bool_or(member = leader) AS stays"), expr("count(*) AS copies"))
        .filter("NOT stays OR copies > 1")
    )
    keyed_docs = docs.selectExpr(
        "struct(*) AS document",
        "xxhash64(doc_id) AS id_hash",
        "xxhash64(text) AS text_hash",
    )
    if not duplicates.filter("stays").isEmpty():
        keyed_docs = deduplicate_by_key(keyed_docs, join_keys, "document")
    return keyed_docs.join(
        duplicates.filter("NOT stays"), join_keys, "left_anti"
    ).select("document.*")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates.
    Shingles are space-joined word n-grams with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    return map_texts(
        text,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        1 << 19,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = texts_to_bytes(words.values)
    joined_bytes = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))

    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    spans = zip(word_starts[shingle_starts].data, (word_starts[shingle_ends] - 1).data)
    hashes = np.fromiter(
        (xxh64_intdigest(joined_bytes[start:end], HASH_SEED) for start, end in spans),
        np.uint64,
        len(shingle_starts),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_rows = np.flatnonzero(n_shingles)
    starts = sizes_to_offsets(n_shingles)[nonempty_rows]
    thresholds = n_shingles[nonempty_rows] // 2
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[nonempty_rows] |= (bit_counts > thresholds).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``fingerprint``, key (``member``) and group representative (``leader``)."""
    member = named_struct(
        lacks_id=col("doc_id").isNull(),
        doc_id=col("doc_id"),
        text_hash=xxhash64("text"),
    )
    members = materialize(
        docs.select(
            member.alias("member"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    nodes = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    edges = materialize(
        find_close_pairs(nodes.selectExpr("fingerprint AS value"), max_distance)
    )
    n_partitions = max(math.ceil(edges.count() / LINKS_AT_ONCE), 1)
    roots = connected_components(
        edges.coalesce(n_partitions).mapInArrow(
            _contract_to_stars, "node long, parent long"
        )
    )
    components = materialize(
        nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select(
            "fingerprint", "first", coalesce("parent", "fingerprint").alias("root")
        )
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    lookup = join_parent(components.drop("first"), representatives, "root").select(
        "fingerprint", "leader"
    )
    return join_parent(members, lookup, "fingerprint")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace buffered edges with one edge from each node to its local component's minimum node.

    Near duplicates are densely connected, so this leaves far fewer edges and shorter paths.
    """
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= LINKS_AT_ONCE:
            yield _contract_edges(np.hstack(buffer))
            buffer.clear()
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "parent": nodes[roots]})
