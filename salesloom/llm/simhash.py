"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to find close fingerprints.

A fingerprint is split into three segments, and each is decoded to its nearby codewords. If two
fingerprints differ in at most three bits, then by the pigeonhole principle either

* one segment is equal and the next, in cyclic order, differs in at most two bits. Then they share
  a key made of the first segment and a codeword of the second; or
* each segment differs in exactly one bit. Then they share a key made of a codeword of each. Of two
  such segments one has odd parity, and only that one needs to list more than its own codeword. As
  all three parities flip, the key also encodes which of them are equal.

This yields about 48 keys per distinct fingerprint. There are no false negatives, and about one in
7 million unrelated pairs collides. Candidate pairs are verified by exact Hamming distance.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode

from salesloom.llm.arrays import (
    lengths_to_offsets,
    iter_pair_batches,
    rows_left_in_run,
    union_components,
)
from salesloom.llm.frames import document_key, pack_rows
from salesloom.llm.golay import INDEX_BITS, find_nearby_codewords
from salesloom.llm.tiles import map_tiles, assign_tiles
from salesloom.llm.words import text_udf
from salesloom.operators.components import connected_components
from salesloom.operators.joins import join_summary
from salesloom.sources.scratch import materialized

MAX_HAMMING_DISTANCE = 3
SHINGLE_SEED = 42

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the signed 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    lowest id in the connected component. A task compares at most about ``2 * block_size``
    fingerprints per key.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts are
    hashed in full. Duplicate rows each produce an output row. Null ids sort first. Empty input
    returns no rows, and other columns are not read.
    """
    groups = _assign_groups(
        docs, shingle_words, max_distance, block_size, id_column, text_column
    )
    return groups.select(
        col("document.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``find_near_duplicate_groups``.

    Ties are broken by the lower text hash, and rows with the same id and text are deduplicated. All
    columns are preserved, regardless of their names.
    """
    groups = _assign_groups(
        docs, shingle_words, max_distance, block_size, id_column, text_column
    )
    duplicates = materialized(
        groups.filter("document != first").select("document").distinct()
    )
    rows = pack_rows(
        docs, document=document_key(id_column, text_column)
    ).dropDuplicates(["document"])
    return rows.join(duplicates, "document", "left_anti").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def fuzzy_keys(fingerprints: pa.Array) -> pa.Array:
    """Return each fingerprint's bucket keys. Fingerprints at most three bits apart share a key."""
    values = fingerprints.to_numpy()
    segments = [values >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]
    neighbors = [find_nearby_codewords(segment) for segment in segments]
    # A missing codeword is -1, which makes any key built from it negative.
    keys = [
        table << 3 * INDEX_BITS
        | segments[table][:, None] << INDEX_BITS
        | neighbors[(table + 1) % 3]
        for table in range(3)
    ]
    parities = [np.bitwise_count(segment) % 2 == 1 for segment in segments]
    triples = (3 + 2 * (parities[0] != parities[1]) + (parities[1] != parities[2]))[
        :, None
    ]
    for is_odd, codewords in zip(parities, neighbors):
        codewords[~is_odd, 1:] = -1
        triples = np.hstack(
            [triples << INDEX_BITS | column[:, None] for column in codewords.T]
        )
    keys = np.hstack([*keys, triples])
    return pa.ListArray.from_arrays(
        lengths_to_offsets((keys >= 0).sum(axis=1)), keys[keys >= 0]
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 1024
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the lowest in its connected component."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    distinct = fingerprints.select("fingerprint").distinct()
    # A fingerprint is small but explodes into many keys, so Spark must not coalesce these partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys = explode(arrow_udf(fuzzy_keys, "array<bigint>")("fingerprint"))
    members = distinct.repartition(num_partitions, "fingerprint").withColumn(
        "bucket", keys
    )
    links = map_tiles(
        assign_tiles(members, "bucket", "fingerprint", block_size).drop(
            "side", "crowd"
        ),
        "bucket",
        partial(_find_spanning_links, max_distance=max_distance),
        "fingerprint bigint, root bigint",
    )
    return connected_components(links).toDF("fingerprint", "root")


def _find_spanning_links(
    tiles: pa.RecordBatch, heads: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify the pairs in each tile and link each non-root fingerprint to its component's root."""
    values = tiles["fingerprint"].to_numpy()
    distinct, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in iter_pair_batches(rows_left_in_run(heads)):
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        union_components(roots, nodes[left[is_match]], nodes[right[is_match]])
    non_root = distinct[roots] != distinct
    return pa.record_batch(
        {"fingerprint": distinct[non_root], "root": distinct[roots][non_root]}
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    block_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, and group's lowest key as ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_udf = text_udf(
        lambda texts: {"bits": [fingerprint(text, shingle_words) for text in texts]},
        "bits bigint",
    )
    fingerprints = materialized(
        docs.select(
            document_key(id_column, text_column).alias("document"),
            fingerprint_udf(text_column)["bits"].alias("fingerprint"),
        )
    )
    roots = find_fingerprint_components(fingerprints, max_distance, block_size)
    docs_with_root = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = docs_with_root.groupBy("root").agg(
        F.min("document").alias("first")
    )
    return join_summary(docs_with_root, representatives, "root")
