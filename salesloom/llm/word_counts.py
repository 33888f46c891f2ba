"""Approximate corpus-wide word counts in a fixed-size hash table.

Words are hashed into cells, so collisions can inflate a count but never reduce it. Each task
pre-aggregates into its own table, and only these partial counts are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesloom.llm.words import PUNCTUATION, Words, iter_text_chunks

CELL_BITS = 21

_NUM_PARTS = 512
_SCHEMA = "part int, counts array<bigint>"


def tokenize(texts: list[bytes]) -> Words:
    """Lowercase ASCII letters and split the texts on non-alphanumeric ASCII characters."""
    return Words([text.lower() for text in texts], PUNCTUATION)


def cell_indices(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to indices in the count table."""
    return (hashes >> 64 - CELL_BITS).view(np.int64)


def count_words(docs: DataFrame, text_column: str) -> np.ndarray:
    """Return the table of hashed word counts across all documents."""
    totals = (
        docs.select(col(text_column).cast("string"))
        .mapInArrow(_count_partition, _SCHEMA)
        .repartition("part")
        .mapInArrow(_merge_partial_counts, _SCHEMA)
        .toArrow()
    )
    table = np.zeros((_NUM_PARTS, (1 << CELL_BITS) // _NUM_PARTS), np.int64)
    for part, counts in zip(totals["part"].to_numpy(), totals["counts"].to_numpy()):
        table[part] = counts
    return table.ravel()


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch.column(0)):
            np.add.at(table, cell_indices(tokenize(texts).hashes()), 1)
    yield _to_record_batch(
        {
            part: row
            for part, row in enumerate(table.reshape(_NUM_PARTS, -1))
            if row.any()
        }
    )


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
            totals[part] = totals.get(part, 0) + counts.values.to_numpy()
    yield _to_record_batch(totals)


def _to_record_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array(list(parts.values()), pa.list_(pa.int64()))
    return pa.record_batch(
        {"part": pa.array(list(parts), pa.int32()), "counts": counts}
    )
