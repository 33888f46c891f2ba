"""Detect benchmark text in training documents using suffix arrays, and remove those documents.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Searching it for every suffix of every benchmark item yields all exact matches with their
lengths and positions. Words are compared by value, not by hash, after lowercasing ASCII letters and
stripping ASCII punctuation. The corpus is never shuffled.

The benchmark is broadcast in blocks of ``block_bytes``, with one pass over the corpus per block.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    concat,
    expr,
    greatest,
    sort_array,
    struct,
)

from salesloom.llm.arrays import lengths_to_run_ids, concat_ranges
from salesloom.llm.frames import pack_rows
from salesloom.llm.suffix_array import SuffixArray
from salesloom.llm.words import PUNCTUATION, Words, iter_text_chunks, text_udf
from salesloom.sources.scratch import materialized

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_MATCHES_TYPE = "array<struct<start: bigint, length: bigint>>"


class _Sequence(NamedTuple):
    """Texts encoded as a flat array of ``vocabulary`` indices, each with a unique end sentinel."""

    symbols: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "_Sequence":
        words = Words([text.lower() for text in texts], PUNCTUATION)
        word_ids, vocabulary = words.numbered()
        symbols = np.insert(
            word_ids, words.bounds[1:], len(vocabulary) + np.arange(len(texts))
        )
        starts = words.bounds + np.arange(len(texts) + 1)
        return cls(symbols, vocabulary, starts, lengths_to_run_ids(words.counts + 1))

    def word_counts(self) -> np.ndarray:
        return np.diff(self.starts) - 1

    def as_queries(self, shard: "_Sequence") -> np.ndarray:
        """Re-encode with the vocabulary of ``shard``, using -1 for sentinels and unknown words."""
        shard_word_ids = (
            pc.index_in(self.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
        )
        return np.append(shard_word_ids, -1)[self.symbols.clip(max=len(shard_word_ids))]


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Compute each document's overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    A match is at least ``window`` consecutive words of an item, or an entire shorter item. The
    result contains the original ``row``, ``n_words``, the maximal ``matches`` (``start`` and
    ``length`` in words), the number of words they cover (``n_hit``), and the matched item IDs as
    sorted strings (``items``).

    Null and empty texts on either side have no words and never match. A text larger than a shard
    gets its own shard. Duplicate rows are preserved, and document IDs are not used. An item with a
    null ID counts toward ``n_hit`` but is omitted from ``items``, and duplicate IDs are listed
    once. An empty benchmark produces no matches, and empty input produces no rows. Extra columns
    are preserved in ``row``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    overlap_df = pack_rows(
        docs,
        text=col(text_column).cast("string"),
        matches=array().cast(_MATCHES_TYPE),
        items=array().cast("array<string>"),
    )
    for block_idx, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        overlap_udf = text_udf(
            partial(_compute_block_overlap, block=block, window=window),
            f"n_words bigint, matches {_MATCHES_TYPE}, items array<string>",
            shard_bytes,
        )
        overlap_df = (materialized(overlap_df) if block_idx else overlap_df).withColumn(
            "found", overlap_udf("text")
        )
        overlap_df = overlap_df.select(
            "row",
            "text",
            "found.n_words",
            sort_array(concat("matches", "found.matches")).alias("matches"),
            sort_array(array_union("items", "found.items")).alias("items"),
        )

    def accumulate_coverage(acc, match):
        end = greatest(acc["end"], match["start"] + match["length"])
        new_words = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    initial_coverage = expr("named_struct('words', 0L, 'end', 0L)")
    n_hit = aggregate("matches", initial_coverage, accumulate_coverage)["words"]
    return overlap_df.select("row", "n_words", "matches", n_hit.alias("n_hit"), "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents matching ``benchmark``, passing options to ``compute_benchmark_overlap``."""
    return (
        compute_benchmark_overlap(docs, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the longest corpus match of at least ``min_words`` words for each suffix of each item.

    Each row is a match of ``length`` words, beginning at ``item_start`` in ``item_id`` and at
    ``start`` in ``doc_id``. Only one match is returned on ties. Edge cases are handled as in
    ``compute_benchmark_overlap``.
    """
    texts = docs.select(col(id_column).cast("bigint"), col(text_column).cast("string"))
    block_matches = (
        texts.mapInArrow(
            partial(
                _find_longest_matches,
                block=block,
                min_words=min_words,
                shard_bytes=shard_bytes,
            ),
            "item_id string, item_start bigint, length bigint, doc_id bigint, start bigint",
        )
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("item_id", "item_start")
        .agg(F.max(struct("length", "doc_id", "start")).alias("best"))
        .select("item_id", "item_start", "best.*")
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield broadcast blocks of items, each at most ``block_bytes`` or a single oversized item.

    Each block holds the item IDs followed by the fields of the items' ``_Sequence``.
    """

    def broadcast_block() -> Broadcast:
        payload = (pa.array(item_ids, pa.string()), *_Sequence.of(texts))
        return benchmark.sparkSession.sparkContext.broadcast(payload)

    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    item_ids, texts, size_bytes = [], [], 0
    for item_id, text in items.filter(F.length("text") > 0).toLocalIterator():
        if texts and size_bytes + len(text) > block_bytes:
            yield broadcast_block()
            item_ids, texts, size_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        size_bytes += len(text)
    yield broadcast_block()


def _compute_block_overlap(texts: list[bytes], block: Broadcast, window: int) -> dict:
    item_ids = block.value[0]
    items = _Sequence(*block.value[1:])
    shard = _Sequence.of(texts)
    suffix_array = SuffixArray(shard.symbols)
    min_lengths = np.full(len(items.symbols), window)
    min_lengths[items.starts[:-1]] = items.word_counts().clip(max=window)

    match_lengths = np.zeros(len(shard.symbols), np.int64)
    item_ids_by_doc = [set() for _ in texts]
    for length, starts, low, high in suffix_array.search(items.as_queries(shard)):
        meets_min_length = min_lengths[starts] <= length
        unique_lows, first_indices = np.unique(low[meets_min_length], return_index=True)
        match_lengths[
            suffix_array.order[
                concat_ranges(
                    unique_lows, high[meets_min_length][first_indices] - unique_lows
                )
            ]
        ] = length
        is_new_match = min_lengths[starts] == length
        for item_idx, begin, end in set(
            zip(
                items.text_of[starts[is_new_match]],
                low[is_new_match],
                high[is_new_match],
            )
        ):
            for doc_idx in np.unique(shard.text_of[suffix_array.order[begin:end]]):
                item_ids_by_doc[doc_idx].add(item_ids[item_idx].as_py())

    matches_by_doc = [[] for _ in texts]
    covered_end = 0
    for position in np.flatnonzero(match_lengths):
        if position + match_lengths[position] > covered_end:
            doc_idx = shard.text_of[position]
            covered_end = position + match_lengths[position]
            matches_by_doc[doc_idx].append(
                (position - shard.starts[doc_idx], match_lengths[position])
            )
    return {
        "n_words": shard.word_counts(),
        "matches": matches_by_doc,
        "items": [list(matched_ids - {None}) for matched_ids in item_ids_by_doc],
    }


def _find_longest_matches(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    min_words: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix's match whenever it is longer than any in the task's earlier shards."""
    item_ids = block.value[0]
    items = _Sequence(*block.value[1:])
    best_lengths = np.full(len(items.symbols), max(min_words, 1) - 1)
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch.column(1), shard_bytes):
            shard = _Sequence.of(texts)
            lengths, positions = SuffixArray(shard.symbols).longest_matches(
                items.as_queries(shard)
            )
            improved_suffixes = np.flatnonzero(lengths > best_lengths)
            best_lengths[improved_suffixes] = lengths[improved_suffixes]
            item_indices = items.text_of[improved_suffixes]
            doc_indices = shard.text_of[positions[improved_suffixes]]
            yield pa.record_batch(
                {
                    "item_id": item_ids.take(item_indices),
                    "item_start": improved_suffixes - items.starts[item_indices],
                    "length": lengths[improved_suffixes],
                    "doc_id": batch.column(0)[row_slice].take(doc_indices),
                    "start": positions[improved_suffixes] - shard.starts[doc_indices],
                }
            )
