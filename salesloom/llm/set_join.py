"""Task-level filters for an exact set-similarity join (PPJoin, Xiao et al., 2008).

All sets share a global word order, rarest first. Any two sets with a Jaccard similarity of at
least ``t`` then pass each of these filters:

* prefix: their prefixes, the first ``size - ceil(t * size) + 1`` words of each, share a word;
* length: the larger set is at most ``1 / t`` times the size of the smaller;
* position: from their first shared word on, each has enough words left for the required overlap;
* bitmap: their parity bitmaps differ in no more bits than the sets may differ in words.
"""

from fractions import Fraction
from functools import cache, reduce
from operator import xor

import numpy as np
import pyarrow as pa

from salesloom.llm.arrays import (
    lengths_to_offsets,
    iter_pair_batches,
    concat_ranges,
    rows_left_in_run,
    run_start_mask,
    sum_runs,
    mix64,
    union_components,
)
from salesloom.llm.word_counts import cell_indices, tokenize

SIGNATURE_TYPE = """struct<
    digest: bigint, size: int, low: bigint, high: bigint, wide: binary, prefix: binary>"""

# Bytes per word in a packed prefix. Spark stores one binary value much faster than an array.
PREFIX_WORD_BYTES = 4

# 128 bits cannot distinguish large sets, so they also get a bitmap with a bit per word, up to a cap.
_LARGE_SET, _WIDEST_BITMAP = 160, 4096

# Each word's sort key packs its line index, frequency class and hash into one integer.
_LINE_BITS, _CLASS_BITS, _HASH_BITS = 10, 6, 48
_WORD_BITS = _CLASS_BITS + _HASH_BITS


def frequency_classes(word_counts: np.ndarray) -> np.ndarray:
    """Quantize word counts into 64 log-scale classes, which is enough for ordering words."""
    log_counts = np.log1p(word_counts)
    return (log_counts / max(log_counts.max(), 1) * ((1 << _CLASS_BITS) - 1)).astype(
        np.uint8
    )


def compute_signatures(
    lines: list[bytes], classes: np.ndarray, threshold: Fraction
) -> pa.Array:
    """Return a ``SIGNATURE_TYPE`` struct for each line's word set.

    ``low`` and ``high`` are the two halves of its 128-bit parity bitmap.
    """
    batch_size = 1 << _LINE_BITS
    batches = (
        lines[start : start + batch_size] for start in range(0, len(lines), batch_size)
    )
    return pa.concat_arrays(
        [_compute_signatures(batch, classes, threshold) for batch in batches]
    )


def _compute_signatures(
    lines: list[bytes], classes: np.ndarray, threshold: Fraction
) -> pa.Array:
    words = tokenize(lines)
    hashes = words.hashes()
    word_keys = (
        classes[cell_indices(hashes)].astype(np.uint64) << _HASH_BITS
        | hashes >> 64 - _HASH_BITS
    )
    keys = np.sort(words.text_of.view(np.uint64) << _WORD_BITS | word_keys)
    keys = keys[run_start_mask(keys)]
    line_ids = (keys >> _WORD_BITS).view(np.int64)
    word_keys = keys & (1 << _WORD_BITS) - 1
    sizes = np.bincount(line_ids, minlength=len(lines))
    bounds = lengths_to_offsets(sizes)

    bitmaps = np.zeros(2 * len(lines), np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        2 * line_ids + (word_keys >> 6 & 1).view(np.int64),
        1 << (word_keys & 63),
    )
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_sizes = np.minimum(sizes, max_unmatched + 1)
    prefixes = (word_keys[concat_ranges(bounds[:-1], prefix_sizes)] >> 8).astype(
        f"<u{PREFIX_WORD_BYTES}"
    )
    offsets = lengths_to_offsets(PREFIX_WORD_BYTES * prefix_sizes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(prefixes)]
    fields = {
        "digest": sum_runs(mix64(word_keys), bounds).view(np.int64),
        "size": sizes.astype(np.int32),
        "low": bitmaps.view(np.int64)[0::2],
        "high": bitmaps.view(np.int64)[1::2],
        "wide": _build_wide_bitmaps(word_keys.view(np.int64), bounds),
        "prefix": pa.Array.from_buffers(pa.binary(), len(lines), buffers),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_wide_bitmaps(word_keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a parity bitmap of power-of-two width for each large set, and null for other sets."""
    bitmaps = [None] * (len(bounds) - 1)
    for line in np.flatnonzero(np.diff(bounds) > _LARGE_SET):
        line_words = word_keys[bounds[line] : bounds[line + 1]]
        width = min(1 << len(line_words).bit_length(), _WIDEST_BITMAP)
        bitmaps[line] = np.packbits(
            np.bincount(line_words % width, minlength=width) % 2
        ).tobytes()
    return pa.array(bitmaps, pa.binary())


def candidate_groups(
    tiles: pa.RecordBatch, heads: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Apply the length, position and bitmap filters to sets that share a prefix word.

    Returns ``set_id`` and ``group``, such that any pair that passes shares a group. A group's id is
    a representative set id, so the same sets usually form the same group under each prefix word.
    """
    tile_keys = np.cumsum(heads) << 40
    tiles = tiles.take(np.argsort(tile_keys | tiles["size"].to_numpy()))
    ids = tiles["set_id"].to_numpy()
    bitmaps = _extract_bitmaps(tiles)
    sizes = tiles["size"].to_numpy().astype(np.int64)
    remaining_words = sizes - tiles["position"].to_numpy()
    numerator, denominator = threshold.as_integer_ratio()
    # Maximum size of a matching set, given the remaining words. At position 0 this is ``size / t``.
    max_match_sizes = (
        remaining_words * (numerator + denominator) // numerator - sizes
    ).clip(min=0)
    candidate_ends = np.searchsorted(
        tile_keys | sizes, tile_keys | max_match_sizes, "right"
    )

    id_order = np.argsort(ids)
    nodes = np.argsort(id_order)
    roots = np.arange(len(ids))
    for left, right in iter_pair_batches(
        (candidate_ends - np.arange(len(ids)) - 1).clip(min=0)
    ):
        size_sums = sizes[left] + sizes[right]
        passes = _meets_jaccard_threshold(remaining_words[right], size_sums, threshold)
        passes &= _meets_jaccard_threshold(
            (size_sums - _hamming_distance(bitmaps, left, right)) // 2,
            size_sums,
            threshold,
        )
        large = np.flatnonzero(passes & (sizes[left] > _LARGE_SET))
        distances = _wide_hamming_distance(tiles["wide"], left[large], right[large])
        passes[large] = _meets_jaccard_threshold(
            (size_sums[large] - distances) // 2, size_sums[large], threshold
        )
        union_components(roots, nodes[left[passes]], nodes[right[passes]])
    has_candidate = np.bincount(roots)[roots[nodes]] > 1
    groups = tiles["crowd"].fill_null(pa.array(ids[id_order[roots[nodes]]]))
    return pa.record_batch({"set_id": ids, "group": groups}).filter(has_candidate)


def verified_matches(
    tiles: pa.RecordBatch, heads: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity. Each tile must be sorted by ``first``.

    For each ``set_id`` with a match, returns the number of ``similar`` lines, the ``earliest``
    position among the set and its matches, and one ``linked`` set. The links form the same connected
    components as the matches. A pair is counted only in the first group that contains both sets.
    """
    sizes = tiles["size"].to_numpy().astype(np.int64)
    sides = tiles["side"].to_numpy()
    copy_counts = tiles["copies"].to_numpy()
    bitmaps = _extract_bitmaps(tiles)
    words = tokenize(tiles["line"].cast(pa.large_binary()).to_pylist())
    word_sets = [
        set(ids.tolist()) for ids in np.split(words.numbered()[0], words.bounds[1:-1])
    ]
    earlier_groups = [set(groups) for groups in tiles["earlier_groups"].to_pylist()]

    match_counts = np.zeros(len(tiles), np.int64)
    earliest_rows = np.arange(len(tiles))
    roots = np.arange(len(tiles))
    for left, right in iter_pair_batches(rows_left_in_run(heads)):
        size_sums = sizes[left] + sizes[right]
        passes = _meets_jaccard_threshold(
            (size_sums - _hamming_distance(bitmaps, left, right)) // 2,
            size_sums,
            threshold,
        )
        passes &= sides[left] + sides[right] == 0
        left, right = left[passes], right[passes]
        overlaps = [
            (
                len(word_sets[i] & word_sets[j])
                if earlier_groups[i].isdisjoint(earlier_groups[j])
                else 0
            )
            for i, j in zip(left.tolist(), right.tolist())
        ]
        is_match = _meets_jaccard_threshold(
            np.array(overlaps, np.int64), size_sums[passes], threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copy_counts[right])
        np.add.at(match_counts, right, copy_counts[left])
        np.minimum.at(earliest_rows, right, left)
        union_components(roots, left, right)
    columns = {
        "set_id": tiles["set_id"],
        "linked": tiles["set_id"].take(_build_block_links(roots, sides)),
        "similar": match_counts,
        "earliest": tiles["first"].take(earliest_rows),
    }
    return pa.record_batch(columns).filter(match_counts > 0)


def _build_block_links(roots: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Link each row to the first row in its block with the same root, and that row to the root.

    The many tiles of a skewed bucket then emit nearly the same links, so few survive deduplication.
    """
    _, first_rows, block_ids = np.unique(
        3 * roots + sides, return_index=True, return_inverse=True
    )
    links = first_rows[block_ids]
    links[first_rows] = roots[first_rows]
    return links


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def _extract_bitmaps(tiles: pa.RecordBatch) -> list[np.ndarray]:
    return [tiles[half].to_numpy().view(np.uint64) for half in ("low", "high")]


def _hamming_distance(
    bitmaps: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return sum(np.bitwise_count(half[left] ^ half[right]) for half in bitmaps)


def _wide_hamming_distance(
    bitmaps: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return Hamming distances after XOR-folding each right bitmap to the width of the left.

    The right bitmap must be at least as wide as the left one.
    """
    get_bitmap = cache(lambda row: bitmaps[row].as_py())

    def folded_distance(narrow: bytes, wide: bytes) -> int:
        chunks = (
            wide[start : start + len(narrow)]
            for start in range(0, len(wide), len(narrow))
        )
        return reduce(
            xor, map(int.from_bytes, chunks), int.from_bytes(narrow)
        ).bit_count()

    pairs = zip(left.tolist(), right.tolist())
    return np.array(
        [folded_distance(get_bitmap(i), get_bitmap(j)) for i, j in pairs], np.int64
    )
