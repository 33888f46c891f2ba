"""Small NumPy steps on the flat, ragged arrays that a task works with."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first one or differs from the row before it."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two consecutive bounds, 0 for an empty run."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``limit``, or hold a single heavier element."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values: the last step of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def rows_left_in_run(heads: np.ndarray) -> np.ndarray:
    """For each row, how many rows follow it before the next head."""
    ends = np.append(np.flatnonzero(heads)[1:], len(heads))
    return ends[np.cumsum(heads) - 1] - np.arange(len(heads)) - 1


def iter_pair_batches(partners: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair row ``i`` with the ``partners[i]`` rows after it, a bounded number at a time."""
    numbers = np.arange(len(partners))
    for rows in slice_by_weight(partners, 1 << 18):
        yield np.repeat(numbers[rows], partners[rows]), concat_ranges(
            numbers[rows] + 1, partners[rows]
        )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add links to ``roots``, which holds for each node the lowest node connected to it."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above
