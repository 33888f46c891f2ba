"""A word-level suffix array for one shard, with vectorized search over many query suffixes."""

from collections.abc import Iterator

import numpy as np

from salesloom.llm.arrays import run_start_mask


class SuffixArray:
    """A suffix array over ``symbols``. ``order`` holds the start positions of the sorted suffixes.

    Symbols are non-negative integers. The last one is a sentinel that must not occur anywhere else
    or in any query.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search for every suffix of ``queries``, extending matches one symbol at a time.

        Yields ``length, starts, low, high``: the ``length`` symbols from each of ``starts`` occur
        at ``order[low:high]``. The sentinel -1 matches nothing, and ``queries`` must end with it.

        A suffix is pruned once all its occurrences continue those of the preceding suffix, so a
        long passage is scanned once rather than from each of its words.
        """
        starts = np.flatnonzero(queries >= 0)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = queries[starts + length]
            occurrences = high - low
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            active = low < high
            active[1:] &= (np.diff(starts) > 1) | ((high - low)[:-1] < occurrences[1:])
            length = length + 1
            starts = starts[active]
            low = low[active]
            high = high[active]
            yield length, starts, low, high

    def longest_matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of the longest match for each suffix of ``queries``."""
        indices = np.arange(len(queries))
        ends = indices.copy()
        offsets = np.zeros_like(indices)
        for length, starts, low, _ in self.search(queries):
            ends[starts], offsets[starts] = starts + length, self.order[low] - starts
        max_ends = np.maximum.accumulate(ends)
        match_starts = np.maximum.accumulate(np.where(ends == max_ends, indices, 0))
        return max_ends - indices, indices + offsets[match_starts]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each round sorts only the suffixes that are still tied."""
    count = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    depth = min(63 // symbol_bits, count)
    keys = np.zeros(count, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys[: count - offset] |= symbols[offset:]
    order = np.arange(count)
    positions = np.arange(count)
    ranks = np.empty(count, np.int64)
    while len(positions):
        key_order = np.argsort(keys)
        suffixes = order[positions] = order[positions][key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(positions * is_run_start)
        tied = ~(is_run_start & np.append(is_run_start[1:], True))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] * count + ranks[suffixes + depth]
        depth *= 2
    return order
