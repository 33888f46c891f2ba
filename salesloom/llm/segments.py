"""Find maximal-scoring segments in a sequence and estimate their statistical significance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The half-open range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the prefix sums at its boundaries.

    ``lower`` is the index of the nearest earlier candidate with a smaller ``total_before``.
    """

    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order, in linear time (Ruzzo and Tompa, 1999).

    This is equivalent to taking the highest-scoring segment and recursing on both sides of it.
    No segment has a prefix or suffix that sums to 0.
    """
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    candidates: list[_Candidate] = []
    for pos in np.flatnonzero(scores > 0).tolist():
        total_before, total_after = prefix_sums[pos : pos + 2].tolist()
        start, prev_idx = pos, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].total_before >= total_before:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].total_after >= total_after:
                break
            merged = candidates[prev_idx]
            del candidates[prev_idx:]
            start = merged.start
            total_before = merged.total_before
            prev_idx = merged.lower
        candidates.append(
            _Candidate(start, pos + 1, total_before, total_after, prev_idx)
        )
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]


@dataclass(frozen=True)
class ChanceModel:
    """The extreme-value null distribution of segment scores (Karlin and Altschul, 1990, 1993).

    In ``n`` elements, ``rate * n * exp(-decay * score)`` segments are expected to reach a score.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_segments: int, score_sum: float, n_elements: int, floor: float
    ) -> "ChanceModel":
        """Fit the model from the count and sum of the segment scores of at least ``floor``.

        With few segments, the decay is shrunk towards 1, its theoretical value for log-odds scores.
        """
        decay = (n_segments + 5) / (score_sum - n_segments * floor + 5)
        return cls(
            (n_segments + 1) / (n_elements + 1000) * math.exp(decay * floor), decay
        )

    def surprise(self, score: float, n_elements: int) -> float:
        """Return the negative log of the E-value: the count of such segments expected by chance."""
        return self.decay * score - math.log(self.rate * n_elements)


def joint_surprisal(surprisals: Sequence[float]) -> float:
    """Return the negative log of the segments' joint probability, using the sum statistic."""
    count, total = len(surprisals), sum(surprisals)
    if not count:
        return 0.0
    joint = (
        total
        - (count - 1) * math.log(total)
        + math.lgamma(count + 1)
        + math.lgamma(count)
    )
    return max(joint, *surprisals)
