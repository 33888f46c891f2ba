"""Linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of ``features @ weights`` over elements labelled true, plus
``transitions[a, b]`` for each transition from label ``a`` to ``b``. Sequences are concatenated into
flat arrays, and ``offsets`` holds each sequence's start followed by the end of the last one.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from salesloom.llm.fitting import fit_map_weights


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights and a 2x2 transition matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels per sequence using Viterbi. Ties resolve to false."""
        emissions = (features @ self.weights).tolist()
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        labels = [False] * len(emissions)
        for start, end in pairwise(np.unique(offsets).tolist()):
            best_false = 0.0
            best_true = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                to_false = best_false + false_to_false, best_true + true_to_false
                to_true = best_false + false_to_true, best_true + true_to_true
                backpointers.append(
                    (to_false[1] > to_false[0], to_true[1] > to_true[0])
                )
                best_false = max(to_false)
                best_true = max(to_true) + emission
            labels[end - 1] = best_true > best_false
            for position in range(end - 1, start, -1):
                labels[position - 1] = backpointers[position - 1 - start][
                    labels[position]
                ]
        return np.array(labels, bool)

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        precision: float = 1.0,
    ) -> "ChainModel":
        """Fit a MAP model to non-empty labelled sequences, using this model as the prior mean."""
        prior_mean = np.append(self.weights, self.transitions)
        fitted_params = fit_map_weights(
            lambda params: _unflatten_model(params).loss(features, labels, offsets),
            prior_mean,
            precision,
        )
        return _unflatten_model(fitted_params)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and gradient with the forward-backward algorithm."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        positions_by_step = [
            starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
        ]
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for positions in positions_by_step:
            incoming = forward[positions - 1, :, None] + self.transitions
            forward[positions] += np.logaddexp(incoming[:, 0], incoming[:, 1])
        for positions in reversed(positions_by_step):
            outgoing = (
                self.transitions
                + (emissions[positions] + backward[positions])[:, None, :]
            )
            backward[positions - 1] = np.logaddexp(outgoing[:, :, 0], outgoing[:, :, 1])
        log_partition = np.logaddexp(*forward[offsets[1:] - 1].T)
        backward -= np.repeat(log_partition, lengths)[:, None]

        next_positions = np.delete(np.arange(len(features)), starts)
        suffix_scores = (emissions + backward)[next_positions, None, :]
        expected_transitions = np.exp(
            forward[next_positions - 1, :, None] + self.transitions + suffix_scores
        ).sum(axis=0)
        expected = np.append(
            np.exp(forward + backward)[:, 1] @ features, expected_transitions
        )
        observed_transitions = np.bincount(
            2 * labels[next_positions - 1] + labels[next_positions], minlength=4
        )
        observed = np.append(labels @ features, observed_transitions)
        score = observed @ np.append(self.weights, self.transitions)
        return log_partition.sum() - score, expected - observed


def _unflatten_model(params: np.ndarray) -> ChainModel:
    return ChainModel(params[:-4], params[-4:].reshape(2, 2))
