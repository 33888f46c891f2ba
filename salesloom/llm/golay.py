"""Fuzzy hashing of 23-bit words with the perfect binary Golay code.

Every word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word and its
one-bit neighbours all decode to that codeword, unless the word is at distance exactly 3, in which
case they decode to six codewords. Two words that differ in at most two bits share a neighbour, and
therefore a codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
MAX_NEARBY_CODEWORDS = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_index_deltas() -> np.ndarray:
    """Build the XOR masks that map a word's top bits to the indices of its nearby codewords.

    Rows are indexed by syndrome and padded with -1.
    """
    bits = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bits, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flip_masks = np.array([0, *bits])
    deltas = (
        errors[_compute_syndromes(errors[:, None] ^ flip_masks)] ^ flip_masks
    ) >> CHECK_BITS
    distinct = (list(dict.fromkeys(row)) for row in deltas.tolist())
    return np.array(
        [row + [-1] * (MAX_NEARBY_CODEWORDS - len(row)) for row in distinct], np.int16
    )


_INDEX_DELTAS = _build_index_deltas()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word: the nearest, then any neighbours, padded with -1."""
    deltas = _INDEX_DELTAS[_compute_syndromes(words)]
    return np.where(deltas < 0, -1, deltas ^ (words >> CHECK_BITS)[:, None])
