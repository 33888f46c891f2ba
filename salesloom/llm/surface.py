"""Language-independent surface features of lines and documents, used by the quality models."""

import string

import numpy as np

from salesloom.llm.arrays import run_start_mask, sum_runs
from salesloom.llm.words import Words

SURFACE_FEATURES = (
    "shortness",
    "markup_signs",
    "exclamations",
    "capitals",
    "digits",
    "overlong_words",
    "stutter",
    "repeated_words",
    "sentence_marks",
    "ends_like_a_sentence",
)


def extract_surface_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a matrix of ``SURFACE_FEATURES`` with one row per text and values in [0, 1]."""
    lengths = words.ends - words.starts
    word_count = words.counts.clip(min=1)
    byte_count = sum_runs(lengths, words.bounds).clip(min=1)
    text_bits = len(words.counts).bit_length()
    word_keys = words.text_of.view(np.uint64) << 64 - text_bits | hashes >> text_bits
    last_bytes = np.frombuffer(words.data, np.uint8)[
        np.append(1, words.ends)[words.bounds[1:]] - 1
    ]
    features = {
        "shortness": np.exp(-words.counts / 8),
        "markup_signs": 2 * words.count_bytes(b"#*$%&|<>{}[]^~_=\\") / word_count,
        "exclamations": 2 * words.count_bytes(b"!") / word_count,
        "capitals": words.count_bytes(string.ascii_uppercase.encode()) / byte_count,
        "digits": words.count_bytes(string.digits.encode()) / byte_count,
        "overlong_words": sum_runs(lengths * (lengths > 32), words.bounds) / byte_count,
        "stutter": sum_runs(~run_start_mask(word_keys), words.bounds) / word_count,
        "repeated_words": sum_runs(~run_start_mask(np.sort(word_keys)), words.bounds)
        / word_count,
        "sentence_marks": 2 * words.count_bytes(b".,;:?") / word_count,
        "ends_like_a_sentence": np.isin(last_bytes, list(b".?!\"')"))
        & (words.counts > 0),
    }
    return np.column_stack([features[name] for name in SURFACE_FEATURES]).clip(max=1)
