"""Vectorized tokenization that represents the words of a batch as offsets into one byte string.

Operators process texts through ``text_udf`` in fixed-size chunks, so a task's memory use depends
on the chunk size or the longest text, not on the partition size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from salesloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    slice_by_weight,
    mix64,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# UTF-8 bytes that do not start a code point.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and UTF-8 texts of each chunk of about ``chunk_bytes`` bytes.

    Texts are never split across chunks. Nulls become empty byte strings.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for rows in slice_by_weight(sizes, chunk_bytes):
        yield rows, [
            text or b"" for text in texts[rows].cast(pa.large_binary()).to_pylist()
        ]


def lowercase_texts(texts: list[bytes]) -> list[bytes]:
    """Apply Unicode lowercasing, mapping each code point to exactly one code point."""
    decoded = pa.array(
        [text.decode(errors="replace") for text in texts], pa.large_string()
    )
    return pc.utf8_lower(decoded).cast(pa.large_binary()).to_pylist()


def text_udf(
    chunk_fn: Callable[..., Mapping[str, Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build a UDF that maps a text column and any extra columns to a struct with ``schema``.

    ``chunk_fn`` receives a chunk of texts and the matching rows of the extra columns. It returns a
    mapping from field name to a sequence with one value per text.
    """
    result_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for rows, texts in iter_text_chunks(columns[0], chunk_bytes):
            values = chunk_fn(texts, *(column[rows] for column in columns[1:]))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # Marked nondeterministic so the optimizer cannot inline the UDF into a filter and run it twice.
    udf = arrow_udf(process_batch, result_type).asNondeterministic()
    return lambda text_column, *extra_columns: udf(
        col(text_column).cast("string"), *extra_columns
    )


class Words:
    """A batch of texts tokenized on ``separators``, which must include the newline byte.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at ``offsets[t]`` in ``data`` and
    contains ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITESPACE):
        self.separators = separators
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        is_separator = self.is_any_of(separators)
        transitions = np.flatnonzero(is_separator[1:] != is_separator[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_run_ids(self.counts)

    def is_any_of(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
        table = np.zeros(256, bool)
        table[list(byte_set)] = True
        return np.frombuffer(self.data.translate(table.tobytes()), bool)

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count each text's bytes that are in ``byte_set``, which must not include a newline."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.is_any_of(byte_set)), self.offsets)
        )

    @cached_property
    def spellings(self) -> pa.Array:
        """The words as an Arrow binary array."""
        offsets = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        values = pa.py_buffer(self.data.translate(None, self.separators))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, offsets, values]
        )

    def numbered(
        self, indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode all words, or those at ``indices``, returning ids and vocabulary."""
        words = self.spellings if indices is None else self.spellings.take(indices)
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its prefix, deterministic across tasks."""
        lengths = (self.ends - self.starts).clip(max=prefix_bytes)
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
        hashes += lengths.view(np.uint64) * 0x9E3779B97F4A7C15
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index, start in zip(pending, self.starts[pending]):
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[start : start + lengths[index]]
            )
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each word. Windows cross text boundaries."""
    windows = hashes
    for shift in range(1, width):
        windows = windows * 0x9E3779B97F4A7C15 + np.roll(hashes, -shift)
    return windows


def compute_minhashes(texts: list[bytes]) -> np.ndarray:
    """Compute each text's MinHash over five-word shingles. Near-duplicates usually share it."""
    words = Words(texts)
    shingles = mix64(window_hashes(words.hashes(), 5))
    minhashes = [
        (
            shingles[start : start + count - 4].min()
            if count > 4
            else xxhash.xxh64_intdigest(text)
        )
        for text, start, count in zip(texts, words.bounds, words.counts)
    ]
    return np.array(minhashes, np.uint64).view(np.int64)
