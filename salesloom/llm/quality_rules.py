"""Keep documents whose lines are mostly content, as labelled by a conditional random field.

Each non-blank line is represented by surface and position features. The Viterbi algorithm then
finds the best sequence of content and boilerplate labels, so ambiguous lines tend to take their
neighbours' label. Two base rules apply first: a ten-word minimum and a limit on repetition.

``RULE_MODEL`` has hand-tuned weights. ``fit_line_model`` adapts them to a corpus.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count_distinct, posexplode, xxhash64

from salesloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    sum_runs,
)
from salesloom.llm.crf import ChainModel
from salesloom.llm.frames import sample_labelled_documents, pack_rows
from salesloom.llm.surface import SURFACE_FEATURES, extract_surface_features
from salesloom.llm.words import (
    CONTINUATION_BYTES,
    Words,
    compute_minhashes,
    text_udf,
    window_hashes,
)
from salesloom.sources.scratch import materialized

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Line feature weights in log-odds. Positive values indicate boilerplate.
RULE_WEIGHTS = {
    "shortness": 2.0,
    "markup_signs": 8.0,
    "exclamations": 5.0,
    "capitals": 6.0,
    "digits": 4.0,
    "overlong_words": 3.0,
    "stutter": 8.0,
    "repeated_words": 3.0,
    "sentence_marks": -1.0,
    "ends_like_a_sentence": -1.0,
    "stock_phrase": 6.0,
    "seen_before": 5.0,
    "short_at_an_edge": 1.0,
    "shorter_than_usual": 1.0,
    "share_of_document": -1.0,
    "constant": -3.0,
}
_POSITION_FEATURES = [name for name in RULE_WEIGHTS if name not in SURFACE_FEATURES]
RULE_MODEL = ChainModel(
    np.array([RULE_WEIGHTS[name] for name in (*SURFACE_FEATURES, *_POSITION_FEATURES)]),
    np.array([[0.0, -1.0], [-1.0, 0.0]]),
)

# Common phrases in legal notices and site navigation. Only applied to lines of at most 200 bytes.
_BOILERPLATE_PATTERN = re.compile(
    b"all rights reserved|copyright|licen[sc]e|privacy policy|terms of (use|service)|cookies"
    b"|subscribe|newsletter|sign (in|up)|log ?in|read more|skip to|javascript"
)
_TEMPLATE_DOCUMENTS = 5
_TRAINING_CHAIN_LENGTH = 32

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, content_share double, boilerplate_lines array<int>"
)


def assess_quality(
    docs: DataFrame,
    model: ChainModel = RULE_MODEL,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Return each input ``row`` with its metrics, line labels and ``kept`` flag, without a shuffle.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in repeated
    5-grams). ``base_failed`` flags too few words or too much repetition. ``boilerplate_lines`` has
    zero-based line numbers, and ``content_share`` is the fraction of words in the remaining lines.

    Null, empty and blank texts have zero counts and are not kept. Long texts are not truncated.
    Results depend only on the text, so duplicates get the same result and ids are not read. Label
    ties resolve to content. Empty input returns no rows. Other columns are preserved in ``row``.
    """
    metrics_udf = text_udf(
        partial(_compute_quality_metrics, model=model), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return (
        pack_rows(docs, measured=metrics_udf(text_column))
        .select("row", "measured.*")
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )


def filter_by_quality(
    docs: DataFrame, model: ChainModel = RULE_MODEL, **options
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality`` with ``options``, unchanged."""
    return assess_quality(docs, model, **options).filter("kept").select("row.*")


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    max_documents: int = 3000,
    max_lines: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ChainModel:
    """Train on at most ``max_lines`` lines of at most ``max_documents`` labelled documents.

    Line labels are derived by weak supervision: a line is boilerplate if its document is labelled 0
    or it appears in several otherwise different documents. All other lines are content. Returns
    ``RULE_MODEL`` if there are no training lines.
    """
    examples = sample_labelled_documents(
        docs, labels, label_column, max_documents, id_column, text_column
    )
    features_udf = text_udf(
        _extract_line_features,
        "family bigint, line array<bigint>, features array<array<double>>",
    )
    lines = materialized(
        examples.select(
            "label", xxhash64("text").alias("document"), features_udf("text").alias("d")
        )
        .select(
            "label",
            "document",
            "d.family",
            posexplode(arrays_zip("d.line", "d.features")),
        )
        .select("label", "document", "family", "pos", "col.*")
    )
    doc_frequencies = lines.groupBy("line").agg(
        count_distinct("family").alias("families")
    )
    is_boilerplate = ~col("label") | (col("families") >= _TEMPLATE_DOCUMENTS)
    sample = (
        lines.dropDuplicates(["document", "label", "pos"])
        .join(doc_frequencies, "line")
        .orderBy("document", "label", "pos")
        .limit(max_lines)
        .select("pos", "features", is_boilerplate.cast("int").alias("boilerplate"))
        .toArrow()
    )
    features = sample["features"].combine_chunks().flatten().to_numpy()
    chain_starts = np.flatnonzero(
        sample["pos"].to_numpy() % _TRAINING_CHAIN_LENGTH == 0
    )
    return RULE_MODEL.fitted(
        features.reshape(-1, len(RULE_WEIGHTS)),
        sample["boilerplate"].to_numpy(),
        np.append(chain_starts, len(sample)),
    )


class _Lines:
    """The non-blank lines of a batch. Text ``t`` spans lines ``bounds[t]`` to ``bounds[t + 1]``."""

    def __init__(self, texts: list[bytes]):
        self.texts = []
        line_numbers = []
        is_duplicate = []
        offsets = [0]
        for text in texts:
            first_seen = {}
            for line_number, line in enumerate(text.split(b"\n")):
                if line and not line.isspace():
                    self.texts.append(line)
                    line_numbers.append(line_number)
                    is_duplicate.append(
                        first_seen.setdefault(line, line_number) != line_number
                    )
            offsets.append(len(line_numbers))
        self.numbers = np.array(line_numbers, np.int32)
        self.bounds = np.array(offsets)
        self.seen_before = np.array(is_duplicate, bool)
        self.words = Words(self.texts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return sum_runs(values, self.bounds)

    def features(self, hashes: np.ndarray) -> np.ndarray:
        surface = extract_surface_features(self.words, hashes)
        counts = self.words.counts
        text_ids = lengths_to_run_ids(np.diff(self.bounds))
        share = counts / self.per_text(counts)[text_ids]
        is_first_or_last = (
            run_start_mask(text_ids) | run_start_mask(text_ids[::-1])[::-1]
        )
        position_features = {
            "stock_phrase": [
                len(line) <= 200 and bool(_BOILERPLATE_PATTERN.search(line.lower()))
                for line in self.texts
            ],
            "seen_before": self.seen_before,
            "short_at_an_edge": is_first_or_last * (1 - share) * (counts <= 16),
            "shorter_than_usual": (1 - share * np.diff(self.bounds)[text_ids]).clip(
                min=0
            ),
            "share_of_document": share,
            "constant": np.ones(len(counts)),
        }
        return np.column_stack(
            [surface, *(position_features[name] for name in _POSITION_FEATURES)]
        )


def _compute_quality_metrics(texts: list[bytes], model: ChainModel) -> dict:
    lines = _Lines(texts)
    words, hashes = lines.words, lines.words.hashes()
    is_boilerplate = model.decode(lines.features(hashes), lines.bounds)
    n_words = lines.per_text(words.counts)
    word_bytes = sum_runs(words.ends - words.starts, words.bounds)
    return {
        "n_words": n_words,
        "word_chars": lines.per_text(
            word_bytes - words.count_bytes(CONTINUATION_BYTES)
        ),
        "n_symbols": lines.per_text(words.count_bytes(SYMBOLS)),
        "n_dup_lines": lines.per_text(lines.seen_before),
        "n_repeat_words": _count_repeated_words(words, hashes, n_words),
        "content_share": lines.per_text(words.counts * ~is_boilerplate)
        / n_words.clip(min=1),
        "boilerplate_lines": pa.ListArray.from_arrays(
            lengths_to_offsets(lines.per_text(is_boilerplate)),
            lines.numbers[is_boilerplate],
        ),
    }


def _count_repeated_words(
    words: Words, hashes: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Count the words in repeated n-grams per text. Hash matches are verified word by word."""

    def find_duplicates(starts: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        order = np.lexsort(keys) if len(keys) > 1 else np.argsort(*keys)
        is_run_start = run_start_mask(*(key[order] for key in keys))
        return starts[order[~(is_run_start & np.roll(is_run_start, -1))]]

    text_ids = lengths_to_run_ids(n_words)
    offsets = lengths_to_offsets(n_words)
    starts = concat_ranges(offsets[:-1], (n_words - REPEAT_WINDOW + 1).clip(min=0))
    ngram_keys = window_hashes(hashes, REPEAT_WINDOW) + text_ids.view(np.uint64)
    starts = find_duplicates(starts, ngram_keys[starts])
    word_ids = (words.numbered(starts + shift)[0] for shift in range(REPEAT_WINDOW))
    starts = find_duplicates(starts, text_ids[starts], *word_ids)
    covered = np.zeros(len(hashes), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return sum_runs(covered, offsets)


def _extract_line_features(texts: list[bytes]) -> dict:
    """Return each text's near-duplicate group key (MinHash), line hashes and line features."""
    lines = _Lines(texts)
    features = lines.features(lines.words.hashes()).ravel()
    vectors = pa.ListArray.from_arrays(
        range(0, len(features) + 1, len(RULE_WEIGHTS)), features
    )
    line_hashes = np.array(
        [xxhash.xxh64_intdigest(line) >> 1 for line in lines.texts], np.int64
    )
    return {
        "family": compute_minhashes(texts),
        "line": pa.ListArray.from_arrays(lines.bounds, line_hashes),
        "features": pa.ListArray.from_arrays(lines.bounds, vectors),
    }
