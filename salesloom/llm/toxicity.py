"""Score documents by their toxic passages, even when these are a small fraction of the text.

Each word has log-odds of appearing in a toxic document (``lexicon``). One linear scan finds all
maximal-scoring segments of a text (``segments``). In clean text their scores follow an
extreme-value distribution, which gives the number of such segments expected by chance for a text of
that length. Statistically significant segments are reported as passages, and their joint surprisal
is calibrated to a probability.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    pmod,
    size,
    zeroifnull,
)

from salesloom.llm.fitting import fit_logistic, sigmoid
from salesloom.llm.frames import sample_labelled_documents, pack_rows
from salesloom.llm.lexicon import Lexicon, TokenCounts, tokenize
from salesloom.llm.segments import (
    ChanceModel,
    Segment,
    joint_surprisal,
    find_maximal_segments,
)
from salesloom.llm.words import CONTINUATION_BYTES, Words, compute_minhashes, text_udf
from salesloom.sources.scratch import materialized

_NUM_FOLDS = 4
# Intercept (the log-odds of a text with no passages) and slope with respect to surprisal.
_PRIOR_CALIBRATION = np.array([-4.0, 0.6])

_PASSAGES_TYPE = (
    "array<struct<start: bigint, end: bigint, log_odds: double, expected: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by ``fit_toxicity``. Passages must have an E-value below ``max_expected``."""

    lexicon: Lexicon
    chance: ChanceModel
    max_expected: float
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    max_documents: int = 100_000,
    prior_mass: float = 2.0,
    min_log_odds: float = 2.5,
    max_expected: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model using only the texts of at most ``max_documents`` labelled documents.

    ``prior_mass`` and ``min_log_odds`` configure the ``lexicon``; every word is tested. Near
    duplicates share the weight of one document. The null distribution of segment scores and the
    calibration are fitted by four-fold cross-validation, scoring each fold with the lexicon of the
    other three. Null labels are ignored. Without examples of both classes no word is informative,
    and all texts get the same score.
    """
    if not 0 < max_expected < 1:
        raise ValueError("max_expected must lie between 0 and 1")
    sample = sample_labelled_documents(
        docs, labels, label_column, max_documents, id_column, text_column
    )
    minhash = text_udf(
        lambda texts: {"family": compute_minhashes(texts)}, "family bigint"
    )("text")["family"]
    sample = materialized(sample.withColumn("family", minhash))
    weights = sample.groupBy("family", "label").agg((1 / count("*")).alias("weight"))
    sample = sample.withColumn("fold", pmod("family", lit(_NUM_FOLDS)))
    weighted = sample.join(
        broadcast(weights.filter("weight < 1")), ["family", "label"], "left"
    )
    counts = TokenCounts.of(weighted.fillna({"weight": 1.0}), _NUM_FOLDS)

    folds = list(range(_NUM_FOLDS))
    train_folds = [[fold for fold in folds if fold != test_fold] for test_fold in folds]
    lexicon, *fold_lexicons = counts.lexicons(
        [folds, *train_folds], prior_mass, min_log_odds
    )
    lexicon_tuples = [tuple(fold_lexicon) for fold_lexicon in fold_lexicons]
    compute_peaks = partial(
        _compute_peaks_by_fold,
        lexicons=docs.sparkSession.sparkContext.broadcast(lexicon_tuples),
    )
    peak_stats = text_udf(compute_peaks, "n_words bigint, peaks array<double>")(
        "text", col("fold")
    )
    held_out = materialized(
        sample.select("label", peak_stats.alias("found")).select("label", "found.*")
    )
    peak_sum = aggregate("peaks", lit(0.0), lambda acc, peak: acc + peak)
    clean_totals = held_out.filter("not label").agg(
        *(zeroifnull(F.sum(column)) for column in (size("peaks"), peak_sum, "n_words"))
    )
    chance = ChanceModel.fit(*clean_totals.first(), floor=min_log_odds)
    calibration = _fit_calibration(held_out, chance, max_expected)
    return ToxicityModel(lexicon, chance, max_expected, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Return each input ``row``, its probability of being toxic as ``score``, and its ``passages``.

    A passage has ``start`` and ``end`` in code points, ``log_odds``, and ``expected`` (its E-value):
    the expected number of passages scoring at least as high in a clean text of the same length.
    No shuffle is required.

    Null and empty texts have no passages and get the same score as any text without one. Long texts
    are scanned in full. Only the text is read, so duplicate rows get the same result. Empty input
    returns no rows. All other columns are preserved in ``row``.
    """
    score_batch = partial(
        _score_texts,
        lexicon=docs.sparkSession.sparkContext.broadcast(tuple(model.lexicon)),
        chance=model.chance,
        max_expected=model.max_expected,
        calibration=model.calibration,
    )
    scored = text_udf(score_batch, f"score double, passages {_PASSAGES_TYPE}")(
        text_column
    )
    return pack_rows(docs, scored=scored).select("row", "scored.*")


def _find_segments(words: Words, lexicon: Lexicon) -> list[list[Segment]]:
    scores = lexicon.scores(words)
    segments = [[] for _ in words.counts]
    for row in np.unique(words.text_of[scores > 0]):
        segments[row] = find_maximal_segments(
            scores[words.bounds[row] : words.bounds[row + 1]]
        )
    return segments


def _passage_surprisal(
    peaks: list[float], n_words: int, chance: ChanceModel, max_expected: float
) -> float:
    """Return the joint surprisal of the segments that qualify as passages."""
    surprisals = (chance.surprise(peak, n_words) for peak in peaks)
    return joint_surprisal(
        [value for value in surprisals if value > -math.log(max_expected)]
    )


def _compute_peaks_by_fold(
    texts: list[bytes], folds: pa.Array, lexicons: Broadcast
) -> dict:
    n_words = np.zeros(len(texts), np.int64)
    peaks = [[] for _ in texts]
    for fold, lexicon in enumerate(lexicons.value):
        rows = np.flatnonzero(folds.to_numpy() == fold)
        words = tokenize([texts[row] for row in rows])
        n_words[rows] = words.counts
        for row, segments in zip(rows, _find_segments(words, Lexicon(*lexicon))):
            peaks[row] = [segment.score for segment in segments]
    return {"n_words": n_words, "peaks": peaks}


def _fit_calibration(
    held_out: DataFrame, chance: ChanceModel, max_expected: float
) -> np.ndarray:
    @arrow_udf("double")
    def surprisal_udf(peaks: pa.Array, n_words: pa.Array) -> pa.Array:
        rows = zip(peaks.to_pylist(), n_words.to_pylist())
        return pa.array(
            [_passage_surprisal(*row, chance, max_expected) for row in rows],
            pa.float64(),
        )

    examples = held_out.select(
        surprisal_udf("peaks", "n_words").alias("evidence"), "label"
    ).toArrow()
    examples = examples.sort_by([("evidence", "ascending"), ("label", "ascending")])
    features = np.column_stack([np.ones(len(examples)), examples["evidence"]])
    return fit_logistic(
        features, examples["label"].to_numpy(), _PRIOR_CALIBRATION, precision=1.0
    )


def _score_texts(
    texts: list[bytes],
    lexicon: Broadcast,
    chance: ChanceModel,
    max_expected: float,
    calibration: np.ndarray,
) -> dict:
    words = tokenize(texts)
    continuation_offsets = np.flatnonzero(words.is_any_of(CONTINUATION_BYTES))
    surprisals = np.zeros(len(texts))
    passages = [[] for _ in texts]
    for row, segments in enumerate(_find_segments(words, Lexicon(*lexicon.value))):
        n_words = words.counts[row]
        first_word = words.bounds[row]
        surprisals[row] = _passage_surprisal(
            [segment.score for segment in segments], n_words, chance, max_expected
        )
        for start, end, log_odds in segments:
            expected = math.exp(-chance.surprise(log_odds, n_words))
            if expected < max_expected:
                byte_span = (
                    words.starts[first_word + start],
                    words.ends[first_word + end - 1],
                )
                byte_offsets = [words.offsets[row], *byte_span]
                text_start, start, end = byte_offsets - np.searchsorted(
                    continuation_offsets, byte_offsets
                )
                passages[row].append(
                    (start - text_start, end - text_start, log_odds, expected)
                )
    scores = sigmoid(calibration[0] + calibration[1] * surprisals)
    return {"score": scores.round(9), "passages": passages}
