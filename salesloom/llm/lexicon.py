"""Score words by their log-odds ratio between toxic and clean documents, with Dirichlet priors.

Both classes use a Dirichlet prior over the vocabulary that adds the same small pseudocount to every
word, split in proportion to class size (following Monroe et al., 2008). Stems (fixed-length byte
prefixes of words) are scored first. A predictive stem shifts the prior of its words towards its own
score, so rare or unseen variants of a toxic word are still detected.

A word or stem gets its own score if its log-odds are both high and statistically significant. All
others are pooled into a single entry with slightly negative log-odds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    exp,
    expr,
    inline,
    least,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from salesloom.llm.words import PUNCTUATION, Words, iter_text_chunks, lowercase_texts
from salesloom.sources.scratch import materialized

STEM_BYTES = 4
# Cap each word's contribution to its stem's document count so one common word cannot dominate.
STEM_DOCUMENTS_PER_WORD = 10
FALSE_DISCOVERY_RATE = 0.3

_COUNTING_BYTES = 4 << 20


def tokenize(texts: list[bytes]) -> Words:
    """Split texts into lowercase words without ASCII punctuation for scoring."""
    return Words(lowercase_texts(texts), PUNCTUATION)


class Lexicon(NamedTuple):
    """Log-odds lookup by word hash, falling back to the stem hash and then to ``other``."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    other: float

    def scores(self, words: Words) -> np.ndarray:
        """Return the log-odds of each word."""
        fallback = _lookup_hashes(
            words.hashes(STEM_BYTES), self.stems, self.stem_scores, self.other
        )
        return _lookup_hashes(words.hashes(), self.words, self.word_scores, fallback)


@dataclass(frozen=True)
class TokenCounts:
    """Document frequencies of words and stems, with one column per fold and class.

    ``totals`` is indexed by fold, then by class (clean, toxic).
    """

    words: DataFrame
    stems: DataFrame
    totals: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, num_folds: int) -> "TokenCounts":
        """Count words and stems in examples with ``text``, ``label``, ``fold`` and ``weight``."""
        cell_columns = [f"cell_{cell}" for cell in range(2 * num_folds)]
        cell_sums = (
            expr(f"sum(if(cell = {cell}, weight, 0))") for cell in range(2 * num_folds)
        )
        cell = 2 * col("fold") + col("label").cast("int")
        word_counts = materialized(
            examples.select("text", cell.cast("int").alias("cell"), "weight")
            .mapInArrow(
                _count_document_frequencies,
                "word bigint, stem bigint, cell int, weight double",
            )
            .groupBy("word", "stem")
            .agg(*cell_sums)
            .toDF("word", "stem", *cell_columns)
        )
        sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in cell_columns]
        totals = np.reshape(word_counts.agg(*sum_exprs).first(), (num_folds, 2))
        scale = least(STEM_DOCUMENTS_PER_WORD / sum(map(col, cell_columns)), lit(1))
        capped_counts = word_counts.withColumns(
            {name: col(name) * scale for name in cell_columns}
        )
        return cls(
            word_counts,
            materialized(capped_counts.groupBy("stem").agg(*sum_exprs)),
            totals,
        )

    def lexicons(
        self, fold_sets: list[list[int]], prior_mass: float, min_log_odds: float
    ) -> list[Lexicon]:
        """Build one lexicon from the documents in each set of folds.

        Scoring and significance testing run in Spark. Only lexicon entries are collected to the
        driver.
        """
        totals = np.array([self.totals[folds].sum(axis=0) + 1 for folds in fold_sets])
        base_log_odds = np.log(totals[:, 1] / totals[:, 0])
        meets_threshold = col("score") >= min_log_odds
        is_significant = col("is_beyond_chance")

        stems = materialized(
            _with_significance_flag(
                _count_by_lexicon(self.stems, fold_sets, base_log_odds)
            )
            .withColumn("score", _log_odds(prior_mass, lit(0.0)))
            .filter(meets_threshold & is_significant)
            .select("lexicon", "stem", "score")
        )
        stem_priors = broadcast(stems.withColumnRenamed("score", "leaning"))
        prior_shift = zeroifnull("leaning")
        words = (
            _with_significance_flag(
                _count_by_lexicon(self.words, fold_sets, base_log_odds)
            )
            .join(stem_priors, ["lexicon", "stem"], "left")
            .withColumn("score", _log_odds(prior_mass, prior_shift))
            .withColumn(
                "telling", meets_threshold & ((prior_shift > 0) | is_significant)
            )
            # Also keep non-toxic words with a predictive stem, so they override the stem's score.
            .filter(col("telling") | (prior_shift > 0))
            .select("lexicon", "word", "score", "telling", "clean", "toxic")
        )
        word_table = words.toArrow().sort_by("word")
        stem_table = stems.toArrow()

        def build_lexicon(index: int) -> Lexicon:
            lexicon_words = word_table.filter(pc.field("lexicon") == index)
            lexicon_stems = stem_table.filter(pc.field("lexicon") == index)
            is_predictive = lexicon_words["telling"].to_numpy()
            counts = np.column_stack([lexicon_words["clean"], lexicon_words["toxic"]])
            pooled = totals[index] - counts[is_predictive].sum(axis=0)
            default_score = min(
                float(np.log(pooled[1] / pooled[0]) - base_log_odds[index]), 0.0
            )
            return Lexicon(
                words=lexicon_words["word"].to_numpy(),
                word_scores=np.where(
                    is_predictive, lexicon_words["score"].to_numpy(), default_score
                ),
                stems=lexicon_stems["stem"].to_numpy(),
                stem_scores=lexicon_stems["score"].to_numpy(),
                other=default_score,
            )

        return [build_lexicon(index) for index in range(len(fold_sets))]


def _count_by_lexicon(
    counts: DataFrame, fold_sets: list[list[int]], base_log_odds: np.ndarray
) -> DataFrame:
    """Explode each row per ``lexicon``, summing ``clean`` and ``toxic`` counts over its folds."""
    lexicon_structs = [
        struct(
            lit(index).alias("lexicon"),
            lit(float(baseline)).alias("base_log_odds"),
            sum(col(f"cell_{2 * fold}") for fold in folds).alias("clean"),
            sum(col(f"cell_{2 * fold + 1}") for fold in folds).alias("toxic"),
        )
        for index, (folds, baseline) in enumerate(zip(fold_sets, base_log_odds))
    ]
    return counts.select("*", inline(array(*lexicon_structs)))


def _log_odds(prior_mass: float, prior_shift: Column) -> Column:
    baseline = col("base_log_odds")
    toxic = col("toxic") + prior_mass * _sigmoid(baseline + prior_shift)
    clean = col("clean") + prior_mass * _sigmoid(-baseline - prior_shift)
    # With zero prior mass, a word that appears in no clean document has infinite odds.
    log_odds = (
        when(toxic == 0, -np.inf).when(clean == 0, np.inf).otherwise(log(toxic / clean))
    )
    return log_odds - baseline


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _with_significance_flag(counts: DataFrame) -> DataFrame:
    """Add the ``is_beyond_chance`` significance flag to the output of ``_count_by_lexicon``.

    Uses likelihood-ratio tests with the Benjamini-Hochberg step-up procedure within each lexicon.
    Each row has a minimum rank at which it is significant, so the procedure only needs row counts
    per minimum rank and avoids sorting the vocabulary.
    """

    def log_likelihood_term(observed: Column, log_odds: Column) -> Column:
        expected = doc_count * _sigmoid(log_odds)
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    doc_count = col("clean") + col("toxic")
    baseline = col("base_log_odds")
    # Tokens in only one or two documents are rarely significant, so omit them from the test count.
    test_counts = materialized(
        counts.groupBy("lexicon").agg((1 + count_if(doc_count > 2)).alias("tests"))
    )
    log_ratio = log_likelihood_term(col("clean"), -baseline) + log_likelihood_term(
        col("toxic"), baseline
    )
    expected_false_positives = col("tests") * exp(-log_ratio)
    min_rank = when(expected_false_positives <= 1, 1).otherwise(
        ceil(expected_false_positives / FALSE_DISCOVERY_RATE)
    )
    ranked = counts.join(broadcast(test_counts), "lexicon").withColumn(
        "needed_rank", min_rank
    )
    rank_window = Window.partitionBy("lexicon").orderBy("needed_rank")
    rank_cutoffs = materialized(
        ranked.groupBy("lexicon", "needed_rank")
        .count()
        .withColumn("rank", F.sum("count").over(rank_window))
        .filter("rank >= needed_rank")
        .groupBy("lexicon")
        .agg(F.max("rank").alias("last_passed"))
    )
    return ranked.join(broadcast(rank_cutoffs), "lexicon", "left").withColumn(
        "is_beyond_chance", col("needed_rank") <= zeroifnull("last_passed")
    )


def _lookup_hashes(
    hashes: np.ndarray, keys: np.ndarray, values: np.ndarray, default
) -> np.ndarray:
    indices = (
        pc.index_in(hashes.view(np.int64), pa.array(keys)).fill_null(-1).to_numpy()
    )
    return np.where(indices < 0, default, np.append(values, 0.0)[indices])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each word once per document, so repetition in one text cannot make it predictive."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _COUNTING_BYTES):
            words = tokenize(texts)
            hashes = words.hashes().view(np.int64)
            _, first_idx = np.unique(hashes + words.text_of, return_index=True)
            documents = (
                batch[row_slice]
                .select(["cell", "weight"])
                .take(words.text_of[first_idx])
            )
            tokens = {
                "word": hashes[first_idx],
                "stem": words.hashes(STEM_BYTES).view(np.int64)[first_idx],
            }
            table = pa.table(
                tokens | {name: documents[name] for name in ("cell", "weight")}
            )
            groups = table.group_by(["word", "stem", "cell"], use_threads=False)
            frequencies = groups.aggregate([("weight", "sum")])
            yield from frequencies.rename_columns({"weight_sum": "weight"}).to_batches()
