"""Score document quality from text and site-level priors, using hierarchical empirical Bayes.

A logistic regression gives each text a probability of being good. Documents are grouped by path,
and paths by host. The variance of true quality between hosts, and between the paths of a host, is
estimated from grouped sums by the method of moments (Jewell's hierarchical credibility model). A
host's share of good documents is shrunk towards that of the corpus, and a path's towards that of
its host, with stronger shrinkage for smaller groups. The path's estimate then replaces the
classifier's prior. If sites do not differ, only the text distinguishes documents.

Host and path estimates are leave-one-out, so a document's own evidence is not counted twice.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    var_pop,
    xxhash64,
)

from salesloom.llm.fitting import fit_logistic, sigmoid
from salesloom.llm.frames import sample_labelled_documents
from salesloom.llm.surface import SURFACE_FEATURES, extract_surface_features
from salesloom.llm.words import Words, text_udf
from salesloom.operators.joins import join_summary
from salesloom.sources.scratch import materialized

_WORD_BUCKETS = 128
_NUM_FEATURES = 1 + len(SURFACE_FEATURES) + _WORD_BUCKETS
# Clip site priors away from 0 and 1 so that a confident text score can still override them.
_MIN_SHARE = 0.02


@dataclass(frozen=True)
class TextClassifier:
    """The model returned by ``fit_text_classifier``.

    ``prior`` is the share of good documents in the training set. ``separation`` is the difference
    in mean predicted probability between good and bad documents.
    """

    weights: np.ndarray
    prior: float
    separation: float


def url_host(url: Column | str) -> Column:
    """Return a URL's lowercased host without ``www.`` or ``m.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory of a URL's path, or an empty string if it has none."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def fit_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    max_documents: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextClassifier:
    """Fit on the surface features and hashed words of at most ``max_documents`` labelled texts.

    Null labels are ignored. With no training examples, the model predicts 0.5 for every text.
    """

    def featurize(texts: list[bytes]) -> dict:
        flat = _extract_features(Words(texts)).astype(np.float32).ravel()
        return {
            "features": pa.ListArray.from_arrays(
                range(0, flat.size + 1, _NUM_FEATURES), flat
            )
        }

    sample = sample_labelled_documents(
        docs, labels, label_column, max_documents, id_column, text_column
    )
    features_col = text_udf(featurize, "features array<float>")("text")[
        "features"
    ].alias("features")
    examples = sample.select(
        xxhash64("text", "label").alias("hash"), "label", features_col
    )
    examples = examples.toArrow().sort_by("hash")
    flat = examples["features"].combine_chunks().flatten().to_numpy()
    features = flat.reshape(-1, _NUM_FEATURES).astype(float)
    targets = examples["label"].to_numpy()
    weights = fit_logistic(features, targets, np.zeros(_NUM_FEATURES), precision=0.3)
    prior = (targets.sum() + 1) / (len(targets) + 2)
    covariance = sigmoid(features @ weights) @ (targets - prior) / max(len(targets), 1)
    separation = np.clip(covariance / (prior * (1 - prior)), 0.05, 1)
    return TextClassifier(weights, float(prior), float(separation))


def classify_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    *,
    host: Column,
    path: Column,
    min_score: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the columns of ``with_site_posteriors``, and ``kept`` for each row.

    For pages with a URL, pass ``url_host(url)`` as ``host`` and ``url_section(url)`` as ``path``.

    A null host or path forms its own group. Null, empty and blank texts score 0, and long texts
    are not truncated. Every row is counted and scored, even if it is a duplicate or has a null id.
    The ``min_score`` threshold is inclusive. Empty input returns no rows, and other columns are
    not read.
    """

    def score_texts(texts: list[bytes]) -> dict:
        words = Words(texts)
        return {
            "score": sigmoid(_extract_features(words) @ classifier.weights)
            * (words.counts > 0)
        }

    scored = docs.select(
        col(id_column).alias("doc_id"),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        text_udf(score_texts, "score double")(text_column)["score"].alias("text_score"),
    )
    posteriors = with_site_posteriors(
        materialized(scored), classifier.prior, classifier.separation
    )
    return posteriors.withColumn("kept", col("score") >= min_score)


def with_site_posteriors(
    scored: DataFrame, prior: float, separation: float
) -> DataFrame:
    """Add ``host_quality``, ``path_quality`` and the posterior probability ``score``.

    ``scored`` has ``host``, ``path`` and a classifier's ``text_score``. It is read twice, so
    materialize it first. ``prior`` and ``separation`` are as in ``TextClassifier``.
    """
    # Rescale the probability so that its mean is 1 for good documents and 0 for bad ones.
    vote = prior + (col("text_score") - prior) / separation
    rows = scored.withColumn("site", struct("host", "path"))
    path_stats = materialized(
        rows.groupBy("site")
        .agg(
            count("*").alias("n"),
            F.sum(vote).alias("votes"),
            var_pop(vote).alias("variance"),
        )
        .withColumn("host_key", struct("site.host"))
    )
    variances = _Spread.of(path_stats)
    site_stats = materialized(
        join_summary(path_stats, _aggregate_by_host(path_stats, variances), "host_key")
    )

    n, votes = col("n"), col("votes")
    loo_n, loo_votes = n - 1, votes - vote
    weight = (
        col("host_weight") - variances.weighed(n, n) + variances.weighed(loo_n, loo_n)
    )
    total = (
        col("host_votes")
        - variances.weighed(votes, n)
        + variances.weighed(loo_votes, loo_n)
    )
    host_quality = (variances.hosts * total + variances.mean) / (
        variances.hosts * weight + 1
    )
    path_quality = variances.weighed(
        variances.paths * loo_votes + variances.documents * host_quality, loo_n
    )

    def clip_share(share: Column) -> Column:
        return F.round(least(greatest(share, lit(_MIN_SHARE)), lit(1 - _MIN_SHARE)), 9)

    joint_good = col("text_score") / prior * col("path_quality")
    joint_bad = (1 - col("text_score")) / (1 - prior) * (1 - col("path_quality"))
    return (
        rows.join(site_stats, "site")
        .select(
            *scored.columns,
            clip_share(host_quality).alias("host_quality"),
            clip_share(path_quality).alias("path_quality"),
        )
        .withColumn("score", joint_good / (joint_good + joint_bad))
    )


@dataclass
class _Spread:
    """Variance components: within a path, between the paths of a host, and between hosts."""

    documents: float
    paths: float
    hosts: float = 0.0
    mean: float = 0.5

    @classmethod
    def of(cls, path_stats: DataFrame) -> "_Spread":
        n = col("n").cast("double")
        votes = col("votes")
        by_host = path_stats.groupBy("host_key").agg(
            F.sum(n * col("variance")).alias("within"),
            F.sum(n - 1).alias("within_degrees"),
            (F.sum(votes**2 / n) - F.sum(votes) ** 2 / F.sum(n)).alias("between"),
            (count("*") - 1).alias("between_degrees"),
            (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("exposure"),
        )
        ss_within, dof_within, ss_between, dof_between, exposure = _collect_sums(
            by_host, *by_host.columns[1:]
        )
        # One Bernoulli(0.5) pseudo-observation keeps the variance positive if no path has two rows.
        doc_variance = (ss_within + 0.25) / (dof_within + 1)
        variances = cls(
            doc_variance,
            _excess_variance(ss_between, dof_between * doc_variance, exposure),
        )

        weight = col("host_weight")
        total = col("host_votes")
        host_stats = _aggregate_by_host(path_stats, variances)
        n_hosts, weight_sum, vote_sum, sum_squares, squared_weight_sum = _collect_sums(
            host_stats, lit(1), weight, total, total**2 / weight, weight**2
        )
        if n_hosts:
            ss_between = sum_squares - vote_sum**2 / weight_sum
            variances.hosts = _excess_variance(
                ss_between, n_hosts - 1, weight_sum - squared_weight_sum / weight_sum
            )
            shrinkage = 1 / (variances.hosts * weight + 1)
            shrunk_votes, shrunk_weight = _collect_sums(
                host_stats, shrinkage * total, shrinkage * weight
            )
            variances.mean = shrunk_votes / shrunk_weight
        return variances

    def weighed(self, value: Column, n_docs: Column) -> Column:
        """Apply inverse-variance weighting to a sum over a path's ``n_docs`` documents."""
        return value / (self.paths * n_docs + self.documents)


def _aggregate_by_host(path_stats: DataFrame, variances: _Spread) -> DataFrame:
    """Aggregate paths by host, weighting each path by the precision of its mean."""
    n = col("n")
    return path_stats.groupBy("host_key").agg(
        F.sum(variances.weighed(n, n)).alias("host_weight"),
        F.sum(variances.weighed(col("votes"), n)).alias("host_votes"),
    )


def _collect_sums(df: DataFrame, *columns: Column | str) -> list[float]:
    return [total or 0.0 for total in df.agg(*map(F.sum, columns)).first()]


def _excess_variance(observed_ss: float, expected_ss: float, exposure: float) -> float:
    """Estimate between-group variance from the sum of squares not explained by sampling noise."""
    return (
        0.0
        if math.isclose(expected_ss, 0)
        else max(0.0, (observed_ss - expected_ss) / exposure)
    )


def _extract_features(words: Words) -> np.ndarray:
    hashes = words.hashes()
    n_texts = len(words.counts)
    buckets = words.text_of * _WORD_BUCKETS + (hashes % _WORD_BUCKETS).view(np.int64)
    counts = np.bincount(buckets, minlength=n_texts * _WORD_BUCKETS).reshape(
        n_texts, -1
    )
    term_freqs = counts / words.counts.clip(min=1)[:, None]
    return np.column_stack(
        [np.ones(n_texts), extract_surface_features(words, hashes), term_freqs]
    )
