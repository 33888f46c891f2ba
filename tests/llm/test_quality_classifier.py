"""Tests that site priors adjust uncertain quality scores only as far as the evidence supports."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from salesloom.llm.fitting import sigmoid
from salesloom.llm.quality_classifier import (
    classify_quality,
    fit_text_classifier,
    url_host,
    url_section,
    with_site_posteriors,
)
from salesloom.llm.queries import quality_scores, read_table
from tests.llm import corpus

SCORED_SCHEMA = "host string, path string, text_score double, good boolean"
LABELS_SCHEMA = "doc_id long, quality int"


def generate_sites(spread: float) -> list[tuple]:
    """Generate hosts and paths of varying quality, scored by a weak but calibrated classifier."""
    rng, rows = np.random.default_rng(1), []
    for host, host_quality in enumerate(rng.normal(0, spread, 80)):
        for path, path_quality in enumerate(rng.normal(host_quality, spread / 2, 4)):
            labels = rng.random(rng.integers(1, 60)) < sigmoid(path_quality)
            scores = sigmoid(1.5 * rng.normal(1.5 * (labels - 0.5)))
            rows += [(f"h{host}", f"p{path}", *doc) for doc in zip(scores, labels)]
    return rows


def collect_posteriors(spark, rows: list[tuple]) -> list:
    return with_site_posteriors(
        corpus.create_df(spark, rows, SCORED_SCHEMA), 0.5, 0.38
    ).collect()


def test_site_priors_improve_weak_classifier_and_shrink_sparse_sites(spark):
    extra = [("large", "a", 0.7, True)] * 200 + [("small", "a", 0.7, True)] * 2
    extra += [(host, "b", 0.5, None) for host in ("large", "small")] + [
        ("alone", None, 0.99, None)
    ]
    rows = collect_posteriors(spark, generate_sites(spread=2) + extra)
    labelled = [row for row in rows if row.host.startswith("h")]
    text_accuracy = np.mean([(row.text_score > 0.5) == row.good for row in labelled])
    assert (
        np.mean([(row.score > 0.5) == row.good for row in labelled])
        > text_accuracy + 0.05
    )
    unlabelled = {row.host: row for row in rows if row.good is None}
    global_prior = unlabelled["alone"].host_quality
    lift = {host: row.score - global_prior for host, row in unlabelled.items()}
    assert 0 < lift["small"] < lift["large"] / 2
    assert global_prior == pytest.approx(0.5, abs=0.08)
    assert unlabelled["alone"].path_quality == pytest.approx(global_prior)


def test_uniform_site_quality_has_negligible_effect_on_scores(spark):
    rows = collect_posteriors(spark, generate_sites(spread=0))
    assert np.mean([abs(row.score - row.text_score) for row in rows]) < 0.02


def test_extracts_host_and_section_from_urls(spark):
    urls = [
        "https://WWW.Example.org:80/de/a/b?x=/y/",
        "http://example.org/page",
        "no url",
        None,
    ]
    parsed = corpus.create_df(spark, zip(urls), "url string").select(
        url_host("url"), url_section("url")
    )
    assert parsed.collect() == [
        ("example.org", "de"),
        ("example.org", ""),
        *[(None, None)] * 2,
    ]


def test_held_out_accuracy(spark, large_sample):
    labels = read_table(spark, large_sample, "labels")
    rows = (
        quality_scores(spark, large_sample)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.03


@pytest.mark.parametrize(
    "rows", [corpus.edge_case_documents(), []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows_and_empty_table(spark, rows):
    docs = corpus.with_clashing_columns(corpus.create_df(spark, rows))
    labels = [
        (9000, 0),
        (9005, 0),
        (9006, 1),
        (9007, None),
        (None, 1),
        (9008, 1),
        (9008, 1),
    ]
    classifier = fit_text_classifier(
        docs, corpus.create_df(spark, labels, LABELS_SCHEMA)
    )
    site_columns = {"host": col("doc_id") % 2, "path": lit(None)}
    scored = classify_quality(docs, classifier, **site_columns).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(row.score == 0 for row in scored if row.doc_id in (9000, 9001, 9002))
    assert all(row.kept for row in scored if row.doc_id in (None, 9007, 9008))
