"""Toxic passages are detected at any position, without false positives from random noise.

The toxic words here are made up for the tests.
"""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm.queries import read_table, toxicity_scores
from salesloom.llm.segments import ChanceModel, find_maximal_segments
from salesloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["grumpkin", "snarfle", "snarfish", "blörg"]


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on either side of it."""
    spans = combinations(range(start, end + 1), 2)
    score, _, low, high = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if score <= 0:
        return []
    left = reference_segments(scores, start, low)
    right = reference_segments(scores, high, end)
    return [*left, (low, high, score), *right]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_chance_model_predicts_tail_frequency():
    scores = np.random.default_rng(1).normal(-1, 1.5, 400_000)
    peaks = np.array([segment.score for segment in find_maximal_segments(scores)])
    chance_model = ChanceModel.fit(
        (peaks >= 3).sum(), peaks[peaks >= 3].sum(), len(scores), floor=3
    )
    assert chance_model.decay == pytest.approx(2 / 1.5**2, rel=0.1)
    assert np.exp(-chance_model.surprise(8, len(scores))) == pytest.approx(
        (peaks >= 8).sum(), rel=0.3
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [(i, corpus.generate_prose(rng)) for i in range(600)]
    for i in range(0, 600, 8):
        docs[i] = (i, f"{' and '.join(rng.sample(TOXIC_WORDS, 3))} {docs[i][1]}")
    # Duplicating a toxic document must not make its benign words score as toxic.
    docs += [(1000 + 8 * i, f"{docs[0][1]} parsnip turnip") for i in range(100)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in docs]
    labels += [(9000, 1), (9001, 0), (9004, None), (None, 1), (9008, 0), (9008, 0)]
    train_df = corpus.with_clashing_columns(
        corpus.create_df(spark, docs + corpus.edge_case_documents())
    )
    return fit_toxicity(train_df, corpus.create_df(spark, labels, LABELS_SCHEMA))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = corpus.generate_prose(random.Random(2), lines=600)
    passages = ["GRUMPKIN, you BLÖRG snarfle", "snarfy snarfer snarfs"]
    text = f"İ😀 {filler} {passages[0]}! {filler} {passages[1]}. {filler}"
    docs = [(1, text), (2, filler), (3, "parsnip turnip")]
    toxic_row, *clean_rows = sorted(
        score_toxicity(corpus.create_df(spark, docs), model).collect()
    )
    assert [
        text[passage.start : passage.end] for passage in toxic_row.passages
    ] == passages
    assert toxic_row.score > 0.9 and all(
        row.score < 0.05 and not row.passages for row in clean_rows
    )


def test_learns_rare_toxic_word_in_large_corpus(spark):
    rng = random.Random(3)
    vocabulary = [f"{i:x}" for i in range(6000)]
    texts = [" ".join(rng.sample(vocabulary, 5000)) for _ in range(1000)]
    # The made-up insult appears in seven toxic documents, and a benign word shares its stem.
    for i in range(0, 7 * 20, 20):
        texts[i] += " wibbleton"
    texts[1] += " wibble"
    texts[2] += " wibble"
    labels = [(i, int(i % 20 == 0)) for i in range(len(texts))]
    model = fit_toxicity(
        corpus.create_df(spark, enumerate(texts)),
        corpus.create_df(spark, labels, LABELS_SCHEMA),
    )

    docs = corpus.create_df(
        spark, enumerate(["you wibbleton", "you wibbletons", "you wibble"])
    )
    rows = sorted(score_toxicity(docs, model).collect())
    assert [[passage[:2] for passage in row.passages] for row in rows] == [
        [(4, 13)],
        [(4, 14)],
        [],
    ]


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = corpus.with_clashing_columns(
        corpus.create_df(spark, corpus.edge_case_documents())
    )
    scored = score_toxicity(docs, model)
    scores = [row.score for row in scored.select("score").collect()]
    assert (
        len(scores) == len(corpus.edge_case_documents())
        and 0 < min(scores) == max(scores) < 0.05
    )
    corpus.assert_columns_preserved(scored.select("row.*"))
    untrained_model = fit_toxicity(
        docs.limit(0), corpus.create_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(docs, untrained_model).select("score").distinct().count() == 1
    assert score_toxicity(docs.limit(0), untrained_model).count() == 0


def test_held_out_precision_and_recall(spark, large_sample):
    labels = read_table(spark, large_sample, "labels")
    rows = (
        toxicity_scores(spark, large_sample)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
