"""Tests for text quality metrics and boilerplate detection with the linear-chain CRF."""

import random
import textwrap
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from salesloom.llm.crf import ChainModel
from salesloom.llm.quality_rules import (
    RULE_MODEL,
    assess_quality,
    filter_by_quality,
    fit_line_model,
)
from salesloom.llm.queries import is_held_out, line_quality, read_table
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def reference_counts(text: str | None) -> tuple:
    words = corpus.split_on_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if corpus.split_on_whitespace(line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    params = rng.normal(size=7)
    features = rng.normal(size=(9, 3))
    bounds = np.array([0, 1, 7, 9])
    model = ChainModel(params[:3], params[3:].reshape(2, 2))

    def score_sequence(labels: tuple) -> float:
        pairs = (
            pair
            for start, end in pairwise(bounds)
            for pair in pairwise(labels[start:end])
        )
        return labels @ features @ model.weights + sum(
            model.transitions[pair] for pair in pairs
        )

    scores = {labels: score_sequence(labels) for labels in product((0, 1), repeat=9)}
    assert tuple(model.decode(features, bounds)) == max(scores, key=scores.get)
    labels = rng.integers(2, size=9)
    delta = 1e-6 * rng.normal(size=7)
    loss, gradient = model.loss(features, labels, bounds)
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[tuple(labels)]
    )
    perturbed_model = ChainModel(
        (params + delta)[:3], (params + delta)[3:].reshape(2, 2)
    )
    loss_delta = perturbed_model.loss(features, labels, bounds)[0] - loss
    assert loss_delta == pytest.approx(gradient @ delta, rel=1e-2)


def test_rules_flag_boilerplate_and_resolve_ambiguous_lines_from_context(spark):
    body = corpus.generate_prose(random.Random(1), lines=2).split("\n")
    menu = "HOME | NEWS | SHOP | ABOUT"
    notice = "Copyright 2020. All rights reserved."
    pages = {
        1: [menu, body[0], "More Topics", body[1], notice],
        2: [menu, "More Topics", notice, "Buy now!!! $$$ ### ***", "It is a fine day."],
    }
    docs = corpus.create_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in pages.items()]
    )
    first, second = sorted(assess_quality(docs).collect())
    assert first.boilerplate_lines == [0, 4] and first.kept
    assert (
        second.boilerplate_lines == [0, 1, 2, 3]
        and not second.base_failed
        and not second.kept
    )
    assert second.content_share == pytest.approx(5 / 24)


def test_sample_corpus_counts_and_held_out_accuracy(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    expected = [(row.doc_id, *reference_counts(row.text)) for row in docs.collect()]
    rows = line_quality(spark, sample).collect()
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)

    held_out = is_held_out(col("doc_id"))
    model = fit_line_model(docs, labels.filter(~held_out))
    scored = assess_quality(docs, model)
    test_df = scored.select("row.doc_id", "content_share").join(
        labels.filter(held_out), "doc_id"
    )
    assert (
        np.mean(
            [(row.content_share >= 0.4) == row.quality for row in test_df.collect()]
        )
        >= 0.97
    )

    wrapped = textwrap.fill(corpus.generate_prose(random.Random(1), lines=9), width=60)
    assert (
        assess_quality(corpus.create_df(spark, [(1, wrapped)]), model)
        .first()
        .content_share
        > 0.9
    )


def test_handles_edge_case_and_repetitive_rows(spark):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "<é> "], k=n))) for n in range(80)
    ]
    rows += corpus.edge_case_documents()
    docs = corpus.with_clashing_columns(corpus.create_df(spark, rows))
    actual = [
        (row.row.doc_id, *row[1:6], row.base_failed)
        for row in assess_quality(docs).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )

    labels = [
        (9000, 0),
        (9005, 0),
        (9006, 1),
        (9007, None),
        (None, 1),
        (9008, 1),
        (9008, 1),
    ]
    model = fit_line_model(
        docs, corpus.create_df(spark, labels, "doc_id long, quality int")
    )
    filtered = filter_by_quality(docs.filter("nvl(doc_id, 9000) >= 9000"), model)
    assert_same_rows(
        filtered.select("doc_id").collect(), zip([None, 9003, 9006, 9007, 9008, 9008])
    )
    corpus.assert_columns_preserved(filtered)


def test_handles_empty_tables(spark):
    docs = corpus.create_df(spark, [])
    model = fit_line_model(
        docs, corpus.create_df(spark, [], "doc_id long, quality int")
    )
    assert model.weights == pytest.approx(RULE_MODEL.weights)
    assert filter_by_quality(docs, model).count() == 0
    assert filter_by_quality(corpus.create_df(spark, [(1, None)])).count() == 0
