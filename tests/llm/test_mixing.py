"""Tests that source mixing meets its targets with exponential tilting and integer copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from salesloom.llm.mixing import mix_sources, plan_mixture
from salesloom.llm.queries import cyclic_source_weights, source_mixture
from tests.llm import corpus
from tests.support.settings import changed_settings

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - 3 * sum(sizes[source] for source in capped)
        scale = remaining / sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: 3 * sizes[s] if s in capped else scale * weights[s] for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_balanced(by_source: dict[str, list], weights: dict) -> None:
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes, weights).items():
        rows = by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=2e-4
        )
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def generate_sources() -> list[tuple]:
    rng = random.Random(1)
    counts = {
        "hot": 1500,
        "b": 200,
        "almost full": 125,
        "tiny": 5,
        None: 100,
        "unwanted": 20,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), name)
        for n, name in enumerate(sources)
    ]
    return [*rows, (-1, None, "wordless"), (-2, "", "b")]


def test_targets_are_capped_redistributed_and_met(spark):
    weights = {
        "hot": 1.0,
        "b": 1.0,
        "almost full": 1.0,
        "tiny": 3.0,
        None: 0.2,
        "wordless": 1.0,
    }
    docs = corpus.create_df(spark, generate_sources(), DOCS)
    plan = plan_mixture(
        docs, corpus.create_df(spark, weights.items(), WEIGHTS)
    ).collect()
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.row.source].append(row)
    assert len(plan) == len(generate_sources())
    assert_balanced(by_source, weights | {"unwanted": 0})
    assert {row.copies for row in by_source["tiny"]} == {3}
    likely_sampled = [row for row in plan if 0.5 < row.rate < 1]
    expected_copies = sum(row.rate for row in likely_sampled)
    assert sum(row.copies for row in likely_sampled) == pytest.approx(
        expected_copies, rel=0.1
    )

    mix = mix_sources(
        docs.repartition(5), corpus.create_df(spark, weights.items(), WEIGHTS)
    )
    assert Counter(mix.collect()) == Counter({row.row: row.copies for row in plan})


def test_sample_corpus_meets_targets(spark, sample):
    by_source = defaultdict(list)
    for row in source_mixture(spark, sample).collect():
        assert row.taken == row.size * row.copies
        by_source[row.source].append(row)
    assert_balanced(
        by_source, {name: n % 3 + 1 for n, name in enumerate(sorted(by_source))}
    )


def test_balances_thousands_of_sources_across_partitions(spark):
    rng = random.Random(1)
    names = [*sorted(f"{rng.choice('aZé')}{i}" for i in range(2000)), None]
    rows = [
        (n, "w " * int(rng.lognormvariate(2, 2)), name)
        for n, name in enumerate(names * 2)
    ]
    docs = corpus.create_df(spark, rng.sample(rows, len(rows)), DOCS)
    by_source = defaultdict(list)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for row in plan_mixture(docs, cyclic_source_weights(docs)).collect():
            by_source[row.row.source].append(row)
    assert_balanced(by_source, {name: i % 3 + 1 for i, name in enumerate(names)})


def test_uses_only_positive_weights_and_sums_duplicates(spark):
    weights = [
        ("a", 0.1),
        ("a", 0.2),
        ("b", 0.3),
        ("c", -1.0),
        ("d", None),
        ("e", math.nan),
    ]
    docs = corpus.create_df(
        spark, [(n, "one two", name) for n, name in enumerate("abcdef")], DOCS
    )
    mix = mix_sources(
        docs, corpus.create_df(spark, [*weights, ("absent", 9.0)], WEIGHTS)
    )
    assert Counter(row.source for row in mix.collect()) == {"a": 3, "b": 3}


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [(*row, "a" if row[0] else None) for row in corpus.edge_case_documents()]
    docs = corpus.with_clashing_columns(corpus.create_df(spark, rows, DOCS))
    assert dict(cyclic_source_weights(docs).collect()) == {"a": 1, None: 2}
    mix = mix_sources(docs, cyclic_source_weights(docs), total_share=3)
    assert mix.columns == docs.columns
    expected = Counter(
        row for row in rows for _ in range(3 if (row[1] or "").strip() else 1)
    )
    assert Counter(mix.select("doc_id", "text", "source").collect()) == expected
    corpus.assert_columns_preserved(mix)
    empty_df = corpus.create_df(spark, [], DOCS)
    assert mix_sources(empty_df, cyclic_source_weights(empty_df)).count() == 0
