"""Tests that the line similarity join exactly matches a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from salesloom.llm.line_dedup import drop_near_duplicate_lines, find_line_matches
from salesloom.llm.queries import deduplicated_lines, read_table
from salesloom.llm.set_join import candidate_groups, compute_signatures
from salesloom.llm.word_counts import CELL_BITS
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def reference_matches(docs: list[tuple], threshold: Fraction) -> list[tuple]:
    lines = [
        ((doc_id, line_no), words)
        for doc_id, text in sorted(docs)
        for line_no, line in enumerate(corpus.ascii_lower(text).split("\n"))
        if (words := set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line)))
    ]
    num, denom = threshold.as_integer_ratio()
    similar_to = {
        line_key: [
            other_key
            for other_key, other_words in lines
            if len(words & other_words) * (num + denom)
            >= num * (len(words) + len(other_words))
        ]
        for line_key, words in lines
    }
    components = {}
    matches = {doc_id: [] for doc_id, _ in docs}
    for line_key, similar_keys in similar_to.items():
        stack = [line_key]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = line_key
                stack += similar_to[node]
        if len(similar_keys) > 1:
            match_fields = (
                len(similar_keys) - 1,
                *similar_keys[0],
                similar_keys[0] != line_key,
            )
            matches[line_key[0]].append(
                (line_key[1], *match_fields, *components[line_key])
            )

    def drop_duplicate_lines(doc_id: int, text: str) -> str:
        removed = {match[0] for match in matches[doc_id] if match[4]}
        return "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed
        )

    return [
        (doc_id, drop_duplicate_lines(doc_id, text), matches[doc_id])
        for doc_id, text in docs
    ]


@pytest.mark.parametrize(
    ("threshold", "block_size"), [("0.8", 512), ("0.8", 8), ("0.55", 16)]
)
def test_line_variants_near_threshold_match_reference(spark, threshold, block_size):
    rng = random.Random(1)
    sizes = (1, 4, 5, 9, 10, 20, 45, 220, 300, 385)
    originals = [" ".join(corpus.words(rng, size)) for size in sizes]

    def generate_variant() -> str:
        line = rng.choice(originals)
        line = corpus.replace_random_words(
            rng, line, rng.randint(0, 1 + len(line) // 50)
        )
        return line + rng.choice(["", "", " EXTRA!", " and more"])

    docs = [
        (n, "\n".join(generate_variant() for _ in range(rng.randint(1, 6))))
        for n in range(200)
    ]
    docs_df = corpus.create_df(spark, docs)
    result = find_line_matches(
        docs_df, threshold=float(threshold), block_size=block_size
    )
    rows = result.select("row.doc_id", "text", "matches").collect()
    assert_same_rows(rows, reference_matches(docs, Fraction(threshold)))


@pytest.mark.parametrize("block_size", [512, 4])
def test_transitive_matches_form_one_component_despite_disjoint_endpoints(
    spark, block_size
):
    ids = random.Random(1).sample(range(40), 40)
    docs = [(ids[i], " ".join(f"w{n}" for n in range(i, i + 9))) for i in range(40)]
    result = find_line_matches(corpus.create_df(spark, docs), block_size=block_size)
    rows = result.select("row.doc_id", "text", "matches").collect()
    assert {
        (row.matches[0].class_doc_id, row.matches[0].class_line_no) for row in rows
    } == {(0, 0)}
    assert_same_rows(rows, reference_matches(docs, Fraction("0.8")))


def test_long_lines_are_candidates_only_when_similar():
    rng, threshold = random.Random(1), Fraction("0.8")
    vocabulary = [f"w{i}" for i in range(3000)]
    word_sets = [rng.sample(vocabulary, 1020) for _ in range(20)]
    lines = [
        " ".join(words).encode() for words in [*word_sets, [*word_sets[0], *"abcdefgh"]]
    ]
    signatures = compute_signatures(
        lines, np.zeros(1 << CELL_BITS, np.uint8), threshold
    )
    assert {len(bitmap) for bitmap in signatures.field("wide").to_pylist()} == {
        128,
        256,
    }
    columns = {name: signatures.field(name) for name in ("size", "low", "high", "wide")}
    columns |= {
        "set_id": range(21),
        "position": [0] * 21,
        "crowd": pa.nulls(21, pa.int64()),
    }
    groups = candidate_groups(pa.record_batch(columns), np.arange(21) == 0, threshold)
    assert groups.to_pydict() == {"set_id": [0, 20], "group": [0, 0]}


def test_sample_corpus_matches_reference(spark, small_sample):
    docs = (
        read_table(spark, small_sample, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, text, sum(m[4] for m in matches), sum(m[1] for m in matches), matches)
        for doc_id, text, matches in reference_matches(docs, Fraction("0.8"))
    ]
    assert_same_rows(deduplicated_lines(spark, small_sample).collect(), expected)


def test_handles_edge_case_rows(spark):
    rows = corpus.edge_case_documents()
    chain_doc = (1, "a b c d\n\n---\nD, c b a e\n---\nb c d e\nd e f")
    docs = corpus.with_clashing_columns(
        corpus.create_df(spark, [*rows, chain_doc, chain_doc])
    )
    expected = [(doc_id, "" if doc_id == 9008 else text) for doc_id, text in rows]
    deduplicated = drop_near_duplicate_lines(docs)
    assert deduplicated.columns == docs.columns
    expected += [(1, "a b c d\n\n---\n---\nd e f")] * 2
    assert_same_rows(deduplicated.select("doc_id", "text").collect(), expected)
    corpus.assert_columns_preserved(deduplicated)


def test_handles_empty_table(spark):
    assert find_line_matches(corpus.create_df(spark, [])).count() == 0
