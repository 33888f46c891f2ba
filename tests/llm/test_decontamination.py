"""Tests for suffix-array decontamination against a brute-force n-gram scan."""

import hashlib
import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm.decontamination import (
    compute_benchmark_overlap,
    decontaminate,
    longest_matches,
)
from salesloom.llm.queries import contamination, read_table
from salesloom.llm.suffix_array import SuffixArray
from tests.llm import corpus
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))
    )


def reference_overlap(docs, items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, text in docs:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids - {None}
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(map(str, matched_ids)))
        )
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2**20]), max_size=80), st.lists(st.integers(-1, 1))
)
def test_suffix_array_sorts_suffixes_and_finds_longest_matches(symbols, queries):
    symbols, queries = [*symbols, 5], [*queries, -1]
    index = SuffixArray(np.array(symbols))
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    for start, (length, offset) in enumerate(
        zip(*index.longest_matches(np.array(queries)))
    ):
        prefixes = (
            commonprefix([queries[start:], symbols[i:]]) for i in range(len(symbols))
        )
        assert length == max(map(len, prefixes))
        assert symbols[offset : offset + length] == queries[start : start + length]


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 2000, "block_bytes": 700}])
def test_repetitive_and_edge_case_texts_match_reference(spark, limits):
    rng = random.Random(1)

    def generate_text(count: int) -> str:
        return " ".join(rng.choices(["a", "B,", "É"], [8, 8, 1], k=count))

    docs = [
        (i, generate_text(rng.randrange(60))) for i in range(150)
    ] + corpus.edge_case_documents()
    items = [(i, generate_text(rng.randrange(7, 30))) for i in range(15)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "WORD"),
        (22, "a " * 25),
        (None, docs[-1][1][:150]),
    ]
    items += [(23, docs[156][1][500_000:520_000]), items[0]]
    docs_df = corpus.with_clashing_columns(corpus.create_df(spark, docs))
    benchmark = corpus.create_df(spark, items, ITEMS_SCHEMA)
    expected = reference_overlap(docs, items)
    overlap = compute_benchmark_overlap(docs_df, benchmark, **limits)
    assert_same_rows(
        overlap.select("row.doc_id", "n_words", "n_hit", "items").collect(), expected
    )
    clean = decontaminate(docs_df, benchmark, **limits)
    assert_same_rows(
        clean.select("doc_id").collect(), [row[:1] for row in expected if not row[2]]
    )
    corpus.assert_columns_preserved(clean)


def test_matches_report_offsets_and_do_not_span_documents(spark):
    item = [f"w{i}" for i in range(16)]
    docs = [
        (1, "x y " + " ".join(item[:12])),
        (2, " ".join(item[:7])),
        (3, " ".join(item[7:])),
    ]
    docs = corpus.create_df(spark, docs)
    items = corpus.create_df(spark, [(8, " ".join(item))], ITEMS_SCHEMA)
    actual = dict(
        compute_benchmark_overlap(docs, items).select("row.doc_id", "matches").collect()
    )
    assert actual == {1: [(2, 12)], 2: [], 3: []}
    expected = [("8", start, 12 - start, 1, start + 2) for start in range(7)]
    expected += [("8", start, 16 - start, 3, start - 7) for start in range(7, 12)]
    assert_same_rows(longest_matches(docs, items, shard_bytes=10).collect(), expected)


def test_sample_corpus_matches_reference(spark, sample):
    docs = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_overlap(
            docs, read_table(spark, sample, "benchmark").collect()
        )
    ]
    assert_same_rows(
        [row[:6] for row in contamination(spark, sample).collect()], expected
    )


def test_handles_empty_tables(spark):
    docs = corpus.create_df(spark, [(1, "a"), (2, None)])
    items = corpus.create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert decontaminate(docs, items.limit(0)).count() == 2
    assert decontaminate(docs.limit(0), items).count() == 0
