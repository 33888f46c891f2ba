"""Tests for utilities shared by the corpus operators."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm.fitting import fit_logistic, sigmoid
from salesloom.llm.frames import (
    row_limited_batches,
    sample_labelled_documents,
    plain_encoding,
)
from salesloom.llm.tiles import assign_tiles
from salesloom.llm.word_counts import cell_indices, count_words, tokenize
from salesloom.llm.words import Words
from tests.llm.corpus import create_df, edge_case_documents


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \n\t", max_size=90) | st.text("ab", min_size=30)))
def test_words_and_hashes_are_consistent_with_whitespace_split(texts):
    expected = [text.encode().split() for text in texts]
    all_tokens = [token for tokens in expected for token in tokens]
    words = Words([text.encode() for text in texts])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings.to_pylist() == all_tokens
    hashes = words.hashes().tolist()
    assert len(set(zip(all_tokens, hashes))) == len(set(all_tokens)) == len(set(hashes))


def test_word_counts_include_every_word(spark):
    rows = edge_case_documents()
    words = tokenize([(text or "").encode() for _, text in rows])
    counts = count_words(create_df(spark, rows), "text")
    assert np.array_equal(
        counts, np.bincount(cell_indices(words.hashes()), minlength=len(counts))
    )


def test_tiles_cover_each_pair_once_with_bounded_size(spark):
    members = spark.range(260).selectExpr("id", "id div 250 as bucket")
    tiles = {}
    for row in assign_tiles(members, "bucket", "id", block_size=32).collect():
        tiles.setdefault((row.bucket, row.tile), []).append((row.id, row.side))
    pair_counts = Counter(
        (left[0], right[0])
        for tile in tiles.values()
        for left, right in combinations(sorted(tile), 2)
        if left[1] + right[1] == 0
    )
    assert pair_counts == Counter(
        [*combinations(range(250), 2), *combinations(range(250, 260), 2)]
    )
    assert max(map(len, tiles.values())) < 100


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = spark.range(3000).selectExpr("id", "string(id) as body")
    labels = spark.range(3000).selectExpr("id", "nullif(id % 3, 2) as good")
    first, second = (
        set(
            sample_labelled_documents(
                docs, labels_df, "good", 50, "id", "body"
            ).collect()
        )
        for labels_df in (labels, labels.union(labels).repartition(3))
    )
    assert first == second and len(first) == 50
    assert all(int(row.text) % 3 == row.label for row in first)


def test_logistic_regression_recovers_weights_or_falls_back_to_prior():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([1.0, -2.0, 0.0])
    labels = rng.random(20_000) < sigmoid(features @ weights)
    assert fit_logistic(features, labels, np.zeros(3), 1.0) == pytest.approx(
        weights, abs=0.08
    )
    assert fit_logistic(features[:0], labels[:0], weights, 1.0) == pytest.approx(
        weights
    )


def test_row_limited_batches_caps_rows_and_restores_byte_limit(spark):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    byte_limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(byte_limit_key)
    with row_limited_batches(spark):
        sizes = (
            spark.range(25_000, numPartitions=1)
            .mapInArrow(count_rows, "rows bigint")
            .collect()
        )
    assert [batch.rows for batch in sizes] == [10_000, 10_000, 5000]
    assert spark.conf.get(byte_limit_key) == original_limit


def test_plain_encoding_restores_dictionary_encoding_on_exit(spark, tmp_path):
    def writes_dictionary_page(name: str) -> bool:
        spark.range(1000, numPartitions=1).selectExpr("id % 2").write.parquet(
            f"{tmp_path}/{name}"
        )
        (file,) = (tmp_path / name).glob("*.parquet")
        return pq.read_metadata(file).row_group(0).column(0).has_dictionary_page

    with plain_encoding(spark):
        assert not writes_dictionary_page("inside")
    assert writes_dictionary_page("after")
