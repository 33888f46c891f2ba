"""SimHash groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from salesloom.llm.golay import find_nearby_codewords
from salesloom.llm.queries import near_duplicates, read_table
from salesloom.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    fuzzy_keys,
    find_near_duplicate_groups,
)
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = corpus.split_on_whitespace(corpus.ascii_lower(text))
    shingle_starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    bit_counts = [
        int((np.array(hashes, np.uint64) >> bit & 1).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(fingerprints: list[int]) -> list[set[int]]:
    """Return each fingerprint's connected component as a set of indices."""
    components = [{i} for i in range(len(fingerprints))]
    for left, right in combinations(range(len(fingerprints)), 2):
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count() <= 3:
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    return components


def masks_up_to_three_bits(width: int) -> list[int]:
    bit_combinations = (
        bits for count in range(4) for bits in combinations(range(width), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def test_golay_code_is_perfect():
    codewords = find_nearby_codewords(np.arange(0, 1 << 23, 7))
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    error_masks = masks_up_to_three_bits(23)
    assert set(
        find_nearby_codewords(0b110001110101 << 5 ^ np.array(error_masks))[:, 0]
    ) == {0b110001}


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    fingerprints = np.array(masks_up_to_three_bits(64), np.uint64) ^ random.Random(
        seed
    ).getrandbits(64)
    keys = fuzzy_keys(pa.array(fingerprints.view(np.int64)))
    is_shared = np.isin(keys.values, keys[0].values)
    assert np.logical_or.reduceat(is_shared, keys.offsets[:-1]).all()


def test_unrelated_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    keys = fuzzy_keys(pa.array(fingerprints))
    assert len(keys.values) < 50 * len(fingerprints)
    parent_idx = keys.value_parent_indices().to_numpy()
    _, first_idx, inverse_idx = np.unique(
        keys.values, return_index=True, return_inverse=True
    )
    collisions = {
        (i, j) for i, j in zip(parent_idx[first_idx[inverse_idx]], parent_idx) if i != j
    }
    assert len(collisions) < 30


def test_blockwise_comparison_finds_all_components_in_dense_clusters(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(0, 63, 3), 4)) for _ in range(400)
    )
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in masks})
    roots = map(min, reference_connected_components(fingerprints))
    expected = {
        fingerprints[i]: fingerprints[root] for i, root in enumerate(roots) if root < i
    }
    df = corpus.create_df(spark, zip(fingerprints), "fingerprint long")
    assert (
        dict(find_fingerprint_components(df, block_size=4).collect()) == expected != {}
    )


def test_sample_corpus_matches_pairwise_reference(spark, sample):
    docs = sorted(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[min(component)].doc_id)
        for doc, fingerprint, component in zip(
            docs, fingerprints, reference_connected_components(fingerprints)
        )
    ]
    assert_same_rows(near_duplicates(spark, sample).collect(), expected)


def test_handles_edge_cases(spark):
    rows = corpus.edge_case_documents()
    docs = corpus.with_clashing_columns(corpus.create_df(spark, rows))
    group_ids = [9000, 9000, 9000, 9003, 9004, 9005, 9006, 9007, 9007, 9007, None, 9003]
    actual = find_near_duplicate_groups(docs).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        [
            (doc_id, reference_fingerprint(text), group_id)
            for (doc_id, text), group_id in zip(rows, group_ids)
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [None, 9000, 9003, 9003, 9004, 9005, 9006, 9007]
    assert_same_rows(deduplicated.select("doc_id").collect(), zip(expected))
    corpus.assert_columns_preserved(deduplicated)


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert drop_near_duplicates(corpus.create_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_near_duplicate_groups(corpus.create_df(spark, []), max_distance=4)
