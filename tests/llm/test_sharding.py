"""Shards are balanced, have contiguous positions, and move little data when rebalanced."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from salesloom import TableStore
from salesloom.llm.queries import read_table, shard_manifest
from salesloom.llm.sharding import (
    SLOT_MAP_TABLE,
    SlotMap,
    assign_shards,
    rebalance_slots,
    write_shards,
)
from tests.llm import corpus
from tests.support.settings import changed_settings


def texts(spark, count: int):
    return spark.range(count).selectExpr(
        "id as doc_id", "repeat(id || ' ', 1 + id % 40) as text"
    )


def assert_balanced_and_contiguous(rows, num_shards: int, tolerance: float) -> None:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
    assert set(shard_sizes) == set(range(num_shards))
    assert (
        max(shard_sizes.values()) - min(shard_sizes.values())
        <= tolerance * shard_sizes.total() / num_shards
    )
    assert_contiguous_positions((row.shard, row.position) for row in rows)


def assert_contiguous_positions(assignments) -> None:
    assignments = sorted(assignments)
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, position) for shard in counts for position in range(counts[shard])
    ]


def test_adding_shard_rebalances_with_minimal_data_movement(spark, tmp_path):
    docs = texts(spark, 9000)
    store = TableStore(spark, str(tmp_path))
    before, rerun, after = (
        sorted(
            assign_shards(docs, shards=num_shards, map_folder=str(tmp_path)).collect()
        )
        for num_shards in (8, 8, 9)
    )
    assert rerun == before
    assert_balanced_and_contiguous(before, 8, 0.002)
    assert_balanced_and_contiguous(after, 9, 0.002)
    assert [row.virtual_slot for row in before] == [row.virtual_slot for row in after]
    moved_size = sum(
        len(old.text) for old, new in zip(before, after) if old.shard != new.shard
    )
    assert moved_size < 0.12 * sum(len(row.text) for row in before)
    slot_map = SlotMap.read(store)
    assert slot_map.version == 3 and len(store.superseded(SLOT_MAP_TABLE)) == 2
    assert all(slot_map.shard_of[row.virtual_slot] == row.shard for row in after)
    with pytest.raises(ValueError, match="fixed"):
        assign_shards(docs, shards=8, slots=1024, map_folder=str(tmp_path))


def test_removing_shards_moves_few_slots_from_remaining_shards():
    slot_sizes = random.Random(1).choices(range(1000), k=4096)
    before = rebalance_slots([slot % 8 for slot in range(4096)], slot_sizes, 8, 0.002)
    after = rebalance_slots(before, slot_sizes, 6, 0.002)
    assert set(after) == set(range(6))
    assert sum(old != new for old, new in zip(before, after) if old < 6) < 40


def test_duplicate_texts_are_colocated_except_hot_keys(spark):
    text = expr("if(doc_id % 3 = 0, repeat('hot ', 30), repeat(doc_id % 500, 40))")
    rows = assign_shards(
        texts(spark, 6000).withColumn("text", text), shards=8
    ).collect()
    assert_balanced_and_contiguous(rows, 8, 0.002)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop("hot " * 30) == 8 and set(shards_per_text.values()) == {
        1
    }


def test_assignments_are_partition_independent_and_written_in_order(spark, tmp_path):
    docs = texts(spark, 500)
    sharded = assign_shards(docs, shards=3)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert set(assign_shards(docs.repartition(5), shards=3).collect()) == set(
            sharded.collect()
        )
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    positions = [
        row.position
        for file in files
        for row in spark.read.parquet(str(file)).collect()
    ]
    assert positions == list(range(sharded.filter("shard = 1").count()))


def test_manifest_is_correct_and_uses_no_python_udfs(spark, sample):
    manifest = shard_manifest(spark, sample)
    docs = (
        read_table(spark, sample, "documents")
        .selectExpr("doc_id", "binary(text)")
        .collect()
    )
    rows = manifest.collect()
    expected = {doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in docs}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    assert not re.search("Python|Arrow|RDD", manifest._jdf.queryExecution().toString())


def test_handles_edge_cases_and_empty_input(spark):
    docs = corpus.with_clashing_columns(
        corpus.create_df(spark, corpus.edge_case_documents())
    )
    sharded = assign_shards(docs.withColumn("Shard", lit("old")), shards=3)
    assert sharded.columns == [*docs.columns, "virtual_slot", "shard", "position"]
    assignments = sharded.select("shard", "position").collect()
    assert len(assignments) == len(corpus.edge_case_documents())
    assert_contiguous_positions(assignments)
    corpus.assert_columns_preserved(sharded)
    assert assign_shards(corpus.create_df(spark, []), shards=3).count() == 0
