"""Size-balanced sharding over fixed virtual slots, using only built-in Spark functions.

Each record is hashed into one of a few thousand slots, and a small persisted map assigns slots to
shards. When the data or the number of shards changes, the map is rebalanced and stored as a new
version. Only records in reassigned slots move to another shard.

Records are hashed by text, so identical texts share a shard. A text whose duplicates would fill
over half a shard is a hot key: the map marks it as split, and its hash is salted with the record id.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from salesloom.sources.scratch import materialized
from salesloom.sources.store import TableStore

SLOT_MAP_TABLE = "slot_map"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map. ``shard_of`` and ``bytes_of`` are indexed by slot."""

    version: int
    shard_of: Sequence[int]
    bytes_of: Sequence[int]
    split_texts: Sequence[int]

    @classmethod
    def read(cls, store: TableStore) -> "SlotMap | None":
        """Read the current version from ``store``, or return None if there is none."""
        if not store.exists(SLOT_MAP_TABLE):
            return None
        return cls(**store.read(SLOT_MAP_TABLE).first().asDict())

    def publish(self, store: TableStore) -> None:
        """Write this version as a single row. Earlier versions are retained."""
        slot_map_df = store.spark.range(1, numPartitions=1).select(
            lit(self.version).alias("version"),
            _array_literal(self.shard_of).alias("shard_of"),
            _array_literal(self.bytes_of).alias("bytes_of"),
            _array_literal(self.split_texts).alias("split_texts"),
        )
        store.publish(SLOT_MAP_TABLE, slot_map_df)

    def shard(self, slot: Column) -> Column:
        """Look up the shard that ``slot`` is assigned to."""
        return get(_array_literal(self.shard_of), slot).cast("int")


def record_size(text_column: str) -> Column:
    """Return a record's size in bytes: its UTF-8 text plus a one-byte terminator."""
    return zeroifnull(octet_length(col(text_column).cast("string"))).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    *,
    shards: int,
    map_folder: str | None = None,
    slots: int = 4096,
    tolerance: float = 0.002,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, the zero-based row index within the shard.

    The map in ``map_folder`` is rebalanced until shard sizes are within ``tolerance`` of one
    another, or no slot move improves the balance. A new map is created on first use or if no folder
    is given. Positions follow a hash of id and text, so each shard is shuffled deterministically.

    Null texts are treated as equal and count as one byte, as empty texts do. A text is never cut,
    even if it is larger than a shard. Null ids hash like any other value. Rows with the same id and
    text get consecutive positions. Empty input returns no rows. Existing columns with the same
    names as the three new ones are replaced, and all others are preserved.
    """
    if not 1 <= shards <= slots:
        raise ValueError(f"shards must be from 1 to the number of slots, {slots}")
    spark = docs.sparkSession
    text_hash = xxhash64(col(text_column).cast("string"))
    record_hash = xxhash64(text_hash, id_column)
    records = materialized(
        docs.select(text_hash, record_hash, record_size(text_column)).toDF(
            "text", "record", "size"
        )
    )
    slot_map = _update_slot_map(
        records, TableStore(spark, map_folder), shards, slots, tolerance
    )

    # Number rows within hash ranges ("lanes") so that no task has to sort a whole shard.
    num_lanes = math.ceil(
        8 * int(spark.conf.get("spark.sql.shuffle.partitions")) / shards
    )

    def build_shard_columns(text_key: Column, record_key: Column) -> dict[str, Column]:
        slot = _virtual_slot(text_key, record_key, slot_map.split_texts, slots)
        lane = shiftright(record_key, 64 - num_lanes.bit_length())
        return {
            "virtual_slot": slot,
            "shard": slot_map.shard(slot),
            "lane": lane,
            "record": record_key,
        }

    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    lane_offsets = (
        records.withColumns(build_shard_columns(col("text"), col("record")))
        .groupBy("shard", "lane")
        .count()
        .select("shard", "lane", (cumulative_count - col("count")).alias("start"))
    )
    new_columns = ["virtual_slot", "shard", "position"]
    alias_to_name = {f"column_{i}": name for i, name in enumerate(docs.columns)}
    passthrough = [
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in new_columns
    ]
    shard_columns = build_shard_columns(text_hash, record_hash)
    lane_row_number = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("record")
    )
    return (
        docs.select("*", *shard_columns.values())
        .toDF(*alias_to_name, *shard_columns)
        .join(broadcast(lane_offsets), ["shard", "lane"])
        .withColumn("position", col("start") + lane_row_number - 1)
        .select(*passthrough, *new_columns)
    )


def write_shards(sharded_docs: DataFrame, target: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard, sorted by position."""
    sharded_docs.orderBy("shard", "position").write.parquet(target, partitionBy="shard")


def rebalance_slots(
    slot_to_shard: Sequence[int],
    slot_sizes: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Reassign the slots of removed shards, then greedily move slots to the least-loaded shard."""
    slot_to_shard = [
        shard if shard < shards else slot % shards
        for slot, shard in enumerate(slot_to_shard)
    ]
    shard_slots = [set() for _ in range(shards)]
    for slot, shard in enumerate(slot_to_shard):
        shard_slots[shard].add(slot)
    loads = [sum(slot_sizes[slot] for slot in slots) for slots in shard_slots]
    allowed_gap = tolerance * sum(loads) / shards

    def find_slot_to_move(destination: int) -> int | None:
        for source in sorted(range(shards), key=loads.__getitem__, reverse=True):
            gap = loads[source] - loads[destination]
            if gap <= allowed_gap:
                break
            if candidates := [
                slot for slot in shard_slots[source] if 0 < slot_sizes[slot] < gap
            ]:
                return min(
                    candidates, key=lambda slot: (abs(gap - 2 * slot_sizes[slot]), slot)
                )
        return None

    while (
        slot := find_slot_to_move(least_loaded := loads.index(min(loads)))
    ) is not None:
        shard_slots[slot_to_shard[slot]].remove(slot)
        loads[slot_to_shard[slot]] -= slot_sizes[slot]
        shard_slots[least_loaded].add(slot)
        loads[least_loaded] += slot_sizes[slot]
        slot_to_shard[slot] = least_loaded
    return slot_to_shard


def _update_slot_map(
    records: DataFrame, store: TableStore, shards: int, slots: int, tolerance: float
) -> SlotMap:
    """Compute slot sizes, rebalance the stored map, and publish it as a new version."""
    current = SlotMap.read(store) or SlotMap(
        0, [slot % shards for slot in range(slots)], [], []
    )
    if len(current.shard_of) != slots:
        raise ValueError(
            f"the stored map has {len(current.shard_of)} slots, and they are fixed"
        )
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    # Safe to collect: fewer than 2 * shards texts can each fill more than half a shard.
    text_sizes = records.groupBy("text").agg(F.sum("size").alias("size"))
    hot_texts = text_sizes.filter(col("size") > total_bytes / shards / 2).collect()
    split_texts = sorted({*current.split_texts, *(row.text for row in hot_texts)})
    slot = _virtual_slot(col("text"), col("record"), split_texts, slots)
    size_by_slot = dict(records.groupBy(slot).agg(F.sum("size")).collect())
    slot_sizes = [size_by_slot.get(slot, 0) for slot in range(slots)]
    slot_to_shard = rebalance_slots(current.shard_of, slot_sizes, shards, tolerance)
    updated = SlotMap(current.version + 1, slot_to_shard, slot_sizes, split_texts)
    updated.publish(store)
    return updated


def _virtual_slot(
    text_hash: Column, record_hash: Column, split_texts: Sequence[int], slots: int
) -> Column:
    return pmod(
        when(text_hash.isin(list(split_texts)), record_hash).otherwise(text_hash), slots
    ).cast("int")


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array that adds one literal to the query plan, not an expression per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
