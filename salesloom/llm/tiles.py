"""Skew-resistant self-joins on a bucket key that never emit a bucket's pairs as rows.

A normal bucket is a single tile. A skewed bucket is split into blocks, and each pair of blocks
forms its own tile. Any two members of a bucket share a tile, no tile holds much more than two
blocks, and the tiles of a skewed bucket are distributed across the cluster. Each task compares the
members of its tiles and emits results per member.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    xxhash64,
    zeroifnull,
)

from salesloom.llm.arrays import run_start_mask
from salesloom.llm.frames import hash_uniform
from salesloom.sources.scratch import materialized

# Members sampled per block to estimate a bucket's size. The estimate only sets the number of
# blocks and does not affect results.
_COUNTED_PER_BLOCK = 32


def assign_tiles(
    members: DataFrame, bucket_column: str, member_column: str, block_size: int
) -> DataFrame:
    """Assign each bucket's rows to its tiles. ``member_column`` identifies a row within a bucket.

    Adds ``tile``, ``side`` and ``crowd``. In a two-block tile, ``side`` is -1 for one block and 1
    for the other; in a single-block tile it is 0. A pair's sides therefore sum to 0 in exactly one
    tile. ``crowd`` is a fixed representative member for a skewed bucket, and null otherwise.
    """
    sample_fraction = min(1.0, _COUNTED_PER_BLOCK / block_size)
    blocks_needed = ceil(count("*") / sample_fraction / block_size)
    skewed_buckets = materialized(
        members.filter(hash_uniform(member_column) <= sample_fraction)
        .groupBy(bucket_column)
        .agg(blocks_needed.alias("blocks"), F.min(member_column).alias("crowd"))
        .filter("blocks > 1")
    )
    num_blocks = col("blocks")
    block = pmod(F.hash(member_column), num_blocks)
    other_block = col("other")
    return (
        members.join(skewed_buckets, bucket_column, "left")
        .withColumn("other", explode_outer(sequence(lit(0), num_blocks - 1)))
        .select(
            *members.columns,
            zeroifnull(
                least(block, other_block) * num_blocks + greatest(block, other_block)
            ).alias("tile"),
            zeroifnull(sign(block - other_block)).cast("tinyint").alias("side"),
            "crowd",
        )
    )


def map_tiles(
    tiles: DataFrame,
    bucket_column: str,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``compare`` with batches of complete tiles and a mask marking each tile's first row."""

    def tile_start_mask(batch: pa.RecordBatch) -> np.ndarray:
        return run_start_mask(batch["tile"].to_numpy())

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            is_tile_start = tile_start_mask(batch)
            last_tile_start = np.flatnonzero(is_tile_start)[-1]
            pending = [batch[last_tile_start:]]
            if last_tile_start:
                yield compare(batch[:last_tile_start], is_tile_start[:last_tile_start])
        for batch in pending:
            yield compare(batch, tile_start_mask(batch))

    return (
        tiles.repartition(bucket_column, "tile")
        # A single integer key lets Spark use radix sort, several times faster than comparing rows.
        .withColumn("tile", xxhash64(bucket_column, "tile"))
        .drop(bucket_column)
        .sortWithinPartitions("tile", *order)
        .mapInArrow(compare_partition, schema)
    )
