"""Skew-tolerant join helpers.

No join uses a broadcast hint. Spark broadcasts a side if it turns out to be small enough, and
otherwise shuffles both sides and splits skewed partitions. Neither optimization applies when the
join shares its partitioning with the previous or next operation, which happens when both use the
same key. ``join_summary`` repartitions between the two to avoid this.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

# Bloom filter sizing: one 64-bit word per KEYS_PER_WORD keys, capped at 32 MiB.
KEYS_PER_WORD, MAX_WORDS = 8, 1 << 22


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``summary`` just aggregated by the join key."""
    join_keys = [on] if isinstance(on, str) else on
    return rows.join(summary.repartition(xxhash64(*join_keys)), join_keys, how)


def replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (once if null), in chunks to limit array size."""
    count = coalesce(count_col, lit(1))
    chunk_size = 4096
    chunks = rows.withColumn(
        "_left", explode(sequence(count, lit(1), lit(-chunk_size)))
    )
    copies = explode(sequence(lit(1), least("_left", lit(chunk_size))))
    return chunks.withColumn("_left", copies).drop("_left")


def with_match_flag(
    rows: DataFrame, column: str, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Flag whether ``column`` is in ``keys``, which must be a single column of distinct values."""
    flagged_keys = keys.toDF(column).withColumn(flag_col, lit(True))
    joined = rows.join(flagged_keys, column, "left")
    return joined.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))


def in_key_range(lookup: DataFrame, column: str) -> Column:
    """Return a predicate that checks ``column`` against its min/max range in ``lookup``.

    Filtering on it before a join with ``lookup`` never drops a match. The bounds are pushed down to
    the scan, so if ids increase over time, a join with recent rows skips older files.
    """
    min_key, max_key = lookup.agg(F.min(column), F.max(column)).first()
    return col(column).between(min_key, max_key)


def bloom_might_contain(lookup: DataFrame, *keys: str) -> Column:
    """Return a Bloom filter predicate that checks whether a row's ``keys`` might be in ``lookup``.

    Filtering on it before a join never drops a match and keeps most unmatched rows out of the
    shuffle. Once the filter reaches ``MAX_WORDS``, more keys only raise the false positive rate.
    The predicate is never null. ``lookup`` is read twice, so materialize it first.
    """
    num_words = min(lookup.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    # Cast first, because equal values only hash identically if their types match.
    key_hash = xxhash64(
        *(col(key).try_cast(lookup.schema[key].dataType) for key in keys)
    )
    one = lit(1).cast("bigint")
    word_index = shiftrightunsigned(key_hash, 24) % num_words
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6, 12, 18)
    )
    bit_masks = (
        call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    # Sort the words within each page first, so the final task only concatenates pages.
    sorted_words = sort_array(collect_list(struct("place", "bits")))["bits"]
    bitset = (
        lookup.select(word_index.alias("place"), key_mask.alias("bits"))
        .union(lookup.sparkSession.range(num_words).withColumn("bits", lit(0)))
        .groupBy("place")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(shiftright("place", 12).alias("place"))
        .agg(sorted_words.alias("bits"))
        .agg(flatten(sorted_words))
    )
    return get(bitset.scalar(), word_index.cast("int")).bitwiseAND(key_mask) == key_mask


def left_join_where(
    rows: DataFrame, other: DataFrame, on: str, might_match: Column
) -> DataFrame:
    """Left join ``rows`` to ``other``, shuffling only the rows that satisfy ``might_match``.

    ``might_match`` must never be null. ``rows`` is read twice, so materialize it first.
    """
    joined = rows.filter(might_match).join(other, on, "left")
    return joined.unionByName(rows.filter(~might_match), allowMissingColumns=True)
