"""Find duplicate records with the same header and items, such as orders entered twice.

Items are never collected into a list, and there is no all-pairs comparison. Candidates are grouped
by the sum of their item hashes, then verified item by item against the record with the lowest key
in their group. The hash is only an optimization; collisions cannot change the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from salesloom.operators.joins import join_summary
from salesloom.operators.stack import stack
from salesloom.sources.scratch import materialized


def find_duplicates(
    headers: DataFrame,
    items: DataFrame,
    key: str,
    item_hash: Callable[..., Column] = xxhash64,
) -> DataFrame:
    """Return headers that duplicate a record with a lower key, with the lowest as ``original``.

    All columns except ``key`` are compared, using null-safe equality for items. Item order is
    ignored, but the count of each item must match. A record without items is never a duplicate.
    """
    item_columns = [column for column in items.columns if column != key]
    digests = items.groupBy(key).agg(
        count("*").alias("_items"),
        F.sum(item_hash(*item_columns).cast("decimal(20,0)")).alias("_digest"),
    )
    item_structs = items.select(key, struct(*item_columns).alias("_item"))
    candidates = _find_duplicate_candidates(headers.join(digests, key), key)
    confirmed = []
    while not (
        false_positives := _find_false_positives(candidates, item_structs, key)
    ).isEmpty():
        # Hash collision: the false positives may still be duplicates of each other.
        confirmed.append(candidates.join(false_positives, key, "left_anti"))
        candidates = _find_duplicate_candidates(
            candidates.join(false_positives, key, "left_semi").drop("original"), key
        )
    duplicates = stack([*confirmed, candidates]).filter(col(key) != col("original"))
    return duplicates.select(*headers.columns, "original")


def _find_duplicate_candidates(records: DataFrame, key: str) -> DataFrame:
    """Return records that share a header and digest with another, with their group's lowest key."""
    group_columns = [column for column in records.columns if column != key]
    groups = (
        records.groupBy(*group_columns)
        .agg(F.min(key).alias("original"), count("*").alias("_size"))
        .filter(col("_size") > 1)
        .drop("_size")
    )
    return materialized(join_summary(records, groups, group_columns))


def _find_false_positives(
    candidates: DataFrame, items: DataFrame, key: str
) -> DataFrame:
    """Return the keys of candidates whose per-item counts differ from their original's.

    Both records have the same total number of items, so checking one direction is sufficient.
    """
    candidate_items = materialized(items.join(candidates.select(key, "original"), key))
    item_counts = candidate_items.groupBy(key, "original", "_item").count()
    originals = item_counts.filter(col(key) == col("original"))
    return item_counts.join(
        originals, ["original", "_item", "count"], "left_anti"
    ).select(key)
