"""Row numbers, running sums and ranks over groups that are too large for one task.

A plain window sorts each group in a single task. These operators split the sort column into
quantile buckets of roughly equal size, apply the window within each bucket, and add an offset from
the preceding buckets. The approximate quantiles only affect task balance; results are exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    get,
    lit,
    pmod,
    rank,
    row_number,
    struct,
    when,
    zeroifnull,
)

MIN_SLICES, MAX_SLICES = 64, 8192


def _slice_count(df: DataFrame) -> int:
    """Return the shuffle partition count, clamped, so that a bucket fits in a typical task."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(MIN_SLICES, num_partitions), MAX_SLICES)


@dataclass(frozen=True)
class Slices:
    """Contiguous range buckets over a numeric column. ``limits`` are inclusive lower bounds."""

    column: str
    limits: list[float]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Slices":
        """Build buckets of roughly equal row count from the approximate quantiles of ``column``."""
        num_buckets = _slice_count(df)
        probabilities = [i / num_buckets for i in range(1, num_buckets)]
        quantiles = df.approxQuantile(
            column, probabilities, relativeError=0.25 / num_buckets
        )
        # Bucketizer orders -0.0 below 0.0, so splitting at -0.0 keeps both zeros in one bucket.
        return cls(
            column, sorted({quantile or -0.0 for quantile in quantiles}) or [-0.0]
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the row's zero-based bucket index (null for a null value)."""
        splits = [-math.inf, *self.limits, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol=self.column, outputCol="_slice")
        return bucketizer.transform(df).withColumn("_slice", col("_slice").cast("int"))


def with_row_numbers(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by a unique, non-null numeric ``key``."""
    buckets = Slices.of(df, key)
    bucketed = buckets.label(df)
    # Collects one count per bucket, so at most MAX_SLICES rows reach the driver.
    bucket_sizes = dict(bucketed.groupBy("_slice").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(i, 0) for i in range(len(buckets.limits))), initial=0
    )
    local_row_number = row_number().over(Window.partitionBy("_slice").orderBy(key))
    global_row_number = (
        get(lit(list(offsets)), "_slice").cast("bigint") + local_row_number
    )
    return bucketed.withColumn(output_col, global_row_number).drop("_slice")


def with_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    id_buckets: Slices,
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add a running sum of ``amount_col`` per group, ordered by ``date_col`` and then by id.

    The sum includes the current row, ignores nulls, and is null until the first non-null amount.
    The id column, ``id_buckets.column``, must be unique and non-null.
    """
    bucketed = id_buckets.label(df)
    block_keys = [*group_cols, date_col, "_slice"]
    group_window = Window.partitionBy(*group_cols).orderBy(date_col, "_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*block_keys)
        .agg(F.sum(amount_col).alias(amount_col))
        .withColumn(amount_col, F.sum(amount_col).over(preceding_window))
    )
    # Seed each block with the sum of the preceding blocks, as a null-id row that sorts first.
    with_offsets = bucketed.unionByName(offsets, allowMissingColumns=True)
    block_window = Window.partitionBy(*block_keys).orderBy(
        asc_nulls_first(id_buckets.column)
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_offsets.withColumn(output_col, F.sum(amount_col).over(running_window))
        .filter(col(id_buckets.column).isNotNull())
        .drop("_slice")
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``value_col``, leaving gaps after ties.

    Nulls tie for last place. ``df`` is read three times, so materialize it first.
    """
    buckets = Slices.of(df, value_col)
    # A heavily skewed value is either null or one of the quantiles, and gets its own block.
    # All rows in that block tie, so it can be salted across many tasks.
    needs_salt = col(value_col).isNull() | col(value_col).cast("double").isin(
        buckets.limits
    )
    salted = buckets.label(df).select(
        *df.columns,
        struct(*group_cols).alias("_group"),
        struct("_slice", ~needs_salt, when(needs_salt, col(value_col))).alias("_block"),
        when(needs_salt, pmod(F.hash(*df.columns), lit(_slice_count(df)))).alias(
            "_salt"
        ),
    )
    group_window = Window.partitionBy("_group").orderBy(desc("_block"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        salted.groupBy("_group", "_block")
        .count()
        .select(
            "_group", "_block", F.sum("count").over(preceding_window).alias("_ahead")
        )
    )
    block_window = Window.partitionBy("_group", "_block", "_salt").orderBy(
        desc(value_col)
    )
    return (
        salted.withColumn(output_col, rank().over(block_window))
        .join(offsets, ["_group", "_block"])
        .select(
            *df.columns,
            (col(output_col) + zeroifnull("_ahead")).cast("int").alias(output_col),
        )
    )
