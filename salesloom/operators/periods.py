"""Range joins and aggregations of events over periods such as quotas, campaigns and assignments.

A naive range join compares every event with every period of the same key, which is prohibitively
slow for keys with many of both. These operators first reduce the events to one row per key and day,
so the work per period is bounded by the number of days rather than the number of events.

Events have a ``day`` column. Periods have ``first_day`` and ``last_day``, both inclusive.
A period that ends before it starts is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    zeroifnull,
)


def sum_over_periods(
    periods: DataFrame, events: DataFrame, key: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Add to each period the sums of ``amount_cols`` over its key's events in range, or 0 if none.

    ``periods`` must not contain duplicate rows or open-ended periods.
    """
    boundary_sums = _running_sums_at_boundaries(
        periods, events.select(key, "day", *amount_cols), key, amount_cols
    )
    sum_exprs = (zeroifnull(F.sum(col)).alias(col) for col in amount_cols)
    return boundary_sums.groupBy(*periods.columns).agg(*sum_exprs)


def join_effective_periods(
    events: DataFrame, periods: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Left join each event to the ``value_col`` of its key's periods in effect on its day.

    Matching periods with the same value collapse into one row and are counted in ``period_count``.
    A null ``last_day`` means open-ended.
    """
    days = events.select(key, "day").distinct()
    effective = _join_containing_periods(
        days, periods.select(key, value_col, "first_day", "last_day"), key, "inner"
    )
    period_counts = effective.groupBy(key, "day", value_col).agg(
        count("*").alias("period_count")
    )
    # A struct join key gives the join its own partitioning, so Spark can split skewed partitions.
    join_key = struct(key, "day")
    lookup = period_counts.select(join_key.alias("_place"), value_col, "period_count")
    return events.join(lookup, join_key == F.col("_place"), "left").drop("_place")


def build_timeline(
    periods: DataFrame, key: str, value_col: str, precedence_cols: Sequence[str]
) -> DataFrame:
    """Resolve overlapping periods into maximal date ranges with a constant ``value_col``.

    Each day takes its value from the containing period that ranks highest by ``precedence_cols``.
    Uncovered days are omitted. A null ``last_day`` means open-ended. Values must be non-null.
    """
    candidates = periods.groupBy(key, "first_day", "last_day").agg(
        F.max(struct(*precedence_cols, value_col)).alias("_claim")
    )
    boundaries = array_compact(array("first_day", date_add("last_day", 1)))
    boundary_days = candidates.select(key, explode(boundaries).alias("day")).distinct()
    key_window = Window.partitionBy(key).orderBy("day")
    return (
        _join_containing_periods(boundary_days, candidates, key, "left")
        .groupBy(key, "day")
        .agg(F.max("_claim")[value_col].alias(value_col))
        .withColumn("_before", lag(value_col).over(key_window))
        .filter(~F.col(value_col).eqNullSafe(F.col("_before")))
        .withColumn("last_day", date_sub(lead("day").over(key_window), 1))
        .filter(F.col(value_col).isNotNull())
        .select(key, value_col, F.col("day").alias("first_day"), "last_day")
    )


def find_overlapping_periods(periods: DataFrame, key: str) -> DataFrame:
    """Return the periods that overlap another period with the same key.

    A period overlaps if another contains its first day, or if it is still in effect when the next
    one starts. A null ``last_day`` means open-ended.
    """
    valid_periods = periods.filter(_ends_on_or_after(F.col("first_day")))
    key_window = Window.partitionBy(key).orderBy("first_day")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps_previous = bool_or("_open").over(preceding_window) | (
        F.max("_end").over(preceding_window) >= F.col("first_day")
    )
    start_summary = (
        valid_periods.groupBy(key, "first_day")
        .agg(
            count("*").alias("_starters"),
            F.max("last_day").alias("_end"),
            bool_or(F.col("last_day").isNull()).alias("_open"),
        )
        .select(
            key,
            "first_day",
            ((F.col("_starters") > 1) | overlaps_previous).alias("_shares_start"),
            lead("first_day").over(key_window).alias("_next_start"),
        )
    )
    overlaps_next = F.col("_next_start").isNotNull() & _ends_on_or_after(
        F.col("_next_start")
    )
    return (
        valid_periods.join(start_summary, [key, "first_day"])
        .filter(F.col("_shares_start") | overlaps_next)
        .select(*periods.columns)
    )


def _ends_on_or_after(day: Column) -> Column:
    return F.col("last_day").isNull() | (F.col("last_day") >= day)


def _join_containing_periods(
    days: DataFrame, periods: DataFrame, key: str, how: str
) -> DataFrame:
    day = F.col("day")
    condition = (
        (F.col(key) == F.col("_key"))
        & (F.col("first_day") <= day)
        & _ends_on_or_after(day)
    )
    return days.join(periods.withColumnRenamed(key, "_key"), condition, how).drop(
        "_key"
    )


def _running_sums_at_boundaries(
    periods: DataFrame, events: DataFrame, key: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Return two rows of signed running sums per period, which add up to the period's totals.

    One has the sums through ``last_day``, the other the negated sums before ``first_day``.
    """
    day_before_start = date_sub("first_day", 1)
    boundary_pair = array(
        struct(
            greatest("last_day", day_before_start).alias("day"), lit(1).alias("_sign")
        ),
        struct(day_before_start.alias("day"), lit(-1).alias("_sign")),
    )
    boundaries = periods.select("*", inline(boundary_pair))
    key_window = Window.partitionBy(key).orderBy("day")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = (
        boundaries.select(key, "day", lit(True).alias("_is_end"))
        .unionByName(events, allowMissingColumns=True)
        .groupBy(key, "day")
        .agg(
            bool_or("_is_end").alias("_is_end"),
            *(F.sum(col).alias(col) for col in amount_cols)
        )
        .withColumns({col: F.sum(col).over(running_window) for col in amount_cols})
        .filter("_is_end")
    )
    signed_amounts = {col: F.col(col) * F.col("_sign") for col in amount_cols}
    return boundaries.join(running_sums, [key, "day"]).withColumns(signed_amounts)
