"""Build an SCD Type 2 version history from per-key state snapshots.

A plain window would send all snapshots of a key through one task. Instead, each key and day is
processed independently, and a second window over one row per day links versions across days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from salesloom.sources.scratch import materialized


def build_version_history(snapshots: DataFrame, key: str) -> DataFrame:
    """Return the snapshots where ``state`` changed, with ``version`` and ``valid_to`` added.

    ``snapshots`` has one row per key and ``valid_from`` timestamp, with nulls sorting first.
    Versions start at 1. ``valid_to`` is the start of the next version, or null for the latest.
    """
    # Wrapping the state in a struct distinguishes a null state from a missing previous row.
    state = struct("state")
    valid_from = col("valid_from")
    row_number = col("number")
    day_window = Window.partitionBy(key, "day").orderBy(valid_from)
    changes = materialized(
        snapshots.withColumn("day", struct(valid_from.cast("date").alias("date")))
        .withColumn("is_repeat", state.eqNullSafe(lag(state).over(day_window)))
        .filter("not is_repeat")
        .withColumns(
            {
                "number": F.row_number().over(day_window),
                "next": lead(valid_from).over(day_window),
            }
        )
    )
    asc_window = Window.partitionBy(key).orderBy("day")
    desc_window = Window.partitionBy(key).orderBy(desc("day"))
    later_days_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    # A day's first snapshot is not a new version if it matches the previous day's last state.
    duplicate_flag = (
        col("opening").eqNullSafe(lag("closing").over(asc_window)).cast("int")
    )
    first_change = when(col("repeats") == 0, valid_from).otherwise(col("next"))
    running_version_count = F.sum(col("saves") - col("repeats")).over(asc_window)
    daily_summary = (
        changes.groupBy(key, "day")
        .agg(
            min_by(state, row_number).alias("opening"),
            max_by(state, row_number).alias("closing"),
            count("*").alias("saves"),
            F.min(valid_from).alias("valid_from"),
            F.min("next").alias("next"),
        )
        .withColumn("repeats", duplicate_flag)
        .select(
            key,
            "day",
            "repeats",
            (running_version_count - col("saves")).alias("offset"),
            F.min(first_change).over(later_days_window).alias("next_day_changes"),
        )
    )
    return (
        changes.join(daily_summary, [key, "day"])
        .filter(row_number > col("repeats"))
        .select(
            key,
            (col("offset") + row_number).cast("int").alias("version"),
            "state",
            valid_from,
            coalesce("next", "next_day_changes").alias("valid_to"),
        )
    )
