"""Ingest the order feed into a landing table and maintain hourly entry counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    make_dt_interval,
)

from salesloom.operators.joins import join_summary, in_key_range
from salesloom.sources.schema import ENTRIES
from salesloom.sources.scratch import new_scratch_path
from salesloom.sources.star import Source, open_star
from salesloom.streaming.feed import read_source_stream, run_stream
from salesloom.streaming.tables import AppendedTable, ReplacedTable


def landed_entries(spark: SparkSession, target: str) -> AppendedTable:
    """Return the landing table of raw, deduplicated feed entries."""
    return AppendedTable(spark, f"{target}/landed_entries", ENTRIES.ddl, key="entry_id")


def hourly_entry_counts(spark: SparkSession, target: str) -> ReplacedTable:
    """Return the table of entry, distinct order and late arrival counts per ``entered_at`` hour."""
    ddl = "hour_start timestamp_ntz, entry_count bigint, order_count bigint, late_count bigint"
    return ReplacedTable(spark, f"{target}/hourly_entry_counts", ddl)


def stream_entries_ingest(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    late_after_hours: int = 24,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new entries to the landing table under ``target`` and update the hourly counts.

    Replayed entries are deduplicated with no time limit, and late or malformed entries are never
    dropped. Counts are recomputed only for the hours that received new entries.
    """
    target = target or new_scratch_path(spark)
    landing = landed_entries(spark, target)
    counts = hourly_entry_counts(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = landing.read(before=batch_id).filter(
            in_key_range(batch_df, "entry_id")
        )
        inserted = landing.write(
            batch_id, batch_df.distinct().join(existing, "entry_id", "left_anti")
        )
        entries = landing.read(before=batch_id + 1)
        updated = _count_entries_by_hour(
            _filter_to_affected_hours(inserted, entries), late_after_hours
        )
        unchanged = counts.read(before=batch_id).join(
            _distinct_hours(inserted), "hour_start", "left_anti"
        )
        counts.write(batch_id, unchanged.unionByName(updated))

    stream = read_source_stream(open_star(spark, source), ENTRIES, files_per_batch)
    run_stream(stream, process_batch, landing.checkpoint, every)
    return counts.read()


def _with_hour(entries: DataFrame) -> DataFrame:
    """Add ``hour_start``, avoiding ``date_trunc`` because it depends on the time zone and DST."""
    midnight = col("entered_at").cast("date").cast("timestamp_ntz")
    hour_offset = make_dt_interval(hours=hour("entered_at"))
    return entries.withColumn("hour_start", midnight + hour_offset)


def _distinct_hours(entries: DataFrame) -> DataFrame:
    return _with_hour(entries).select("hour_start").distinct()


def _filter_to_affected_hours(new_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter ``entries`` to the hours in ``new_entries``, skipping files from earlier days."""
    min_date = new_entries.agg(F.min("entered_at").cast("date")).first()[0]
    recent = entries.filter(col("entered_at") >= lit(min_date).cast("timestamp_ntz"))
    return join_summary(
        _with_hour(recent), _distinct_hours(new_entries), "hour_start", "left_semi"
    )


def _count_entries_by_hour(entries: DataFrame, late_after_hours: int) -> DataFrame:
    deadline = col("entered_at") + make_dt_interval(hours=lit(late_after_hours))
    return entries.groupBy("hour_start").agg(
        count("*").alias("entry_count"),
        count_distinct("order_id").alias("order_count"),
        count_if(col("received_at") > deadline).alias("late_count"),
    )
