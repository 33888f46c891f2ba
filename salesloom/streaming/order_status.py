"""Track the current status of every order in the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from salesloom.functions.status import is_open, status_or_default
from salesloom.sources.schema import ENTRIES
from salesloom.sources.scratch import new_scratch_path
from salesloom.sources.star import Source, open_star
from salesloom.streaming.feed import read_source_stream, run_stream
from salesloom.streaming.tables import MergedTable


def order_statuses(spark: SparkSession, target: str) -> MergedTable:
    """Return the status table: one row per order, with the status and ID of its latest entry."""
    ddl = """
        order_id bigint, status string, is_open boolean,
        first_entered_at timestamp_ntz, last_entered_at timestamp_ntz, entry_id bigint
    """
    return MergedTable(
        spark,
        f"{target}/order_statuses",
        ddl,
        key="order_id",
        merge=_merge_latest_statuses,
    )


def stream_order_status(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain current order statuses under ``target``, handling late and out-of-order entries.

    The entry with the latest ``entered_at`` determines the status, regardless of arrival time or
    validity. Each batch writes one row per order without reading existing rows.
    """
    statuses = order_statuses(spark, target or new_scratch_path(spark))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        statuses.write(batch_id, _merge_latest_statuses(_entries_to_statuses(batch_df)))

    stream = read_source_stream(open_star(spark, source), ENTRIES, files_per_batch)
    run_stream(stream, process_batch, statuses.checkpoint, every)
    return statuses.read().drop("entry_id")


def _entries_to_statuses(entries: DataFrame) -> DataFrame:
    return entries.filter(col("order_id").isNotNull()).select(
        "order_id",
        status_or_default("status").alias("status"),
        col("entered_at").alias("first_entered_at"),
        col("entered_at").alias("last_entered_at"),
        "entry_id",
    )


def _merge_latest_statuses(statuses: DataFrame) -> DataFrame:
    """Return the latest status for each order.

    Only min and max are used, so duplicates and arrival order do not affect the result.
    """
    return (
        statuses.groupBy("order_id")
        .agg(
            F.min("first_entered_at").alias("first_entered_at"),
            F.max(struct("last_entered_at", "entry_id", "status")).alias("latest"),
        )
        .select(
            "order_id",
            "latest.status",
            is_open(col("latest.status")).alias("is_open"),
            "first_entered_at",
            "latest.last_entered_at",
            "latest.entry_id",
        )
    )
