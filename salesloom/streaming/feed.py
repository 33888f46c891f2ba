"""Read source tables as file streams and process them in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from salesloom.sources.schema import Table
from salesloom.sources.star import Star


def read_source_stream(
    star: Star, table: Table, files_per_batch: int | None
) -> DataFrame:
    """Return a streaming DataFrame over a source table's files."""
    if table.name in star.stored:
        raise ValueError(
            f"a stream follows the files that arrive in the source, but {table.name} comes from a "
            "warehouse or a DataFrame, where it is replaced as a whole: leave that out"
        )
    reader = star.spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a folder or a glob. Use a glob so that single-file tables also work.
    folder, _, name = star.path(table).rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> None:
    """Run a streaming query that passes each micro-batch and its ID to ``process_batch``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes all available data and returns. Both modes resume from ``checkpoint``,
    and an interrupted batch is retried with the same ID and rows.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
