"""Partition sizing based on row count.

Spark sizes tasks by compressed bytes. Narrow rows compress so well that many millions fit in one
task, and then expand to over ten times that size when sorted or grouped.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

ROWS_PER_TASK = 1_000_000
MIN_TASKS = 16


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and averages at most ``ROWS_PER_TASK`` rows."""
    required_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return max(required_tasks, spark.sparkContext.defaultParallelism, MIN_TASKS)


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its ``count``. Intended for mostly distinct input.

    Duplicates are pre-aggregated per input partition, so a very frequent row does not overload a
    single task. ``rows`` is read twice, so materialize it first.
    """
    keys = rows.columns
    num_partitions = compute_task_count(rows.sparkSession, rows.count())
    return (
        rows.withColumn("_origin", spark_partition_id())
        .repartition(num_partitions, *keys, "_origin")
        .groupBy(*keys, "_origin")
        .count()
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )
