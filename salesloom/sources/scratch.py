"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections import defaultdict
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from salesloom.sources.folders import remove_at_exit, remove_now

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders written by ``materialized``, keyed by Spark application ID.
_MATERIALIZED: dict[str, list[str]] = defaultdict(list)


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="salesloom-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting. It gets a temporary folder
    that lasts as long as the Python process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _temporary_folder().name


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, namespaced by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/salesloom-{app_id}/{uuid.uuid4().hex}"


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialized(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back.

    This truncates the lineage like a checkpoint. It also enables downstream column pruning and
    gives the planner an accurate size for choosing a join strategy. The table is retained until
    ``release_scratch`` is called or the Spark application ends.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark)
    rows.write.parquet(folder, compression=compression)
    remove_at_exit(spark, folder)
    _MATERIALIZED[spark.sparkContext.applicationId].append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def release_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables that this application has materialized so far.

    In a long-lived session, call this between jobs, once their results are written or collected.
    Those results cannot be recomputed afterwards. Published tables are not affected.
    """
    for folder in _MATERIALIZED.pop(spark.sparkContext.applicationId, []):
        remove_now(spark, folder)
