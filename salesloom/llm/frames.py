"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PLAIN_ENCODING_CONF = {"parquet.enable.dictionary": "false"}
# Spark treats the maximum 32-bit integer as "no byte limit".
_ROW_LIMITED_BATCHES_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key from the document id and a hash of its text."""
    text_hash = xxhash64(col(text_column).cast("string"))
    return struct(col(id_column).alias("id"), text_hash.alias("text_hash"))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    limit: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``limit`` labelled documents, returning ``text`` and a boolean ``label``.

    Ids are sampled by hash. Rows of ``labels`` with a null id or label are ignored, and
    conflicting labels resolve to true. If several texts share an id, the last in sort order is
    used.
    """
    valid_labels = (
        labels.groupBy(col(id_column).alias("id"))
        .agg(F.max(col(label_column).cast("boolean")).alias("label"))
        .dropna()
    )
    # Downsample first to keep the sort small regardless of the number of labels.
    downsampled = valid_labels.filter(
        hash_uniform("id") * valid_labels.count() <= 2 * limit + 100
    )
    sampled_labels = downsampled.orderBy(hash_uniform("id"), "id").limit(limit)
    texts = docs.select(id_column, col(text_column).cast("string")).toDF("id", "text")
    examples = texts.join(broadcast(sampled_labels), "id").groupBy("id", "label")
    return examples.agg(F.max("text").alias("text")).select("text", "label")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each job ends. Use for jobs that persist their results."""
    return _override_spark_conf(spark, _SHUFFLE_CLEANUP_CONF)


def plain_encoding(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable Parquet dictionary encoding. Use for tables that consist of hashes."""
    return _override_spark_conf(spark, _PLAIN_ENCODING_CONF)


def row_limited_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count only. Use for jobs whose rows are known to be small.

    To enforce a byte limit, Spark measures the batch after every row. For narrow rows, that
    costs more than shuffling and sorting them.
    """
    return _override_spark_conf(spark, _ROW_LIMITED_BATCHES_CONF)


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the whole session and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
