"""Directory utilities for the Hadoop file system configured in the Spark session."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI for non-Spark readers and writers."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of immediate subdirectories, or ``[]`` if ``path`` does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def remove_now(spark: SparkSession, path: str) -> None:
    """Delete a temporary directory now, but only if it is registered for deletion on exit."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a temporary directory just written by this application for deletion on exit."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
