"""Replace Parquet tables atomically, so that readers see either the old version or the new one.

Each write goes to a new folder ``<root>/<table>/v<number>`` and is committed once Spark writes its
``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted, so a job can safely stop at any
point and can read the table that it is replacing. Each table supports one writer at a time.
"""

import logging
import re
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from salesloom.sources import folders
from salesloom.sources.scratch import get_compression_codec, new_scratch_path

_LOG = logging.getLogger(__name__)
_CATALOG_LOCK = Lock()
_VERSION_PATTERN = re.compile(r"v[0-9]{9}")


def write_with_marker(
    rows: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write a new Parquet folder with a ``_SUCCESS`` marker, even if the cluster disables it."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(folder, compression=compression)
    _LOG.info("wrote %s", folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a committed write."""
    return folders.exists(spark, f"{folder}/_SUCCESS")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class TableStore:
    """The tables under ``root``, by default a new folder inside ``spark.checkpoint.dir``.

    With a ``database``, each table that is published gets a view of its name there, which every
    session that shares the catalog can query. Other names in the database are left as they are.
    Files are compressed with Zstandard, unless the session names a Parquet codec.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.database = database
        self.root = new_scratch_path(spark) if root is None else str(root).rstrip("/")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and read back the new version."""
        folder = self._folder(name, max(self._versions(name), default=0) + 1)
        write_with_marker(rows, folder, get_compression_codec(self.spark))
        if self.database:
            self._point_view(name, folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def read(self, name: str) -> DataFrame:
        """Read the table's current version as a snapshot that later writes do not affect."""
        folder = self.location(name)
        if folder is None:
            raise FileNotFoundError(
                f"no table {name} has been published under {self.root}"
            )
        return self.spark.read.parquet(folder)

    def read_in_order(self, name: str) -> DataFrame:
        """Read the current version in its published row order, e.g. for a sorted report."""
        file_name = col("_metadata.file_name")
        row_index = col("_metadata.row_index")
        return self.read(name).orderBy(length(file_name), file_name, row_index)

    def location(self, name: str) -> str | None:
        """Return the latest committed version's folder, if any, for use with any Parquet reader."""
        newest_first = (
            self._folder(name, version) for version in reversed(self._versions(name))
        )
        return next(
            (folder for folder in newest_first if is_complete(self.spark, folder)), None
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.location(name) is not None

    def has_rows(self, name: str) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists(name) and not self.read(name).isEmpty()

    def names(self) -> list[str]:
        """Return the names of the published tables."""
        return [
            name
            for name in folders.list_subfolders(self.spark, self.root)
            if self.exists(name)
        ]

    def create_views(self) -> None:
        """Register each published table as a temporary view for use in ``spark.sql``."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def superseded(self, name: str) -> list[str]:
        """Return folders older than the current version, which a retention policy can expire."""
        current_folder = self.location(name) or ""
        version_folders = (
            self._folder(name, version) for version in self._versions(name)
        )
        return [folder for folder in version_folders if folder < current_folder]

    def view_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of the table's catalog view."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def _point_view(self, name: str, folder: str) -> None:
        quoted_path = _quote_identifier(
            unquote(folders.qualify_path(self.spark, folder))
        )
        view_definition = (
            f"{self.view_name(name)} as select * from parquet.{quoted_path}"
        )
        with _CATALOG_LOCK:
            self.spark.sql(
                f"create database if not exists {_quote_identifier(self.database)}"
            )
            self.spark.sql(f"create or replace view {view_definition}")

    def _versions(self, name: str) -> list[int]:
        subfolders = folders.list_subfolders(self.spark, f"{self.root}/{name}")
        return [
            int(version[1:])
            for version in subfolders
            if _VERSION_PATTERN.fullmatch(version)
        ]

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:09d}"
