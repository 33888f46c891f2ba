"""Exactly-once streaming sink tables, stored as one Parquet folder per micro-batch.

Writes are idempotent: a batch depends only on the output of earlier batches and skips writes that
it has already committed. Retrying an interrupted batch therefore neither loses nor duplicates rows.
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cached_property
from itertools import count, islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesloom.sources import folders
from salesloom.sources.store import is_complete, write_with_marker

# Number of folders compacted into one at each level.
FAN_IN = 8

_BATCH, _COMPACTED = "batch", "compacted"
_ATTEMPT_PATTERN = re.compile(rf"({_BATCH}|{_COMPACTED})([0-9]{{9}})-[0-9]{{9}}")

# A table's committed folders, keyed by (batch ID, kind).
_Listing = Mapping[tuple[int, str], str]


class StreamTable:
    """Base class for sink tables. Subclasses determine which folders hold the current rows."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(ddl)

    @property
    def checkpoint(self) -> str:
        """The stream's checkpoint location, which keeps offsets alongside the matching data."""
        return f"{self.folder}/checkpoint"

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table or, for its writer, the snapshot preceding batch ``before``."""
        if before is not None:
            return self._rows(self._current(self._written, before - 1))
        listing = self._list()
        return self._rows(self._current(listing, _latest_batch_id(listing)))

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's output unless already committed, and return the stored rows."""
        return self._write_once(batch_id, _BATCH, rows)

    def superseded(self) -> list[str]:
        """Return the folders that a retention policy can safely expire.

        The latest batch may be retried, so its folders and those it depends on are excluded.
        """
        listing = self._list()
        latest_id = _latest_batch_id(listing)
        required = self._current(listing, latest_id - 1)
        older = (
            folder for (batch_id, _), folder in listing.items() if batch_id < latest_id
        )
        return [folder for folder in older if folder not in required]

    def _current(self, listing: _Listing, batch_id: int) -> list[str]:
        """Return the folders that make up the table as of ``batch_id``."""
        return [folder for _, folder in _find_covering_folders(listing, batch_id)]

    def _write_once(self, batch_id: int, kind: str, rows: DataFrame) -> DataFrame:
        if (batch_id, kind) not in self._written:
            attempts = (
                f"{self.folder}/{kind}{batch_id:09d}-{attempt:09d}"
                for attempt in count()
            )
            folder = next(
                path for path in attempts if not folders.exists(self.spark, path)
            )
            write_with_marker(rows.select(*self.schema.names), folder)
            self._written[batch_id, kind] = folder
        return self._rows([self._written[batch_id, kind]])

    @cached_property
    def _written(self) -> dict[tuple[int, str], str]:
        """The writer's cached folder listing, loaded once and updated after each write."""
        return self._list()

    def _list(self) -> dict[tuple[int, str], str]:
        """List the last attempt of each committed write.

        Only the latest batch can have an incomplete last attempt.
        """
        matches = map(
            _ATTEMPT_PATTERN.fullmatch, folders.list_subfolders(self.spark, self.folder)
        )
        attempts = {(int(m[2]), m[1]): f"{self.folder}/{m[0]}" for m in matches if m}
        latest_id = _latest_batch_id(attempts)
        return {
            write_key: folder
            for write_key, folder in attempts.items()
            if write_key[0] < latest_id or is_complete(self.spark, folder)
        }

    def _rows(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0).limit(0).to(self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class ReplacedTable(StreamTable):
    """A small table that is fully rewritten by every batch."""

    def _current(self, listing: _Listing, batch_id: int) -> list[str]:
        return [
            folder for _, folder in islice(_find_covering_folders(listing, batch_id), 1)
        ]


class AppendedTable(StreamTable):
    """An append-only table with tiered compaction.

    Every 8th batch compacts the last 8 into one folder sorted by ``key``, every 64th the last 64,
    and so on. Each row is rewritten once per level, and a reader opens at most 7 folders per level:
    no more than 42 in total after 250,000 batches.
    """

    def __init__(self, spark: SparkSession, folder: str, ddl: str, key: str):
        super().__init__(spark, folder, ddl)
        self.key = key

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append a batch's output, run compaction if due, and return the batch's stored rows."""
        stored = super().write(batch_id, rows)
        span = _compaction_span(batch_id)
        if span > 1:
            to_compact = takewhile(
                lambda item: item[0] > batch_id - span,
                _find_covering_folders(self._written, batch_id),
            )
            compacted = self._reduced(self._rows([folder for _, folder in to_compact]))
            self._write_once(batch_id, _COMPACTED, compacted.orderBy(self.key))
        return stored

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return rows


class MergedTable(AppendedTable):
    """A large merge-on-read table to which each batch appends only its changes.

    ``merge`` reduces the rows for each key to one, on read and during compaction. It must be
    associative and commutative, so that grouping and row order do not affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder, ddl, key)
        self.merge = merge

    def read(self, before: int | None = None) -> DataFrame:
        """Read and merge the current rows, or the snapshot preceding batch ``before``."""
        return self.merge(super().read(before))

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows)


def _latest_batch_id(listing: _Listing) -> int:
    return max((batch_id for batch_id, _ in listing), default=-1)


def _compaction_span(batch_id: int) -> int:
    """Return the number of batches to compact, up to and including ``batch_id``."""
    span = 1
    while (batch_id + 1) % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span


def _find_covering_folders(
    listing: _Listing, batch_id: int
) -> Iterator[tuple[int, str]]:
    """Yield (last batch ID, folder) for the fewest folders covering batches 0 to ``batch_id``."""
    while batch_id >= 0:
        compacted = listing.get((batch_id, _COMPACTED))
        yield batch_id, compacted or listing[batch_id, _BATCH]
        batch_id -= _compaction_span(batch_id) if compacted else 1
