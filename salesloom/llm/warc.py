"""Write web pages to dictionary-compressed WARC files and read them back.

Compressing each record separately allows random access but loses redundancy across records. Pages
repeat their markup, so a dictionary trained on the records recovers most of the compression ratio.

Tasks stream their files directly to the target, which can be any file system Arrow supports.
Each file is written to a temporary path and renamed once complete. Retries are idempotent: a task
writes the same bytes under the same name. Spark commits the index last, and readers only read
indexed files.
"""

import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, sha1, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from salesloom.llm.frames import hash_uniform
from salesloom.llm.warc_format import (
    PAGE_ID_FIELD,
    build_dictionary_frame,
    build_warcinfo_record,
    open_decompressor,
    build_page_record,
    parse_records,
)
from salesloom.sources.folders import qualify_path
from salesloom.sources.scratch import materialized

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

# Larger payloads barely benefit from a dictionary, so they are excluded from training.
_MAX_SAMPLE_BYTES = 64 << 10
_MIN_SAMPLES = 16
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    target: str,
    *,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    revisit_bytes: int = 1000,
    dictionary_bytes: int = 110 << 10,
    dictionary_records: int = 2000,
    level: int = 6,
    file_bytes: int = 1 << 30,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row to the new folder ``target`` and return the record index.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest id is stored
    and the others become revisit records. The dictionary is trained on at most
    ``dictionary_records`` records. Files roll over once they reach ``file_bytes``. The index has
    ``page_id``, ``file``, and the ``offset`` and ``length`` of the record's frame.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL
    becomes ``about:blank``; spaces, control characters and non-ASCII are percent-encoded. Null ids
    sort first, and ties on id are broken by URL. Rows with the same id, URL and HTML produce
    identical records. Empty input produces an empty index. Other columns are not read.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col(html_column).cast("binary"), lit(b""))
    captures = pages.select(
        struct(id_column, url_column)
        .cast("struct<id: bigint, url: string>")
        .alias("page"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        sha1(payload).alias("digest"),
    )
    originals = materialized(
        captures.filter(col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    records = (
        captures.join(originals, "digest", "left")
        .withColumn("original", nullif("original", "page"))
        .withColumn("payload", when(isnull("original"), col("payload")))
        .sortWithinPartitions("page.id", "page.url", "digest")
    )
    write_partition = partial(
        _write_files,
        folder=qualify_path(spark, target),
        dictionary=_train_dictionary(
            captures, date, dictionary_bytes, dictionary_records, level
        ),
        date=date,
        level=level,
        file_bytes=file_bytes,
    )
    index = records.mapInArrow(
        lambda batches: _to_record_batches(write_partition(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{target}/index")
    return read_index(spark, target)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of page locations that ``write_archives`` wrote to ``folder``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the indexed files in ``folder``, streaming each file.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_record`` and
    ``payload``, which is empty for revisit records. A corrupt file fails the job.
    """
    uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, path = FileSystem.from_uri(uri)
        for row in _rows(batches):
            with file_system.open_input_file(f"{path}/{row['file']}") as file:
                if file.size() != row["size"]:
                    raise ValueError(
                        f"{row['file']} does not have the size that the index gives"
                    )
                for fields, payload in parse_records(file, open_decompressor(file)):
                    if fields["warc-type"] != "warcinfo":
                        yield _record_to_row(fields, payload)

    expected_size = F.max(col("offset") + col("length")).alias("size")
    files = read_index(spark, folder).groupBy("file").agg(expected_size)
    return files.repartition(max(files.count(), 1)).mapInArrow(
        lambda batches: _to_record_batches(read_partition(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def read_record(file_uri: str, offset: int) -> dict:
    """Read a single record at an indexed offset, with the same fields as ``read_archives``."""
    file_system, path = FileSystem.from_uri(file_uri)
    with file_system.open_input_file(path) as file:
        decompressor = open_decompressor(file)
        file.seek(offset)
        return _record_to_row(*next(parse_records(file, decompressor)))


def _train_dictionary(
    captures: DataFrame, date: str, size: int, max_records: int, level: int
) -> bytes:
    candidates = captures.filter(hash_uniform("page") * captures.count() <= max_records)
    sample = (
        candidates.filter(col("size") <= _MAX_SAMPLE_BYTES)
        .orderBy(hash_uniform("page"), "digest")
        .limit(max_records)
        .withColumn("original", lit(None))
    )
    samples = [
        build_warcinfo_record("", date),
        *(build_page_record(row, date) for row in sample.collect()),
    ]
    samples *= math.ceil(_MIN_SAMPLES / len(samples))
    return zstandard.train_dictionary(size, samples, k=256, d=8, level=level).as_bytes()


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    date: str,
    level: int,
    file_bytes: int,
) -> Iterator[dict]:
    """Write one partition to WARC files and yield its index entries."""
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    rows = _rows(batches)
    for file_index, first_row in zip(count(), rows):
        name = f"part-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.zst"
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as file:
            offset = file.write(build_dictionary_frame(dictionary))
            offset += file.write(compressor.compress(build_warcinfo_record(name, date)))
            for row in chain([first_row], rows):
                length = file.write(compressor.compress(build_page_record(row, date)))
                yield dict(
                    page_id=row["page"]["id"], file=name, offset=offset, length=length
                )
                offset += length
                if offset >= file_bytes:
                    break
        file_system.move(temp_path, f"{path}/{name}")


def _record_to_row(fields: dict[str, str], payload: bytes) -> dict:
    page_id = fields.get(PAGE_ID_FIELD.lower())
    return {
        "page_id": None if page_id is None else int(page_id),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
