"""WARC archives are valid, round-trip losslessly, and deduplicate large payloads."""

import hashlib
import random
import struct
from pathlib import Path

import duckdb
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from salesloom.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from salesloom.llm.warc import read_archives, read_record, write_archives
from tests.llm.corpus import create_df, generate_prose, with_clashing_columns
from tests.support.compare import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def generate_pages() -> list[tuple]:
    rng = random.Random(1)
    menu = generate_prose(rng, lines=4)
    pages = [
        (
            i,
            f"https://example.org/{i}",
            f"<nav>{menu}</nav><p>{generate_prose(rng, 1)}</p>",
        )
        for i in range(200)
    ]
    edge_cases = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n\x00",
    ]
    pages += [(300 + i, None, html) for i, html in enumerate(edge_cases)]
    pages += [(400 + i, "https://example.org/a b\r\nX: ü", menu * 3) for i in range(80)]
    return [*pages, (-5, "", generate_prose(rng, lines=9000))]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    target = tmp_path_factory.mktemp("warc") / "an archive"
    pages = with_clashing_columns(create_df(spark, generate_pages(), PAGES_SCHEMA))
    write_archives(pages, str(target), file_bytes=50_000)
    return target


def test_payloads_round_trip(spark, archive):
    records = {row.page_id: row for row in read_archives(spark, str(archive)).collect()}
    by_record_id = {row.record_id: row for row in records.values()}
    assert len(by_record_id) == len(generate_pages())
    for page_id, _, html in generate_pages():
        record = records[page_id]
        assert (
            by_record_id.get(record.refers_to_record, record).payload
            == (html or "").encode()
        )
    revisit_ids = {
        page_id for page_id, row in records.items() if row.record_type == "revisit"
    }
    assert revisit_ids == {302, *range(400, 479)}
    assert all(records[page_id].payload == b"" for page_id in revisit_ids)
    assert records[400].url == "https://example.org/a%20b%0D%0AX:%20%C3%BC"
    assert records[300].url == records[-5].url == "about:blank"


def test_each_record_is_one_zstd_frame_using_embedded_dictionary(spark, archive):
    entries = (
        spark.read.parquet(f"{archive}/index")
        .filter("page_id between 0 and 199")
        .collect()
    )
    assert len({entry.file for entry in entries}) > 1
    size_without_dictionary = 0
    for entry in entries:
        content = (archive / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Length: %d" % len(block)
        )
        assert hashlib.sha1(block).hexdigest().encode() in header
        size_without_dictionary += len(zstandard.compress(record, 6))
    assert sum(entry.length for entry in entries) < 0.5 * size_without_dictionary
    assert (
        read_record((archive / entry.file).as_uri(), entry.offset)["page_id"]
        == entry.page_id
    )


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(AnalysisException):
        write_archives(create_df(spark, [(1, "u", "h")], PAGES_SCHEMA), str(archive))


def test_handles_null_ids_duplicates_reruns_and_truncation(spark, tmp_path):
    rows = [(None, "a", "y" * 1000), (1, "b", "y" * 1000), (1, "b", "y" * 1000)]
    for name, input_rows in (("first", rows), ("second", rows[::-1])):
        write_archives(
            create_df(spark, input_rows, PAGES_SCHEMA).coalesce(1), str(tmp_path / name)
        )
    records = read_archives(spark, str(tmp_path / "first")).select(
        "page_id", "record_type"
    )
    assert_same_rows(
        records.collect(), [(None, "revisit"), (1, "response"), (1, "response")]
    )
    first_file, second_file = (
        next((tmp_path / name).glob("*.warc.zst")) for name in ("first", "second")
    )
    assert first_file.read_bytes() == second_file.read_bytes()
    # Truncate the file to simulate corruption.
    first_file.write_bytes(first_file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="does not have the size"):
        records.collect()


@pytest.mark.parametrize("rows", [generate_pages(), []], ids=["odd", "empty"])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    create_df(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"create view pages as from '{tmp_path}/pages.parquet/*.parquet'"
        )
        expected = connection.sql(ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(archived_pages(spark, str(tmp_path)).collect(), expected)
