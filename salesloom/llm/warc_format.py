"""Serialize and parse WARC 1.1 records and ``.warc.zst`` files.

A ``.warc.zst`` file starts with a skippable frame containing a Zstandard dictionary. Each record
follows in its own frame, so reading a record requires only its offset and the dictionary.
"""

import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Defined by the WARC and Zstandard specifications.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_ID_FIELD = "WARC-Page-ID"

_FRAME_HEADER_FORMAT = "<II"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record, the first record in each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: salesloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(row: Mapping, date: str) -> bytes:
    """Build a response record from ``payload``, or a revisit record if ``original`` is set."""
    page = row["page"]
    original = row["original"]
    digest = row["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["id"], original["url"], digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return _serialize_record(
        fields,
        http_header % row["size"] + _BLANK_LINE + (b"" if original else row["payload"]),
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Compress the dictionary and wrap it in a skippable frame."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(content))
        + content
    )


def open_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor with the file's dictionary, if any, and seek to the first record."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def parse_records(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields, keyed by lowercase name, and payload of each remaining record."""
    reader = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True)
    )
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {version[:20]!r}")
        lines = iter(lambda: reader.readline().rstrip(b"\r\n").decode(), "")
        parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in parts}
        block = reader.read(int(fields["content-length"]))
        if reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {fields['warc-record-id']} is cut short")
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(_BLANK_LINE)[2] if is_http else block


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"
