"""Build WARC 1.1 (ISO 28500) records from pages, and read and write WARC files.

A record is represented as two byte strings. Its ``head`` runs from its first byte to the end of its headers,
including any HTTP headers; its ``payload`` is the rest of its content block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from string import ascii_uppercase, digits
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.documents import CHUNK_BYTES
from rollbook.sources.storage import Storage

LINE_END = "\r\n"
# Terminates both a header block and a record.
BLANK_LINE = LINE_END * 2
# A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
_MEMBER_END = "\0"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")


def build_record_head(
    page: Column, original: Column, sha1: Column, size: Column, captured_at: datetime
) -> Column:
    """Build the head of a page's response record, or of a revisit record if ``original`` is not null.

    ``page`` and ``original`` are structs of ``page_id`` and ``url``. ``sha1`` (hexadecimal) and ``size``
    describe the full payload.
    """
    is_revisit = original.isNotNull()
    date = F.lit(captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _build_record_id(original, sha1, date),
        "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(page, sha1, date),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(sha1)),
        "Page-ID": page["page_id"],
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_headers)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(_format_headers("WARC/1.1", fields), http_headers).cast("binary")


def get_header_field(record: Column, name: str) -> Column:
    """Return the value of the first WARC header called ``name`` in a record or its head, or null if absent."""
    header = F.substring_index(record.cast("string"), BLANK_LINE, 1)
    return F.get(
        F.regexp_extract_all(
            header, F.lit(rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)")
        ),
        0,
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``head`` and ``payload`` from plain or gzipped files. A corrupt file fails the job.

    A task holds one raw file in memory, which Spark limits to 2 GB, and decodes it record by record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = io.BytesIO(content)
            for head, payload in _split_records(
                gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
            ):
                buffer.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_files, "head binary, payload binary")


def write_warc_files(
    records: DataFrame, output_dir: str, compressed: bool = True
) -> None:
    """Write the ``record`` column to a new directory, one file per task.

    Each record is compressed as a separate gzip member, so readers can seek to its offset from an index.
    """
    encoded = (
        F.arrow_udf(_compress_records, "binary")("record")
        if compressed
        else F.col("record")
    )
    terminator, suffix = (
        (_MEMBER_END, ".warc.gz") if compressed else (BLANK_LINE, ".warc")
    )
    # Spark's text writer passes bytes through unchanged and restores the stripped terminator as its line separator.
    stripped = (
        F.col("stored")
        .substr(F.lit(1), F.length("stored") - len(terminator))
        .cast("string")
    )
    records.select(encoded.alias("stored")).select(stripped).write.text(
        output_dir, compression="none", lineSep=terminator
    )
    storage = Storage(records.sparkSession, output_dir)
    for name in storage.names_in(output_dir):
        if name.startswith("part-"):
            storage.rename(
                f"{output_dir}/{name}", f"{output_dir}/{name.replace('.txt', suffix)}"
            )


def _compress_records(records: pa.Array) -> pa.Array:
    """Gzip each record, appending an empty member if the record is too large to end in `_MEMBER_END`."""
    terminator = _MEMBER_END.encode()
    empty_member = gzip.compress(b"", mtime=0)
    members = (
        gzip.compress(record.as_py(), compresslevel=6, mtime=0) for record in records
    )
    return pa.array(
        (
            member if member.endswith(terminator) else member + empty_member
            for member in members
        ),
        pa.binary(),
    )


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    blank_line = BLANK_LINE.encode()
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(blank_line)
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(blank_line)) != blank_line:
            raise ValueError(f"damaged WARC record: {header[:200]!r}")
        http_end = block.find(blank_line) if _HTTP_CONTENT_TYPE.search(header) else -1
        payload_start = http_end + len(blank_line) if http_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]


def _format_headers(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(BLANK_LINE))


def _sanitize_target_uri(url: Column) -> Column:
    """Percent-encode CR, LF, tab and space to prevent header injection. A null URL becomes ``about:blank``."""
    escaped = F.coalesce(url, F.lit("about:blank"))
    for character in "\r\n\t ":
        escaped = F.replace(escaped, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return escaped


def _build_record_id(page: Column, sha1: Column, date: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = F.md5(F.concat(F.to_json(page), sha1, date))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert each group of ten hex digits to eight base-32 digits, then map them to the RFC 4648 alphabet."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*groups), (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )
