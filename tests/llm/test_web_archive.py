"""Round-trip tests for the web archive and WARC files. All pages and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from rollbook.llm import queries
from rollbook.llm.warc import read_warc_files, write_warc_files
from rollbook.llm.web_archive import WebArchive
from rollbook.operators.skew import HotKeys
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import to_arrow_table, collect_multiset, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2030, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
EDGE_CASE_PAGES = [
    (-1, "http://a.test/", "<p>é</p>"),
    (-2, "http://a.test/copy", "<p>é</p>"),
    (None, "http://a.test/nameless", "<p>é</p>"),
    (-3, None, None),
    (-4, "http://a.test/a b\r\nWARC-Type: forged", ""),
    (-5, "", "\r\n\r\nWARC/1.1\r\nRefers-To-Page-ID: 1\r\n\r\n"),
    (-6, "http://a.test/long", "\U0001f393" * 300_000),
]


def build_warc_record(warc_type: bytes, content_type: bytes, block: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type:  %s\r\nX-Odd: \xe9\r\nContent-Type: %s\r\ncontent-length: %d\r\n\r\n"
    return header % (warc_type, content_type, len(block)) + block + b"\r\n\r\n"


@pytest.mark.parametrize("filled", [True, False])
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, filled):
    rows = (
        EDGE_CASE_PAGES + read_sample_rows("pages", "page_id", "url", "html")
        if filled
        else []
    )
    pq.write_table(
        to_arrow_table(PAGE_SCHEMA, rows + rows[:2]), tmp_path / "pages.parquet"
    )
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        expected[
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        ] += 1
    assert collect_multiset(queries.archived_pages(spark, str(tmp_path))) == expected


def test_written_files_are_well_formed_and_small_payloads_are_not_deduplicated(
    spark, table, tmp_path
):
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.add_pages(
        with_conflicting_columns(table(PAGE_SCHEMA, EDGE_CASE_PAGES)),
        CAPTURED_AT,
        min_revisit_bytes=1,
    )
    write_warc_files(archive.records(), str(tmp_path / "files"))
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("files/*.warc.gz")
    )
    records = {}
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2030-01-02T03:04:05Z")
        assert remaining[length : length + 4] == b"\r\n\r\n"
        records[fields.get("Page-ID")] = {
            **fields,
            "body": remaining[:length].partition(b"\r\n\r\n")[2].decode(),
        }
        remaining = remaining[length + 4 :]
    assert {
        page_id
        for page_id, fields in records.items()
        if fields["WARC-Type"] != "response"
    } == {"-2", None}
    assert records["-2"]["WARC-Refers-To"] == records["-1"]["WARC-Record-ID"]
    assert [records[page_id]["body"] for page_id in ("-1", "-2", "-5")] == [
        "<p>é</p>",
        "",
        EDGE_CASE_PAGES[5][2],
    ]
    assert len({fields["WARC-Record-ID"] for fields in records.values()}) == len(
        EDGE_CASE_PAGES
    )


def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path, monkeypatch
):
    image = bytes(range(256))
    records = [
        build_warc_record(
            b"warcinfo", b"application/warc-fields", b"software: none\r\n\r\n"
        ),
        build_warc_record(
            b"response",
            b"application/http",
            b"HTTP/1.1 200 OK\r\nDate: one\r\n\r\n" + image,
        ),
        build_warc_record(
            b"response",
            b"application/http",
            b"HTTP/1.1 200 OK\r\nDate: two\r\n\r\n" + image,
        ),
        build_warc_record(b"resource", b"image/png", image),
        build_warc_record(b"metadata", b"text/plain", b""),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    archive = WebArchive(spark, str(tmp_path / "archive"))
    for pattern in ("plain.warc", "*.warc*"):
        archive.add_records(read_warc_files(spark, str(tmp_path / pattern)))
    assert archive.payloads.read().count() == 3

    monkeypatch.setattr(
        HotKeys,
        "find",
        lambda _, column: HotKeys(column, {hashlib.sha256(image).hexdigest(): 999}),
    )
    write_warc_files(archive.records(), str(tmp_path / "out"), compressed=False)
    actual = collect_rows(read_warc_files(spark, str(tmp_path / "out")))
    assert sorted(
        headers + payload + b"\r\n\r\n" for headers, payload in actual
    ) == sorted(records)


def test_each_compressed_record_is_a_separate_gzip_member(spark, table, tmp_path):
    records = [
        build_warc_record(b"resource", b"text/plain", block)
        for block in (b"", bytes(1 << 24), bytes(range(256)))
    ]
    write_warc_files(
        table("record binary", [(record,) for record in records]).coalesce(1),
        str(tmp_path / "files"),
    )
    (path,) = tmp_path.glob("files/*.warc.gz")
    remaining, members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert members == [*records[:2], b"", records[2]]
    assert [
        headers + payload + b"\r\n\r\n"
        for headers, payload in collect_rows(read_warc_files(spark, str(path)))
    ] == records


def test_payload_digest_mismatch_raises(spark, table, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.payloads.add(
        table(
            "digest string, payload binary",
            [(hashlib.sha256(b"true").hexdigest(), b"false")],
        )
    )
    archive.add_pages(table(PAGE_SCHEMA, [(1, "http://a.test/", "true")]), CAPTURED_AT)
    with pytest.raises(Exception, match="payload damaged or missing"):
        archive.records().collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_warc_record(b"resource", b"text/plain", b"some text")[:-7]
    )
    with pytest.raises(Exception, match="damaged WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()
