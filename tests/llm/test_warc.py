"""Round-trip tests for the content-addressed WARC archive, using synthetic pages and records."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import concat, lit

from framewise.llm import queries, warc
from framewise.llm.tables import CORPUS_SCHEMAS
from framewise.llm.warc import Archive, header_field
from framewise.llm.warc_files import read_warc_files, write_warc_files
from tests.building import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpus import prose, with_conflicting_columns

ADVERSARIAL_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:crawl:0:page:1>\r\n\r\n\0"
)
PAGES = [
    (1, "http://a.example/", ADVERSARIAL_PAYLOAD),
    (7, "http://a.example/x y\r\nWARC-Type: revisit", ADVERSARIAL_PAYLOAD),
    (-3, None, ADVERSARIAL_PAYLOAD),
    (None, "http://b.example/", ADVERSARIAL_PAYLOAD),
    (4, "", None),
    (5, "http://c.example/", ""),
    *[(6, "http://d.example/", prose(200_000, "long"))] * 2,
]


def pages(spark, rows):
    return with_conflicting_columns(frame(spark, rows, CORPUS_SCHEMAS["pages"]))


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    pages(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for (page_id, _, text), refers_to in zip(
        PAGES, [7, None, 7, None, 5, None, None, None]
    ):
        payload = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        expected.append((page_id, len(payload), digest, record_type, refers_to))
    assert_rows_equal(queries.warc_archive(spark, str(tmp_path)), expected)


def test_record_matches_expected_bytes_and_small_payloads_are_never_revisits(spark):
    rows = [(1, "http://a.example/", "hi"), (2, "http://a.example/", "hi")]
    archive = Archive.of_pages(
        pages(spark, rows), 3, datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    )
    assert min(row.record for row in archive.records().collect()) == (
        b"WARC/1.1\r\nWARC-Type: response\r\n"
        b"WARC-Record-ID: <urn:crawl:20240506070809:page:1>\r\n"
        b"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://a.example/\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\n"
        b"Content-Type: application/http; msgtype=response\r\nContent-Length: 80\r\n\r\n"
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
        b"hi\r\n\r\n" % base64.b32encode(hashlib.sha1(b"hi").digest())
    )
    assert archive.payloads.count() == 1


def test_external_records_round_trip_through_files_and_archive(spark, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n"
    http_headers = b"content-type:  Application/HTTP\r\nX-Odd: \xff"
    records = [
        record(b"WARC-Type: warcinfo", b""),
        record(http_headers, b"HTTP/1.0 200 OK\r\nDate: Monday\r\n\r\n" + image),
        record(http_headers, b"HTTP/1.0 200 OK\r\nDate: Fr\xe9day\r\n\r\n" + image),
        record(http_headers, b"HTTP/1.0 304 No blank line follows"),
        *[record(b"WARC-Type: resource", image)] * 2,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[3:])))
    Archive.of_records(read_warc_files(spark, str(tmp_path / "in"))).write(
        str(tmp_path / "store")
    )

    archive = Archive.read(spark, str(tmp_path / "store"))
    assert_rows_equal(archive.payloads.select("payload"), [(b"",), (image,)])
    page_records = Archive.of_pages(pages(spark, PAGES[:6])).records()
    write_warc_files(
        archive.records().union(page_records), str(tmp_path / "out"), n_files=2
    )
    restored = read_warc_files(spark, str(tmp_path / "out"))
    assert_rows_equal(
        restored,
        [(record,) for record in records] + page_records.select("record").collect(),
    )
    assert (
        restored.filter(header_field("record", "warc-type") == "revisit").count() == 3
    )


def test_detects_corrupt_or_missing_payloads_and_hash_collisions(
    spark, tmp_path, monkeypatch
):
    archive = Archive.of_pages(pages(spark, PAGES[:5]))
    corrupted_df = archive.payloads.withColumn("payload", concat("payload", lit(b"!")))
    for error_prefix, payloads in (
        ("Damaged", corrupted_df),
        ("Missing", archive.payloads.limit(1)),
    ):
        with pytest.raises(Exception, match=f"{error_prefix} payload"):
            Archive(archive.heads, payloads).records().collect()
    monkeypatch.setattr(warc, "_address", lambda _: lit(b"always the same"))
    with pytest.raises(ValueError, match="same address"):
        Archive.of_pages(pages(spark, PAGES[:5])).write(str(tmp_path))
