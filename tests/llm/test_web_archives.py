from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import collect_multiset, collect_sorted
from trackweave.llm import queries
from trackweave.llm.content_archive import ContentArchive, list_captures
from trackweave.llm.warc import read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2025-01-01T00:00:00Z"


def make_warc_record(content_type: str, block: bytes) -> bytes:
    """Build a synthetic WARC record with the header formatting of a third-party writer."""
    header = f"WARC/1.0\r\ncontent-type:{content_type}\r\nX-Note:  é \r\nCONTENT-LENGTH: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    return list(filter(None, members))


def test_round_trip_query_returns_every_page(spark, corpus_dir):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    response_id_by_html = {page["html"] or "": page["page_id"] for page in pages}
    for page, row in zip(
        pages, collect_sorted(queries.warc_round_trip(spark, corpus_dir)), strict=True
    ):
        payload = (page["html"] or "").encode()
        response_id = response_id_by_html[page["html"] or ""]
        assert row == {
            "page_id": page["page_id"],
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if response_id == page["page_id"] else "revisit",
            "refers_to": None if response_id == page["page_id"] else response_id,
            "url": page["url"] or "about:blank",
            "digest_matches": True,
        }


def test_round_trip_handles_small_duplicate_and_malicious_pages(spark, tmp_path):
    nested_warc = make_warc_record("text/plain", b"inner").decode()
    url = "http://a.example/\r\nWARC-Type: x"
    rows = [
        (1, url, "ab"),
        (2, url, "ab"),
        (None, url, nested_warc),
        (3, url, nested_warc),
        (3, url, nested_warc),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "id": lit(2)}
    )
    archive = ContentArchive(spark, f"{tmp_path}/archive")
    archive.store_pages(pages, lit(DATE), min_revisit_bytes=3)
    write_warc(archive.records(), f"{tmp_path}/files")
    captures = list_captures(read_warc(spark, f"{tmp_path}/files"))
    assert archive.payloads().count() == 2
    assert collect_multiset(captures.select("page_id", "refers_to")) == Counter(
        [(1, None), (2, None), (None, 3), (3, 3), (3, None)]
    )
    escaped_url = url.replace("\r\n", "%0D%0A")
    assert collect_multiset(captures.select("url", "digest_matches")) == {
        (escaped_url, True): 5
    }


def test_third_party_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\n"
    records = [
        make_warc_record("application/warc-fields", b"software: test\r\n"),
        make_warc_record(
            "application/http", b"HTTP/1.0 200 OK\r\nDate: 1\r\n\r\n" + body
        ),
        make_warc_record("application/http", b"HTTP/1.0 200 OK\nDate: 2\n\n" + body),
        make_warc_record("text/plain", b""),
    ]
    large_record = make_warc_record("text/plain", b"x" * (17 << 20))
    (input_dir := tmp_path / "given").mkdir()
    (input_dir / "plain.warc").write_bytes(b"".join(records))
    (input_dir / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [large_record, *records]))
    )
    archive = ContentArchive(spark, f"{tmp_path}/archive")
    archive.store_records(read_warc(spark, str(input_dir)))
    assert archive.payloads().count() == 4
    write_warc(archive.records(), f"{tmp_path}/files")
    output_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "files").glob("*.warc.gz")
    )
    assert Counter(split_gzip_members(output_bytes)) == Counter(
        [large_record, *records, *records]
    )


def test_raises_on_truncated_file_or_corrupt_payload(spark, tmp_path, monkeypatch):
    # Both the truncation and the payload corruption are simulated.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("text/plain", b"some text")[:-6]
    )
    with pytest.raises(Exception, match="cut.warc is not a sound WARC file"):
        read_warc(spark, f"{tmp_path}/cut.warc").collect()
    archive = ContentArchive(spark, f"{tmp_path}/archive")
    archive.store_pages(
        spark.createDataFrame([(1, "u", "text")], PAGES_SCHEMA), lit(DATE)
    )
    corrupt_payloads = archive.payloads().withColumn("payload", lit(b"test"))
    monkeypatch.setattr(archive, "payloads", lambda: corrupt_payloads)
    with pytest.raises(Exception, match="lost or changed payload"):
        archive.records().collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, tmp_path).collect() == []
