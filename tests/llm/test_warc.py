"""Tests for WARC I/O and the content-addressed archive. All records are synthetic."""

import gzip
import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from gleanery.llm.archive import Archive
from gleanery.llm.queries import archived_pages
from gleanery.llm.warc import (
    build_warc_records,
    read_warc,
    serialize_record,
    write_warc,
)
from gleanery.operators.joins import BROADCAST_THRESHOLD_CONF
from tests.llm.tables import read
from tests.support import make_df, sort_rows, collect_sorted_rows, utc

HTTP = b"HTTP/1.1 200 OK\r\nx-odd:  spacing \r\n\r\n"


def record(warc_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        *fields,
        f"content-length:  {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_http_record(warc_type: str, body: bytes, digest_payload: bytes) -> bytes:
    digest = f"WARC-Payload-Digest: sha256:{hashlib.sha256(digest_payload).hexdigest()}"
    return record(warc_type, HTTP + body, "Content-Type: application/http", digest)


def test_pages_round_trip_as_response_or_revisit_records(spark, corpus_dir):
    pages = [
        (n, (html or "").encode())
        for n, html in read(corpus_dir, "pages", "page_id", "html")
    ]
    expected = []
    for page_id, payload in pages:
        first_id = min(n for n, other in pages if other == payload and n is not None)
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and page_id != first_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert collect_sorted_rows(
        archived_pages(spark, corpus_dir).drop("target_uri")
    ) == sort_rows(expected)


def test_write_warc_produces_standard_format(spark, tmp_path):
    pages = make_df(
        spark, "page_id bigint, url string, html string", [(7, "http://a/", "é")]
    )
    write_warc(build_warc_records(pages, utc(2025, 1, 2, 3)), str(tmp_path / "out"))
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    header, block = content.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-01-02T03:00:00Z")
    assert int(fields["Content-Length"]) == len(block)
    assert block.startswith(b"HTTP/1.1 200") and block.endswith("\r\n\r\né".encode())


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    records = make_df(spark, "head binary, body binary", [(b"a", b"1"), (b"b", b"2")])
    write_warc(records.coalesce(1), str(tmp_path / "out"))
    decompressor = zlib.decompressobj(wbits=31)
    assert (
        decompressor.decompress((tmp_path / "out/part-000000.warc.gz").read_bytes())
        == b"a1\r\n\r\n"
    )
    assert gzip.decompress(decompressor.unused_data) == b"b2\r\n\r\n"


def test_external_warc_files_round_trip_byte_for_byte(spark, settings, tmp_path):
    settings({BROADCAST_THRESHOLD_CONF: "0"})
    binary = bytes(range(256)) + b"\r\n\r\n\r\n"
    records = [
        record("warcinfo", b"software: test\r\n"),
        build_http_record("response", binary, binary),
        build_http_record("response", binary, binary),
        build_http_record("revisit", b"", binary),
        build_http_record("revisit", b"", b"stored elsewhere"),
        record("resource", binary, "WARC-Payload-Digest: sha1:NOTCHECKED"),
        record("request", b"GET / HTTP/1.1\r\n", "Content-Type: application/http"),
        record("metadata", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records))
    archive = Archive.create(
        read_warc(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    rebuilt = collect_sorted_rows(
        archive.records().select("file", "offset", serialize_record(), "payload")
    )
    assert [row[2] for row in rebuilt] == records * 2
    assert [row[3] for row in rebuilt[1:5]] == [binary, binary, binary, None]
    stored_payloads = [
        payload for _, payload in collect_sorted_rows(archive.payloads())
    ]
    assert sorted(stored_payloads) == sorted([b"", binary, b"software: test\r\n"])


# These files are intentionally corrupted.
@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (build_http_record("response", b"altered", b"original"), "wrong digest"),
        (record("resource", b"0123456789" * 3)[:-20], "cut off"),
        (record("resource", b"abc").replace(b"abc", b"abcde"), "wrong length"),
        (b"not a record", "no WARC record"),
    ],
)
def test_rejects_corrupt_files(spark, tmp_path, content, problem):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(Exception, match=problem):
        Archive.create(
            read_warc(spark, str(tmp_path / "in")), str(tmp_path / "archive")
        )


def test_detects_corrupt_stored_payload(spark, tmp_path):
    digest = [hashlib.sha256(b"original").digest()]
    header = {"file": ["f"], "offset": [0], "head": [b""], "holds_payload": [True]}
    pq.write_to_dataset(pa.table({"digest": digest, **header}), tmp_path / "headers")
    pq.write_to_dataset(
        pa.table({"digest": digest, "payload": [b"rotten"]}), tmp_path / "payloads"
    )
    with pytest.raises(Exception, match="damaged payload"):
        Archive(spark, str(tmp_path)).records().select(
            length(serialize_record())
        ).collect()
