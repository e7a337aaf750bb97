"""Build, write and read WARC records (ISO 28500) as DataFrame rows.

A record is a row of `head` and `body`. The head is every byte before the payload: the WARC header
and, where the block is an HTTP message, the HTTP header. The body is the part of the payload stored
in the record. Concatenating head, body and `RECORD_END` reproduces the record byte for byte.
"""

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    sha2,
    substring_index,
    unhex,
)

from gleanery.operators.joins import BatchKeys, salted_lookup
from gleanery.sources.arrow_files import ArrowFiles
from gleanery.sources.files import Folder
from gleanery.workspace import materialize_as_parquet

RECORD_END = "\r\n\r\n"
# Smaller payloads are cheaper to store again than to reference with a revisit record.
MIN_REVISIT_BYTES = 100

_RECORD_END_BYTES = RECORD_END.encode()
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN_PREFIX = "urn:gleanery:page:"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:\s*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:\s*application/http", re.IGNORECASE
)
_GZIP_LEVEL = 4
_BATCH_BYTES = 8 * 2**20


def extract_header_field(name: str) -> Column:
    """Return a WARC header field from `head`, or null. The name is case-insensitive."""
    header = make_valid_utf8(substring_index(col("head").cast("string"), RECORD_END, 1))
    value = regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def extract_page_id(field: str) -> Column:
    """Return the page id in a header field, if it holds a record id from `build_warc_records`."""
    return regexp_extract(
        extract_header_field(field), rf"^<{_PAGE_URN_PREFIX}(-?\d+)>$", 1
    ).try_cast("bigint")


def serialize_record() -> Column:
    """Return the bytes of a complete record in WARC file format."""
    return concat("head", "body", lit(_RECORD_END_BYTES))


def _build_record_header(
    kind: str, date: datetime, body_bytes: Column, **extra_fields: Column
) -> Column:
    http_header = concat(lit(_HTTP_HEADER), "size", lit(RECORD_END))
    target_uri = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": lit(kind),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(target_uri, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), lower(F.hex("digest"))),
        **{name.replace("_", "-"): value for name, value in extra_fields.items()},
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header) + body_bytes,
    }
    lines = [concat(lit(f"\r\n{name}: "), value) for name, value in fields.items()]
    return (
        concat(lit("WARC/1.1"), *lines, lit(RECORD_END), http_header)
        .cast("binary")
        .alias("head")
    )


def _build_record_id(id_column: str) -> Column:
    suffix = coalesce(col(id_column).cast("string"), concat(lit("x"), F.hex("digest")))
    return concat(lit(f"<{_PAGE_URN_PREFIX}"), suffix, lit(">"))


def build_warc_records(
    pages: DataFrame, date: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one record per row of `page_id`, `url` and `html`, with the UTF-8 HTML as payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record, and the others become revisit records that refer to it. Duplicates are found
    by digest, without shuffling payloads. Null html is treated as empty, a null URL becomes
    `about:blank`, and a null id sorts last. Duplicate rows produce duplicate records. Other
    columns are ignored.
    """
    body = coalesce("html", lit("")).cast("binary").alias("body")
    hashed = pages.select("page_id", "url", body).withColumns(
        {"digest": unhex(sha2("body", 256)), "size": octet_length("body")}
    )
    candidates = materialize_as_parquet(
        hashed.filter(col("size") >= min_revisit_bytes).drop("body")
    )
    originals = candidates.groupBy("digest").agg(
        F.min("page_id").alias("first"), count("*").alias("n")
    )
    duplicates = salted_lookup(
        candidates, originals.filter("n > 1").drop("n"), ["digest"], "inner"
    )
    revisits = materialize_as_parquet(
        duplicates.filter(~col("page_id").eqNullSafe(col("first")))
    )

    id_columns = {"record_id": _build_record_id("page_id")}
    revisit_keys = BatchKeys(revisits.withColumns(id_columns), ["record_id", "digest"])
    responses = revisit_keys.unmatched(hashed.withColumns(id_columns))
    revisit_fields = {
        "WARC_Refers_To": _build_record_id("first"),
        "WARC_Profile": lit(_REVISIT_PROFILE),
    }
    return responses.select(
        _build_record_header("response", date, col("size")), "body"
    ).unionByName(
        revisits.select(
            _build_record_header("revisit", date, lit(0), **revisit_fields),
            lit(b"").alias("body"),
        )
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records to a new folder, one `*.warc.gz` per task.

    Each record is a separate gzip member, as archive indexing and replay tools expect.
    """
    folder = Folder(records.sparkSession, path)
    arrow_files = ArrowFiles.of(records.sparkSession)
    if folder.exists():
        raise FileExistsError(path)
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        with arrow_files.task_file(uri, "warc.gz") as file:
            for batch in chain([first_batch], batches):
                for record in batch.column(0).to_pylist():
                    file.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
                yield pa.record_batch({"records": [len(batch)]})

    counts = records.select(serialize_record().alias("record")).mapInArrow(
        write_partition, "records bigint"
    )
    counts.write.format("noop").mode("append").save()
    folder.create("_SUCCESS")


def _parse_records(
    path: str, chunks: Iterator[bytes]
) -> Iterator[tuple[str, int, bytes, bytes]]:
    """Yield (path, offset, head, body) for each record of a file that was split on blank lines."""
    buffer, offset, block_end = bytearray(), 0, None
    for chunk in chunks:
        buffer += chunk + _RECORD_END_BYTES
        if block_end is not None and len(buffer) >= block_end + len(_RECORD_END_BYTES):
            if not buffer.startswith(_RECORD_END_BYTES, block_end):
                raise ValueError(
                    f"the record at byte {offset} of {path} has a wrong length"
                )
            body_start = buffer.index(_RECORD_END_BYTES) + len(_RECORD_END_BYTES)
            if _HTTP_CONTENT_TYPE_PATTERN.search(buffer, 0, body_start):
                body_start = min(
                    buffer.index(_RECORD_END_BYTES, body_start)
                    + len(_RECORD_END_BYTES),
                    block_end,
                )
            yield path, offset, bytes(buffer[:body_start]), bytes(
                buffer[body_start:block_end]
            )
            del buffer[: block_end + len(_RECORD_END_BYTES)]
            offset = offset + block_end + len(_RECORD_END_BYTES)
            block_end = None
        if block_end is None and buffer.strip(b"\r\n"):
            block_start = buffer.index(_RECORD_END_BYTES) + len(_RECORD_END_BYTES)
            length_match = _CONTENT_LENGTH_PATTERN.search(buffer, 0, block_start)
            if not (length_match and buffer.startswith(b"WARC/")):
                raise ValueError(f"no WARC record begins at byte {offset} of {path}")
            block_end = block_start + int(length_match[1])
    if block_end is not None:
        raise ValueError(f"the record at byte {offset} of {path} is cut off")


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for path, file_rows in groupby(rows, itemgetter(0)):
        records = _parse_records(
            path,
            (chunk for _, data in file_rows for chunk in data.split(_RECORD_END_BYTES)),
        )
        for _, batch_records in groupby(
            records, lambda record: record[1] // _BATCH_BYTES
        ):
            yield pa.record_batch(
                [*map(list, zip(*batch_records))], ["file", "offset", "head", "body"]
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder recursively into rows of `file`, uncompressed `offset`, `head` and `body`.

    Files named `*.gz`, with one or more gzip members, are streamed record by record. Other files
    are treated as uncompressed and read whole. A corrupt file fails the job with the byte offset.
    """
    is_compressed = col("_metadata.file_name").endswith(".gz")
    read_options = {"paths": path, "recursiveFileLookup": True}
    file_path = col("_metadata.file_path")
    compressed = spark.read.text(**read_options, lineSep=RECORD_END).filter(
        is_compressed
    )
    uncompressed = spark.read.text(**read_options, wholetext=True).filter(
        ~is_compressed
    )
    inputs = [
        df.select(file_path, col("value").cast("binary"))
        for df in (compressed, uncompressed)
    ]
    schema = "file string, offset bigint, head binary, body binary"
    return inputs[0].union(inputs[1]).mapInArrow(_parse_warc_files, schema)
