"""A content-addressed archive of WARC records.

    payloads/   deduplicated payloads, keyed by SHA-256
    headers/    each record's raw header, source file, byte offset and payload digest

Joining the two tables reconstructs the original records byte for byte. Digests are verified on
write against each record's declared digest, and again on read against the stored bytes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)

from gleanery.llm.frames import materialize
from gleanery.llm.warc import extract_header_field
from gleanery.operators.joins import BatchKeys, salted_lookup
from gleanery.sources.files import join_path
from gleanery.workspace import materialize_as_parquet

_LOCATION_COLUMNS = ["file", "offset"]


def _sha256(column: str) -> Column:
    return unhex(sha2(column, 256))


def _raise_record_error(reason: str) -> Column:
    return raise_error(
        format_string(f"the record at byte %d of %s {reason}", *_LOCATION_COLUMNS[::-1])
    )


def _with_payload_digest(records: DataFrame) -> DataFrame:
    """Add the `digest` of each record's full payload and a `holds_payload` flag.

    A revisit record only references its payload. If it uses a weaker hash than SHA-256, it is
    treated as containing its own empty payload.
    """
    declared_hex = regexp_extract(
        extract_header_field("WARC-Payload-Digest"), r"(?i)^sha-?256:(\w{64})$", 1
    )
    declared = col("declared")
    actual = col("actual")
    with_digests = records.select(
        *_LOCATION_COLUMNS, "head", coalesce("body", lit(b"")).alias("body")
    ).withColumns(
        {"declared": unhex(nullif(declared_hex, lit(""))), "actual": _sha256("body")}
    )
    holds_payload = (
        declared.isNull()
        | (declared == actual)
        | extract_header_field("WARC-Truncated").isNotNull()
    )
    is_revisit = (length("body") == 0) & (
        lower(extract_header_field("WARC-Type")) == "revisit"
    )
    digest = (
        when(holds_payload, actual)
        .when(is_revisit, declared)
        .otherwise(_raise_record_error("has a wrong digest"))
    )
    return with_digests.withColumns({"digest": digest, "holds_payload": holds_payload})


@dataclass(frozen=True)
class Archive:
    """A WARC archive stored at a location accessible to all executors."""

    spark: SparkSession
    location: str

    @classmethod
    def create(cls, records: DataFrame, location: str) -> "Archive":
        """Write the output of `read_warc` to a new archive at `location`.

        The job fails if a record's payload does not match its declared SHA-256. The records are
        read twice, and payloads are deduplicated by digest alone.
        """
        with_digest = _with_payload_digest(records)
        headers = with_digest.select(
            *_LOCATION_COLUMNS, "head", "digest", "holds_payload"
        )
        payload_locations = (
            materialize(headers, join_path(location, "headers"))
            .filter("holds_payload")
            .drop("head")
        )
        record_key = struct(*_LOCATION_COLUMNS)
        digest_stats = payload_locations.groupBy("digest").agg(
            F.min(record_key).alias("first"), count("*").alias("n")
        )
        repeated = salted_lookup(
            payload_locations, digest_stats.filter("n > 1"), ["digest"], "inner"
        )
        duplicate_keys = materialize_as_parquet(
            repeated.filter(record_key != col("first")).select(*_LOCATION_COLUMNS)
        )
        deduplicated = BatchKeys(duplicate_keys, _LOCATION_COLUMNS).unmatched(
            with_digest.filter("holds_payload")
        )
        payloads = deduplicated.select("digest", col("body").alias("payload"))
        materialize(payloads, join_path(location, "payloads"))
        return cls(records.sparkSession, location)

    def headers(self) -> DataFrame:
        """Return one row per record, without its payload."""
        return self.spark.read.parquet(join_path(self.location, "headers"))

    def payloads(self) -> DataFrame:
        """Return one row of `digest` and `payload` per distinct payload."""
        return self.spark.read.parquet(join_path(self.location, "payloads"))

    def records(self) -> DataFrame:
        """Reconstruct the original records, including revisits, with their verified full `payload`.

        `payload` is null for a revisit that references content outside the archive. The job fails
        if a stored payload is missing or no longer matches its digest.
        """
        joined = salted_lookup(self.headers(), self.payloads(), ["digest"], "left")
        is_valid = coalesce(_sha256("payload") == col("digest"), ~col("holds_payload"))
        verified_payload = when(is_valid, col("payload")).otherwise(
            _raise_record_error("has a damaged payload")
        )
        body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
        return joined.withColumn("payload", verified_payload).select(
            *_LOCATION_COLUMNS, "head", body.alias("body"), "payload"
        )
