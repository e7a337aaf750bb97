"""Read source JSON from files or URLs, and write JSON output such as the published registry."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from gleanery.operators.answers import HTTP_OK
from gleanery.sources.web import FetchPolicy, HttpSource, Source, fetch_once
from gleanery.workspace import checkpointed, materialize_and_count, new_scratch_dir

# Spark's default format only has millisecond precision.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Gzip files are not splittable, so cap the records per file to keep reads parallel.
_RECORDS_PER_GZIP_FILE = 100_000


class SourceUnavailable(RuntimeError):
    """Raised when a source returns no usable response to a request that the run requires."""


def write_json(df: DataFrame, location: str, *, compressed: bool = False) -> None:
    """Write `df` to a new directory as JSON Lines, preserving nested fields.

    Args:
        compressed: write `*.json.gz` files, which `read_json` reads transparently. Field names
            repeat in every record, so feeds compress well.
    """
    writer = df.write.options(timestampFormat=_TIMESTAMP_FORMAT, timeZone="UTC")
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=_RECORDS_PER_GZIP_FILE
        )
    writer.json(str(location))


def write_documents(df: DataFrame, document: Column, location: str) -> None:
    """Write valid JSON strings to a new directory, one per line so large files are splittable."""
    # In valid JSON, raw line breaks only occur between tokens, so spaces can safely replace them.
    df.select(translate(document, "\r\n", "  ")).write.text(str(location))


def read_json(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    *,
    whole_files: bool = False,
) -> DataFrame:
    """Read JSON files into one row per record, or per element of a top-level array.

    Malformed input fails the job instead of producing rows of nulls.

    Args:
        schema: the nested schema; inferred from all files if omitted.
        whole_files: parse each file as one multiline document instead of as JSON Lines.
    """
    reader = spark.read.options(mode="FAILFAST", multiLine=whole_files)
    return (reader if schema is None else reader.schema(schema)).json(str(location))


def _prune_schema(data_type: DataType, field_names: Collection[str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, field_names))
    if isinstance(data_type, StructType):
        selected_fields = [field for field in data_type if field.name in field_names]
        return StructType(
            [
                StructField(f.name, _prune_schema(f.dataType, field_names))
                for f in selected_fields
            ]
        )
    return data_type


def infer_nested_schema(
    spark: SparkSession, location: str, field_names: Collection[str]
) -> StructType:
    """Infer a schema from all JSON files and prune it to `field_names` at every nesting level.

    Primitives are read as strings. Otherwise a single fractional ID would widen the whole column
    to double, and large IDs would lose precision.
    """
    # JSON keys are case-sensitive. A case-insensitive session rejects files with `name` and `Name`.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    return _prune_schema(
        case_sensitive_spark.read.json(str(location), primitivesAsString=True).schema,
        field_names,
    )


def read_json_response(
    spark: SparkSession,
    source: Source,
    schema: StructType | str | None = None,
    policy: FetchPolicy = FetchPolicy(tries=3),
) -> DataFrame:
    """Read the records of a single JSON response, materializing it to avoid refetching."""
    is_success = (col("status") == HTTP_OK) & col("body").isNotNull()
    response_df, success_count = materialize_and_count(
        checkpointed, fetch_once(spark, source, policy=policy), is_success
    )
    if not success_count:
        (status,) = response_df.select("status").first()
        raise SourceUnavailable(
            f"no records from {source}: {status or 'it could not be reached'}"
        )
    scratch_dir = new_scratch_dir(spark, "answer")
    write_documents(response_df, col("body"), scratch_dir)
    return read_json(spark, scratch_dir, schema)


def is_url(location: str) -> bool:
    """Return whether `location` is an HTTP(S) URL rather than a file system path."""
    return location.startswith(("http://", "https://"))


def read_records(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read records from a URL, `*.parquet` or multiline `*.json`, defaulting to JSON Lines."""
    if is_url(location):
        return read_json_response(spark, HttpSource(location), schema)
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.load(location, "parquet", schema)
    return read_json(spark, location, schema, whole_files=location.endswith(".json"))


def extract_path_as_string(df: DataFrame, *path: str | int) -> Column:
    """Extract the value at a path of field names and array indexes as a string, whatever its type.

    Returns null for a field missing from every document. A field whose type varies between
    documents is inferred as a JSON string, so the remaining path is resolved within that string.
    """
    value, data_type = None, df.schema
    for depth, segment in enumerate(path):
        if isinstance(data_type, StructType) and segment in data_type.names:
            value = col(f"`{segment}`") if value is None else value[segment]
            data_type = data_type[segment].dataType
        elif isinstance(data_type, ArrayType) and isinstance(segment, int):
            value = get(value, segment)
            data_type = data_type.elementType
        elif isinstance(data_type, StringType):
            remaining_path = "".join(
                f"[{s}]" if isinstance(s, int) else f".{s}" for s in path[depth:]
            )
            return try_variant_get(
                try_parse_json(value), f"${remaining_path}", "string"
            )
        else:
            return lit(None).cast("string")
    return (
        to_json(value)
        if isinstance(data_type, StructType | ArrayType)
        else value.cast("string")
    )
