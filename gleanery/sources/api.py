"""API request configuration for declarative datasets, and record extraction from responses."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_values,
    to_json,
)
from pyspark.sql.types import StructType

from gleanery.functions.documents import get_field, variant_to_map
from gleanery.operators.answers import HTTP_OK, parse_response_body
from gleanery.sources.json_files import SourceUnavailable, read_json, write_documents
from gleanery.sources.web import FetchPolicy, Source, fetch
from gleanery.workspace import checkpointed, materialize_and_count, new_scratch_dir


@dataclass(frozen=True)
class RequestConfig:
    """Request, pagination and response parsing settings for a source.

    Attributes:
        headers, params: sent with every request.
        pages: the number of pages to request, numbered in `page_param` starting at `first_page`.
        rate_limit: the maximum requests per second across all pages.
        records_path: the dotted path to the array or object whose elements or values are the
            records. If omitted, the document itself must be an array.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    params: Mapping[str, str] = field(default_factory=dict)
    page_param: str | None = None
    first_page: int = 1
    pages: int = 1
    rate_limit: float | None = None
    tries: int = 3
    records_path: str | None = None

    def __post_init__(self):
        if self.pages > 1 and not self.page_param:
            raise ValueError("several pages need a page_param")

    def send(self, spark: SparkSession, source: Source) -> DataFrame:
        """Return one response row per request. Persist it, as every action resends the requests."""
        pages_df = spark.range(self.first_page, self.first_page + self.pages).toDF(
            "response_id"
        )
        params = {name: lit(value) for name, value in self.params.items()}
        params |= {self.page_param: col("response_id")} if self.page_param else {}
        headers = {**FetchPolicy().headers, **self.headers}
        return fetch(
            pages_df,
            source,
            params,
            FetchPolicy(headers, self.rate_limit, tries=self.tries),
        )


def extract_response_records(
    responses_df: DataFrame, records_path: str | None, schema: str | None = None
) -> DataFrame:
    """Extract the records at `records_path` from stored responses, inferring `schema` if omitted.

    Raises `SourceUnavailable` if any response failed or has no record collection at that
    path, since the published table would otherwise be silently incomplete.
    """
    container = (
        get_field(col("document"), records_path) if records_path else col("document")
    )
    records_array = container.try_cast("array<variant>")
    if records_path:
        records_array = coalesce(records_array, map_values(variant_to_map(container)))
    parsed_df = parse_response_body(responses_df, "variant")
    extracted_df = parsed_df.select(
        "response_id", "status", records_array.alias("found")
    )
    extracted_df, invalid_count = materialize_and_count(
        checkpointed, extracted_df, isnull("found")
    )
    if invalid_count:
        response_id, status, _ = extracted_df.filter("found IS NULL").first()
        raise SourceUnavailable(
            f"{invalid_count} answers hold no records; {response_id} has status {status}"
        )
    records_df = extracted_df.select(explode("found").alias("record"))
    if schema:
        return records_df.select(col("record").cast(StructType.fromDDL(schema))).select(
            "record.*"
        )
    scratch_dir = new_scratch_dir(responses_df.sparkSession, "records")
    write_documents(records_df, to_json("record"), scratch_dir)
    return read_json(responses_df.sparkSession, scratch_dir)


def extract_file_records(
    spark: SparkSession, location: str, records_path: str, schema: str | None = None
) -> DataFrame:
    """Apply `extract_response_records` to JSON files that each contain one nested document."""
    files_df = spark.read.text(location, wholetext=True)
    responses_df = files_df.select("_metadata.file_name", lit(HTTP_OK), "value")
    return extract_response_records(
        responses_df.toDF("response_id", "status", "body"), records_path, schema
    )
