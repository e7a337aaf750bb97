"""Flatten and publish country records."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from gleanery.functions.geometry import WORLD_BBOX
from gleanery.operators.runs import with_run_metadata
from gleanery.plans.dataset import Dataset, Manifest, RunSummary
from gleanery.sources.json_files import read_json, write_json
from gleanery.sources.parquet import Layout
from gleanery.sources.tables import RUN_TIME, SCHEMAS, load
from gleanery.workspace import new_scratch_dir

COUNTRIES = Manifest(
    dataset_id="countries",
    name="Countries and their population",
    fields="""extracted_at timestamp, year int, month int, country_code string,
        country_name string, official_name string, population bigint, area_km2 double,
        region string, subregion string, capital string, latitude double, longitude double""",
    keys=("country_code",),
    layout=Layout(folders=("year", "month"), descending="population"),
    coverage=WORLD_BBOX,
    description="Population, area, region and capital of every country and territory.",
    category="demographics",
    tags=("world", "population"),
)
# Default value for null strings.
UNKNOWN = "Unknown"


def sources_and_defaults() -> Mapping[str, tuple[Column, str | float]]:
    """Map each output column to its source expression and its default for nulls."""
    return {
        "country_name": (col("name.common"), UNKNOWN),
        "official_name": (col("name.official"), UNKNOWN),
        "population": (col("population"), 0),
        "area_km2": (col("area"), 0.0),
        "region": (col("region"), UNKNOWN),
        "subregion": (col("subregion"), UNKNOWN),
        "capital": (get("capital", 0), UNKNOWN),
        "latitude": (get("latlng", 0), 0.0),
        "longitude": (get("latlng", 1), 0.0),
    }


def filter_has_code(records: DataFrame) -> DataFrame:
    """Drop records with a null country code, which are never published."""
    return records.filter(col("cca3").isNotNull())


def flatten_countries(records: DataFrame) -> DataFrame:
    """Flatten records that have a country code and fill nulls, without deduplicating."""
    coalesced_columns = [
        coalesce(source, lit(default)).alias(name)
        for name, (source, default) in sources_and_defaults().items()
    ]
    return filter_has_code(records).select(
        col("cca3").alias("country_code"), *coalesced_columns
    )


def extract_countries(records: DataFrame, run_time: datetime) -> DataFrame:
    """Flatten country records and add run metadata for `run_time`."""
    return with_run_metadata(flatten_countries(records), run_time)


def publish_countries(
    dataset: Dataset, json_path: str, run_time: datetime
) -> RunSummary:
    """Overwrite the dataset with the records in the JSON files at `json_path`."""
    records = read_json(dataset.spark, json_path, SCHEMAS["country_feed"])
    return dataset.publish(extract_countries(records, run_time), run_time)


def countries_extract_publish(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Land the country feed as JSON files, publish from them, and return the published table."""
    landing_dir = new_scratch_dir(spark, "country_feed")
    write_json(load(spark, data_dir, "country_feed"), landing_dir, compressed=True)
    dataset = Dataset(spark, COUNTRIES, output_root)
    return dataset.table.read(
        publish_countries(dataset, landing_dir, run_time).snapshot_id
    )
