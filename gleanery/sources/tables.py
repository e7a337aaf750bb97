"""Input tables for the built-in queries, each stored as `<name>.parquet` in one directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.files import join_path

# Default run timestamp for the built-in queries.
RUN_TIME = datetime(2025, 11, 1, 2, tzinfo=UTC)

_CLIMATE_SCHEMA = """extracted_at timestamp, station_id string, country string, date date,
    temperature_c double, precipitation_mm double"""
_FETCH_ATTEMPT_SCHEMA = """tl_long double, tl_lat double, br_long double, br_lat double, fetched_at timestamp,
    status int, body string"""

SCHEMAS = {
    "station_readings": """reading_id bigint, extracted_at timestamp, station_id string,
        station_name string, country string, date date, temperature string,
        precipitation_mm double, status_code int""",
    "climate_archive": _CLIMATE_SCHEMA,
    "climate_revisions": _CLIMATE_SCHEMA,
    "coverage_boxes": """country string, min_lat double, max_lat double, min_lon double,
        max_lon double""",
    "area_responses": f"response_id bigint, country string, {_FETCH_ATTEMPT_SCHEMA}",
    "tile_responses": f"response_id bigint, country string, area_name string, {_FETCH_ATTEMPT_SCHEMA}",
    "listing_history": """extracted_at timestamp, year int, month int, country string, id bigint,
        name string, name_ar string, latitude double, longitude double, geometry string,
        area_name string, developer_name string, min_price double, max_price double,
        currency string, status string""",
    "country_feed": """cca3 string, name struct<common:string, official:string>,
        population bigint, area double, region string, subregion string, capital array<string>,
        latlng array<double>""",
    "dataset_registry": """id string, name string, category string, description string,
        tags array<string>, geography array<string>,
        maintainers array<struct<handle:string, email:string>>,
        schedule struct<frequency:string, day:int, time:string, timezone:string>,
        metrics struct<records:bigint, file_size_mb:bigint, downloads:bigint>,
        expected_records bigint, expected_file_size_mb bigint, freshness_hours int,
        retention_snapshots int, created date""",
    "snapshot_log": """snapshot_id bigint, dataset_id string, created_at timestamp,
        parent_snapshot_id bigint, operation string""",
    "data_files": """file_path string, dataset_id string, added_snapshot_id bigint,
        removed_snapshot_id bigint, record_count bigint, size_bytes bigint""",
    "version_requests": """request_id bigint, requested_at timestamp, dataset_ref string,
        snapshot_id bigint, as_of timestamp""",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
