"""Parse, deduplicate and validate the raw weather feed."""

import dataclasses
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, first, lit, when

from gleanery.functions.numbers import finite_number
from gleanery.functions.rows import all_not_null
from gleanery.operators.answers import HTTP_OK
from gleanery.operators.dedupe import deduplicate_by_key
from gleanery.plans.dataset import Dataset, Manifest
from gleanery.sources.parquet import Layout, hash_bucket_sql
from gleanery.sources.placement import deduplicate_and_partition
from gleanery.sources.tables import SCHEMAS, load, get_table_path

STATION_DAY_KEY = ("station_id", "date")
# Default watermark for a table or station that has no dated rows yet.
INITIAL_WATERMARK = date(2020, 1, 1)
PUBLISHED = "published"

CLIMATE = Manifest(
    dataset_id="climate",
    name="Daily weather readings",
    fields=SCHEMAS["climate_archive"],
    keys=STATION_DAY_KEY,
    layout=Layout(
        folders=("year", "bucket"),
        derived={"year": "year(date)", "bucket": hash_bucket_sql("station_id", 16)},
    ),
    description="Temperature and precipitation per weather station and day.",
    category="climate",
    tags=("weather", "temperature"),
)
# Manifest for a full extraction: the same table plus a station name column.
NAMED_CLIMATE = dataclasses.replace(
    CLIMATE, fields=f"{CLIMATE.fields}, station_name string"
)


def _filter_successful(feed: DataFrame) -> DataFrame:
    return feed.filter(col("status_code") == HTTP_OK)


def parse_readings(feed: DataFrame) -> DataFrame:
    """Keep successful readings, parse `temperature_c` (null if invalid) and fill null station names."""
    return _filter_successful(feed).withColumns(
        {
            "temperature_c": finite_number(col("temperature")),
            "station_name": coalesce("station_name", lit("Unknown")),
        }
    )


def latest_first_order() -> list[Column]:
    """Return the deduplication order: latest extraction first, with ties broken by highest id."""
    return [desc("extracted_at"), desc("reading_id")]


def get_latest_readings(
    readings: DataFrame,
    keys: Sequence[str] = STATION_DAY_KEY,
    layout: Layout | None = None,
) -> DataFrame:
    """Return the latest reading for each key, partitioned by `layout` if one is given."""
    if layout:
        return deduplicate_and_partition(readings, keys, latest_first_order(), layout)
    return deduplicate_by_key(readings, keys, latest_first_order())


def clean_readings(
    feed: DataFrame, keys: Sequence[str] = CLIMATE.keys, layout: Layout | None = None
) -> DataFrame:
    """Parse and return the latest successful reading for each key.

    Null is treated as a regular key value. If `layout` is given, the result is partitioned by it.
    """
    if layout:
        # Partitioning scans the feed more than once, so defer temperature parsing until after it.
        return parse_readings(
            get_latest_readings(_filter_successful(feed), keys, layout)
        )
    return get_latest_readings(parse_readings(feed), keys)


def validate_readings(feed: DataFrame) -> DataFrame:
    """Deduplicate by reading id, preserving values, and add a `deliveries` count and a `verdict`.

    The verdict is the first match among `failed_status`, `missing_key`, `bad_temperature`,
    `superseded` (a later valid reading has the same station and day) and `published`.
    """
    temperature = col("temperature")
    rejection_reason = (
        when(~col("status_code").eqNullSafe(HTTP_OK), "failed_status")
        .when(~all_not_null(STATION_DAY_KEY), "missing_key")
        .when(
            temperature.isNotNull() & finite_number(temperature).isNull(),
            "bad_temperature",
        )
    )
    latest_valid = get_latest_readings(feed.filter(rejection_reason.isNull())).select(
        "reading_id", lit(PUBLISHED).alias("verdict")
    )
    # Rows sharing an id are duplicates. Grouping by id alone lets the join reuse the partitioning.
    value_aggs = [
        first(name).alias(name) for name in feed.columns if name != "reading_id"
    ]
    readings = feed.groupBy("reading_id").agg(
        *value_aggs, count("*").alias("deliveries")
    )
    verdict = coalesce(rejection_reason, "verdict", lit("superseded"))
    return readings.join(latest_valid, "reading_id", "left").withColumn(
        "verdict", verdict
    )


def get_or_create_climate_dataset(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> Dataset:
    """Return the climate dataset under `output_root`, using the archive as version 1 if it is new."""
    dataset = Dataset(spark, CLIMATE, output_root)
    if not dataset.table.last_id():
        dataset.table.adopt(get_table_path(data_dir, "climate_archive"))
    return dataset


def readings_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the feed. Corrections have their own ids and are retained."""
    return load(spark, data_dir, "station_readings").distinct()
