"""Listing exports: partitioned Parquet, GeoParquet and a downstream replica."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from gleanery.listings.records import LISTINGS, extract_listings
from gleanery.operators.columns import sort_descending_skew_safe
from gleanery.operators.runs import build_change_feed
from gleanery.plans.dataset import Dataset
from gleanery.plans.reader import export_geoparquet
from gleanery.plans.refresh import get_high_water_mark
from gleanery.plans.replica import open_replica_table, sync_replica
from gleanery.sources.exports import new_export
from gleanery.sources.geoparquet import (
    BBOX,
    with_wkb_geometry,
    wkb_type,
    write_geoparquet,
)
from gleanery.sources.parquet import Layout, read_parquet, write_parquet
from gleanery.sources.tables import RUN_TIME, load
from gleanery.workspace import new_scratch_dir

# Listings manifest with geometry stored as well-known binary (WKB) instead of GeoJSON text.
SPATIAL_LISTINGS = replace(
    LISTINGS,
    dataset_id="spatial_listings",
    fields=LISTINGS.fields.replace("geometry string", "geometry binary"),
)

_REPLICATED_COLUMNS = ("country", "name", "min_price", "status")
_REPLICA_SCHEMA = (
    "id bigint, country string, name string, min_price double, status string"
)


def export_partitioned_listings(listings: DataFrame, location: str) -> DataFrame:
    """Overwrite the export, partitioned by country, year and month, and read it back."""
    spark = listings.sparkSession
    with new_export(spark, location) as export_dir:
        write_parquet(listings, export_dir, LISTINGS.layout)
    return read_parquet(spark, location, listings.schema, LISTINGS.layout)


def _stored_geometry_columns() -> list[Column]:
    return [
        wkb_type(col("geometry")).alias("geometry_type"),
        F.hex("geometry").alias("wkb_hex"),
    ]


def listings_partitioned_write(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the full listing history and return statistics for each partition."""
    history = load(spark, data_dir, "listing_history")
    return (
        export_partitioned_listings(
            history, location or new_scratch_dir(spark, "export")
        )
        .withColumn("_file", col("_metadata.file_name"))
        .groupBy(*LISTINGS.layout.folders)
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("listings"),
            F.sum("min_price").alias("min_price_sum"),
            count_distinct("_file").alias("files"),
        )
    )


def listings_partition_scan(
    spark: SparkSession,
    data_dir: str,
    country: str = "XAR",
    year: int = 2025,
    month: int = 10,
) -> DataFrame:
    """Count exported listings per area for one country and month, using partition pruning."""
    history = load(spark, data_dir, "listing_history")
    partition_filter = (
        (col("country") == country) & (col("year") == year) & (col("month") == month)
    )
    listings = export_partitioned_listings(
        history, new_scratch_dir(spark, "export")
    ).filter(partition_filter)
    return sort_descending_skew_safe(
        listings.groupBy("area_name").agg(count("*").alias("listings")), "listings"
    )


def listings_geoparquet_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the full listing history as GeoParquet and return the stored geometries."""
    history = load(spark, data_dir, "listing_history")
    exported = write_geoparquet(
        history.distinct(), location or new_scratch_dir(spark, "shapes")
    )
    return exported.select(
        "extracted_at", "id", *_stored_geometry_columns(), f"{BBOX}.*"
    )


def listings_spatial_publish(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    location: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the stored crawl with WKB geometries and export that version as GeoParquet."""
    dataset = Dataset(spark, SPATIAL_LISTINGS, output_root)
    listings = extract_listings(load(spark, data_dir, "tile_responses"), run_time)
    summary = dataset.publish(with_wkb_geometry(listings), run_time)
    version = f"{summary.dataset_id}@v{summary.snapshot_id}"
    location = location or new_scratch_dir(spark, "shapes")
    exported = export_geoparquet(spark, dataset.root, version, location)
    return exported.select("id", "country", "area_name", *_stored_geometry_columns())


def listings_replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed for all refreshes and apply it to an empty replica.

    The replica is backfilled with the earlier refreshes first. The latest refresh is then applied
    incrementally, as in a regular monthly sync.
    """
    history = load(spark, data_dir, "listing_history")
    change_table = Dataset(spark, LISTINGS).side_table(
        "changes", Layout(folders=("run",))
    )
    change_table.replace(build_change_feed(history, LISTINGS.keys, _REPLICATED_COLUMNS))
    changes = change_table.read()
    latest_run = get_high_water_mark(changes, "run", 0)
    replica = open_replica_table(
        spark, new_scratch_dir(spark, "replica"), _REPLICA_SCHEMA, LISTINGS.keys
    )
    sync_replica(replica, changes, latest_run - 1)
    return replica.read(sync_replica(replica, changes, latest_run)).drop("operation")
