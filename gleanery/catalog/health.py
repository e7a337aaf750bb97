"""Check dataset volume, freshness and primary keys against their manifests."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from gleanery.climate.feed import STATION_DAY_KEY, get_or_create_climate_dataset
from gleanery.functions.times import from_micros, utc_text
from gleanery.listings.records import LISTINGS
from gleanery.operators.quality import (
    build_freshness_report,
    find_key_violations,
    build_volume_report,
)
from gleanery.plans.audit import audit_dataset
from gleanery.plans.bulk import publish_runs
from gleanery.plans.dataset import Dataset
from gleanery.session import run_concurrently
from gleanery.sources.tables import RUN_TIME, load


def with_current_size(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Add `records` and `size_bytes`, summed over each entry's active files (zero if none)."""
    sizes = (
        files.filter(col("removed_snapshot_id").isNull())
        .groupBy(col("dataset_id").alias("id"))
        .agg(
            F.sum("record_count").alias("records"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
    return registry.join(sizes, "id", "left").fillna(0, ["records", "size_bytes"])


def with_last_update(registry: DataFrame, snapshot_log: DataFrame) -> DataFrame:
    """Add each entry's snapshot count (`snapshots`) and latest snapshot time (`last_updated`)."""
    snapshot_stats = snapshot_log.groupBy(col("dataset_id").alias("id")).agg(
        count("*").alias("snapshots"), F.max("created_at").alias("last_updated")
    )
    return registry.join(snapshot_stats, "id", "left").fillna(0, ["snapshots"])


def dataset_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered dataset's row count and size in MB with the expected values."""
    registry = load(spark, data_dir, "dataset_registry")
    sizes = with_current_size(registry, load(spark, data_dir, "data_files"))
    return build_volume_report(sizes.withColumnRenamed("id", "dataset_id"))


def dataset_freshness_check(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Report whether each registered dataset is fresh, stale or has never been written."""
    registry = load(spark, data_dir, "dataset_registry")
    updates = with_last_update(registry, load(spark, data_dir, "snapshot_log"))
    return build_freshness_report(updates.withColumnRenamed("id", "dataset_id"), now)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the climate, countries and listings datasets."""

    def format_violations(
        dataset_id: str, violations: DataFrame, first_key: str, second_key: Column
    ) -> DataFrame:
        return violations.select(
            lit(dataset_id).alias("dataset_id"),
            col(first_key).cast("string").alias("key_1"),
            second_key.cast("string").alias("key_2"),
            "problem",
            "row_count",
            "distinct_rows",
        )

    climate_violations = find_key_violations(
        load(spark, data_dir, "climate_archive"), STATION_DAY_KEY
    )
    country_violations = find_key_violations(
        load(spark, data_dir, "country_feed"), ["cca3"]
    )
    truncated_run_time = timestamp_seconds(unix_seconds("extracted_at"))
    history = load(spark, data_dir, "listing_history").withColumn(
        "run", truncated_run_time
    )
    listing_violations = find_key_violations(history, ["id", "run"], wide=True)
    reports = [
        format_violations("climate", climate_violations, "station_id", col("date")),
        format_violations("countries", country_violations, "cca3", lit(None)),
        format_violations("listings", listing_violations, "id", utc_text(col("run"))),
    ]
    return reduce(DataFrame.unionByName, reports)


def published_dataset_audit(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Audit the published climate and listings tables against every rule in their manifests."""
    climate = get_or_create_climate_dataset(spark, data_dir, output_root)
    listings = Dataset(spark, LISTINGS, output_root)
    history = load(spark, data_dir, "listing_history")
    # The audit only needs the current version and the previous one to compare it with.
    latest_runs = (
        history.select("extracted_at").distinct().orderBy(desc("extracted_at")).limit(2)
    )
    (start_micros,) = latest_runs.agg(unix_micros(F.min("extracted_at"))).first()
    publish_runs(
        listings.table,
        history.filter(col("extracted_at") >= from_micros(start_micros or 0)),
    )
    coverage_boxes = load(spark, data_dir, "coverage_boxes")
    reports = run_concurrently(
        spark,
        lambda: audit_dataset(climate, now),
        lambda: audit_dataset(listings, now, coverage_boxes),
    )
    return reduce(DataFrame.unionByName, reports)
