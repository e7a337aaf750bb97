"""Monthly listing snapshots: version history, time travel, diffs and retention."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from gleanery.listings.records import LISTINGS
from gleanery.operators.changes import count_changes, diff_by_key
from gleanery.operators.runs import (
    RUN_METADATA_COLUMNS,
    build_change_feed,
    get_latest_run_time,
    get_run_at,
    build_validity_periods,
    with_previous_run,
)
from gleanery.plans.bulk import publish_runs
from gleanery.plans.dataset import Dataset
from gleanery.plans.reader import resolve
from gleanery.sources.tables import load
from gleanery.sources.versioned import TableReader


def publish_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> Dataset:
    """Publish each monthly run as a version of the listings dataset, numbered from 1."""
    dataset = Dataset(spark, LISTINGS, output_root)
    publish_runs(dataset.table, load(spark, data_dir, "listing_history"))
    return dataset


def publish_current(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> Dataset:
    """Open the dataset under `output_root`, seeding it with the latest run if it has no version."""
    dataset = Dataset(spark, LISTINGS, output_root)
    if not dataset.table.last_id():
        history = load(spark, data_dir, "listing_history")
        run_time = get_latest_run_time(history)
        dataset.table.replace(get_run_at(history, run_time), at=run_time)
    return dataset


def listings_snapshot_list(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """List the table's snapshots with their creation time, parent snapshot and row count."""
    table = publish_history(spark, data_dir, output_root).table
    snapshots = table.history().select(
        "snapshot_id", "created_at", "parent_snapshot_id"
    )
    return snapshots.join(table.version_sizes(), "snapshot_id", "left").fillna(
        0, ["row_count"]
    )


def listings_read_version(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_id: int = 5,
) -> DataFrame:
    """Read the listings as published in the given snapshot."""
    table = TableReader(spark, publish_history(spark, data_dir, output_root).location)
    return table.read(snapshot_id)


def listings_read_as_of(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: datetime = datetime(2025, 1, 15, 10, tzinfo=UTC),
    tag: str = "20250201",
) -> DataFrame:
    """Count listings per country as of a timestamp, a date tag and the latest snapshot."""
    dataset = publish_history(spark, data_dir, output_root)
    dataset_id = dataset.manifest.dataset_id
    resolved_snapshots = {
        "time": resolve(spark, dataset.root, dataset_id, as_of=as_of),
        "tag": resolve(spark, dataset.root, f"{dataset_id}@{tag}"),
        "latest": resolve(spark, dataset.root, dataset_id),
    }
    snapshot_dfs = [
        table.read(snapshot).select(
            lit(selector).alias("selector"),
            "country",
            lit(snapshot.snapshot_id).cast("bigint").alias("snapshot_id"),
            lit(snapshot.created_at).alias("created_at"),
            "id",
        )
        for selector, (table, snapshot) in resolved_snapshots.items()
    ]
    return (
        reduce(DataFrame.unionByName, snapshot_dfs)
        .groupBy("selector", "country", "snapshot_id", "created_at")
        .agg(count("*").alias("row_count"), count_distinct("id").alias("listings"))
    )


def listings_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    old_id: int = 5,
    new_id: int = 10,
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots, with the changed columns."""
    table = TableReader(spark, publish_history(spark, data_dir, output_root).location)
    return diff_by_key(
        table.read(old_id), table.read(new_id), LISTINGS.keys, RUN_METADATA_COLUMNS
    ).select(
        "id",
        "operation",
        array_join("changed_columns", ",").alias("changed_columns"),
        col("old.min_price").alias("old_min_price"),
        col("new.min_price").alias("new_min_price"),
    )


def listings_retain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the first snapshot, apply the retention policy and report rows per snapshot."""
    dataset = publish_history(spark, data_dir)
    restored = dataset.table.restore(1)
    dataset.expire_old_versions()
    snapshot_ids = spark.range(1, restored.snapshot_id + 1, numPartitions=1).toDF(
        "snapshot_id"
    )
    is_retained = col("snapshot_id") >= dataset.table.kept_ids().start
    row_counts = dataset.table.version_sizes()
    return snapshot_ids.withColumn("retained", is_retained).join(
        row_counts, "snapshot_id", "left"
    )


def parquet_prefix_scan(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate all data files by area, including the files of superseded snapshots."""
    return (
        publish_history(spark, data_dir, output_root)
        .table.read_all_files()
        .groupBy("country", "area_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("listings"),
            count_distinct("extracted_at").alias("versions"),
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
    )


def listings_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes of each refresh, with the new price and status."""
    history = load(spark, data_dir, "listing_history")
    changes = build_change_feed(history, LISTINGS.keys, ["min_price", "status"])
    return changes.withColumnRenamed("run", "snapshot_id")


def listings_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings inserted, updated and deleted by each refresh."""
    changes = build_change_feed(load(spark, data_dir, "listing_history"), LISTINGS.keys)
    return count_changes(changes, [col("run").alias("snapshot_id")])


def listing_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 validity periods for each listing's prices, currency and status."""
    tracked_columns = ["min_price", "max_price", "currency", "status"]
    return build_validity_periods(
        load(spark, data_dir, "listing_history"), LISTINGS.keys, tracked_columns
    )


def listing_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize asking price changes for listings matched across consecutive runs."""
    history = load(spark, data_dir, "listing_history")
    price = col("min_price")
    previous_price = col("previous.min_price")
    return (
        with_previous_run(history, LISTINGS.keys, ["country", "currency", "min_price"])
        .filter(
            (price > 0)
            & (previous_price > 0)
            & (col("currency") == col("previous.currency"))
        )
        .groupBy("extracted_at", "country", "currency")
        .agg(
            count("*").alias("pairs"),
            count_if(price > previous_price).alias("raised"),
            count_if(price < previous_price).alias("lowered"),
            avg(price / previous_price).alias("mean_ratio"),
        )
    )
