"""Snapshot sizes, lineage and expired data files across all datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from gleanery.operators.ancestry import trace_ancestry
from gleanery.operators.joins import lookup
from gleanery.operators.running import Ranges, with_running_totals, with_totals_as_of
from gleanery.plans.dataset import DEFAULT_RETENTION
from gleanery.sources.tables import load
from gleanery.workspace import checkpointed

_DATASET_KEY = ("dataset_id",)
_SIZE_COLUMNS = ("files", "records", "size_bytes")


def compute_snapshot_sizes(snapshot_log: DataFrame, files: DataFrame) -> DataFrame:
    """Compute file, record and byte counts for each logged snapshot.

    `record_change` is the difference in records from the previous snapshot. Each file contributes
    a positive delta when added and a negative delta when removed. Running totals of these deltas
    avoid a range join between snapshots and their files.
    """

    def build_delta(snapshot_id_col: str, sign: int) -> Column:
        amounts = zip(_SIZE_COLUMNS, (lit(1), col("record_count"), col("size_bytes")))
        signed_amounts = [(amount * sign).alias(name) for name, amount in amounts]
        return struct(col(snapshot_id_col).alias("snapshot_id"), *signed_amounts)

    added_id = col("added_snapshot_id")
    removed_id = col("removed_snapshot_id")
    file_deltas = array(
        build_delta("added_snapshot_id", 1), build_delta("removed_snapshot_id", -1)
    )
    logged_snapshots = snapshot_log.select(
        *_DATASET_KEY, "snapshot_id", lit(True).alias("_logged")
    )
    timeline = (
        files.filter(removed_id.isNull() | (removed_id > added_id))
        .select(*_DATASET_KEY, inline(file_deltas))
        .filter(col("snapshot_id").isNotNull())
        .unionByName(logged_snapshots, allowMissingColumns=True)
    )
    snapshot_deltas = checkpointed(
        timeline.groupBy(*_DATASET_KEY, "snapshot_id").agg(
            bool_or("_logged").alias("_logged"),
            *[F.sum(name).alias(name) for name in _SIZE_COLUMNS]
        )
    )
    ranges = Ranges.balancing(snapshot_deltas, "snapshot_id")
    totals = with_running_totals(
        snapshot_deltas, _DATASET_KEY, ranges, dict.fromkeys(_SIZE_COLUMNS, F.sum)
    )
    sizes = checkpointed(totals.filter("_logged").fillna(0, list(_SIZE_COLUMNS)))
    sizes = sizes.withColumn("_previous", struct("snapshot_id", "records"))
    record_change = (col("records") - col("_previous.records")).alias("record_change")
    sizes_with_previous = with_running_totals(
        sizes, _DATASET_KEY, ranges, {"_previous": F.max}, include_own=False
    )
    return sizes_with_previous.select(
        "snapshot_id", *_DATASET_KEY, *_SIZE_COLUMNS, record_change
    )


def find_expired_files(
    registry: DataFrame, snapshot_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Find files not referenced by any snapshot retained under the dataset's retention policy.

    The policy retains the latest N snapshots. A removed file is therefore still needed if and only
    if the last logged snapshot before its removal includes it and has fewer than N successors.
    """
    retention = greatest(
        coalesce("retention_snapshots", lit(DEFAULT_RETENTION)), lit(1)
    )
    policies = registry.select(col("id").alias("dataset_id"), "retention_snapshots")
    snapshot_counts = (
        snapshot_log.groupBy(*_DATASET_KEY).count().join(policies, "dataset_id", "left")
    )
    expiring_counts = snapshot_counts.select(
        *_DATASET_KEY, (col("count") - retention).alias("_expiring")
    )

    removed_id = col("removed_snapshot_id")
    snapshots = snapshot_log.select(*_DATASET_KEY, "snapshot_id", "snapshot_id", lit(1))
    removed_files = with_totals_as_of(
        files.filter(removed_id.isNotNull())
        .withColumn("_end", removed_id - 1)
        .drop("record_count"),
        snapshots.toDF(*_DATASET_KEY, "_end", "_last_logged", "_logged_so_far"),
        _DATASET_KEY,
        "_end",
        {"_last_logged": F.max, "_logged_so_far": F.sum},
    )
    active_files = files.filter(removed_id.isNull())
    is_in_snapshot = col("_last_logged") >= col("added_snapshot_id")
    is_retained = removed_id.isNull() | (
        is_in_snapshot & (col("_logged_so_far") > col("_expiring"))
    )
    return (
        lookup(removed_files, expiring_counts, _DATASET_KEY, "inner")
        .unionByName(active_files, allowMissingColumns=True)
        .groupBy(*_DATASET_KEY, "file_path")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.max(removed_id).alias("removed_snapshot_id"),
            count_if(is_retained).alias("_needed"),
        )
        .filter(col("_needed") == 0)
        .drop("_needed")
    )


def snapshot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of every dataset snapshot and its growth since the previous snapshot."""
    snapshot_log, files = (
        load(spark, data_dir, name) for name in ("snapshot_log", "data_files")
    )
    return compute_snapshot_sizes(snapshot_log, files)


def expired_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files that have expired under the retention policy. Nothing is deleted."""
    tables = ("dataset_registry", "snapshot_log", "data_files")
    return find_expired_files(*[load(spark, data_dir, name) for name in tables])


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's root, depth and whether it is in the current lineage or rolled back."""
    snapshot_log = load(spark, data_dir, "snapshot_log")
    nodes = snapshot_log.select("snapshot_id", "dataset_id", "parent_snapshot_id")
    lineage = trace_ancestry(nodes.toDF("node", "forest", "parent")).drop("parent")
    return lineage.toDF(
        "snapshot_id", "dataset_id", "root_snapshot_id", "depth", "on_current_line"
    )
