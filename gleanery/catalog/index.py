"""Build the central dataset index and export it as JSON for catalog browsing tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, call_function, coalesce, col, lit, struct

from gleanery.catalog.discovery import category_totals
from gleanery.catalog.health import with_current_size, with_last_update
from gleanery.functions.times import utc_date
from gleanery.operators.quality import BYTES_PER_MB
from gleanery.sources.exports import new_export
from gleanery.sources.files import join_path
from gleanery.sources.json_files import read_json, write_json
from gleanery.sources.tables import load
from gleanery.workspace import new_scratch_dir


def ceil_megabytes(size_bytes: Column) -> Column:
    """Convert bytes to whole megabytes, rounding up."""
    return call_function("div", size_bytes + (BYTES_PER_MB - 1), lit(BYTES_PER_MB))


def build_index_entries(
    registry: DataFrame, snapshot_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Recompute the registry's size metrics from file metadata and add `snapshots` and `updated`."""
    size_mb = ceil_megabytes(col("size_bytes")).alias("file_size_mb")
    metrics = struct("records", size_mb, "metrics.downloads")
    return (
        with_last_update(with_current_size(registry, files), snapshot_log)
        .withColumns({"metrics": metrics, "updated": utc_date(col("last_updated"))})
        .select(*registry.columns, "snapshots", "updated")
    )


def publish_index(entries: DataFrame, location: str) -> DataFrame:
    """Export `datasets` and their `totals` together as JSON, and read the datasets back."""
    spark = entries.sparkSession
    with new_export(spark, location) as export_dir:
        write_json(entries, join_path(export_dir, "datasets"))
        exported_entries = read_json(
            spark, join_path(export_dir, "datasets"), entries.schema
        )
        write_json(category_totals(exported_entries), join_path(export_dir, "totals"))
    return read_json(spark, join_path(location, "datasets"), entries.schema)


def read_totals(spark: SparkSession, location: str) -> DataFrame:
    """Read the per-category and overall totals stored with the index."""
    schema = "is_total boolean, category string, datasets bigint, total_records bigint"
    return read_json(spark, join_path(location, "totals"), schema)


def registry_index_publish(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the index from the catalog tables and return one summary row per dataset."""
    tables = ("dataset_registry", "snapshot_log", "data_files")
    entries = build_index_entries(*[load(spark, data_dir, name) for name in tables])
    return publish_index(entries, location or new_scratch_dir(spark, "index")).select(
        "id",
        "name",
        "category",
        coalesce(array_size("tags"), lit(0)).alias("tag_count"),
        "metrics.records",
        "metrics.file_size_mb",
        "snapshots",
        "updated",
    )
