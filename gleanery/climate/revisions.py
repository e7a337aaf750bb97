"""Apply revisions to the climate table and roll back bad writes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from gleanery.climate.feed import (
    INITIAL_WATERMARK,
    STATION_DAY_KEY,
    get_or_create_climate_dataset,
)
from gleanery.operators.changes import diff_multisets
from gleanery.operators.joins import BatchKeys
from gleanery.plans.refresh import (
    append_incremental,
    delete_where,
    replace_where,
    upsert,
)
from gleanery.sources.tables import load

_STATION_KEY = ("station_id",)


def is_in_year(year: int) -> Column:
    """Check whether `date` is in `year`, using a range to allow Parquet predicate pushdown."""
    return col("date").between(date(year, 1, 1), date(year, 12, 31))


def _version_metrics() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_distinct("station_id").alias("stations"),
        F.max("date").alias("max_date"),
    ]


def climate_append(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Append all revisions without rewriting existing files and return the updated table."""
    table = get_or_create_climate_dataset(spark, data_dir, output_root).table
    return table.read(table.append(load(spark, data_dir, "climate_revisions")))


def climate_station_upsert(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    keys: Sequence[str] = _STATION_KEY,
) -> DataFrame:
    """Upsert deduplicated revisions on `keys` and return the updated table.

    By default, this replaces the entire history of each station in the batch.
    """
    dataset = get_or_create_climate_dataset(spark, data_dir, output_root)
    revisions_df = load(spark, data_dir, "climate_revisions").distinct()
    return dataset.table.read(
        dataset.summarize(upsert(dataset.table, revisions_df, keys)).snapshot_id
    )


def climate_day_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert revisions by station and date and return the updated table."""
    table = get_or_create_climate_dataset(spark, data_dir, output_root).table
    return table.read(
        upsert(table, load(spark, data_dir, "climate_revisions"), STATION_DAY_KEY)
    )


def climate_delete_where(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    country: str = "XBE",
) -> DataFrame:
    """Delete a country's rows and return the updated table. The previous snapshot retains them."""
    table = get_or_create_climate_dataset(spark, data_dir, output_root).table
    return table.read(delete_where(table, col("country") == country))


def climate_replace_year(
    spark: SparkSession, data_dir: str, output_root: str | None = None, year: int = 2024
) -> DataFrame:
    """Atomically overwrite one year with its revisions and return the updated table."""
    table = get_or_create_climate_dataset(spark, data_dir, output_root).table
    revisions_df = load(spark, data_dir, "climate_revisions")
    return table.read(replace_where(table, is_in_year(year), revisions_df))


def climate_rollback(
    spark: SparkSession, data_dir: str, country: str = "XAR"
) -> DataFrame:
    """Delete a country, roll back, append revisions, and return metrics by snapshot and country."""
    table = get_or_create_climate_dataset(spark, data_dir).table
    delete_snapshot = delete_where(table, col("country") == country)
    table.restore(delete_snapshot.parent_snapshot_id)
    table.append(load(spark, data_dir, "climate_revisions"))
    return (
        table.read_every_version()
        .groupBy("snapshot_id", "country")
        .agg(*_version_metrics())
    )


def climate_version_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every refresh operation in sequence, then compute metrics for each snapshot."""
    table = get_or_create_climate_dataset(spark, data_dir).table
    revisions_df = load(spark, data_dir, "climate_revisions")
    append_incremental(table, revisions_df, "date", INITIAL_WATERMARK)
    upsert_snapshot = upsert(table, revisions_df, _STATION_KEY)
    delete_where(table, col("temperature_c") > 15)
    replace_where(table, is_in_year(2024), revisions_df)
    table.restore(upsert_snapshot.snapshot_id)
    temperature_sum = F.sum("temperature_c").alias("temperature_sum")
    metrics_df = (
        table.read_every_version()
        .groupBy("snapshot_id")
        .agg(*_version_metrics(), temperature_sum)
    )
    versions_df = (
        table.history().select("snapshot_id").join(metrics_df, "snapshot_id", "left")
    )
    return versions_df.fillna(0, ["row_count", "stations"])


def climate_upsert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and days that an upsert by station would affect, per revised station."""
    revisions_df = load(spark, data_dir, "climate_revisions").filter(
        col("station_id").isNotNull()
    )
    existing_df = BatchKeys(revisions_df, _STATION_KEY).matched(
        load(spark, data_dir, "climate_archive")
    )
    has_date = col("date").isNotNull()
    in_archive = col("removed") > 0
    in_revisions = col("inserted") > 0
    return (
        existing_df.withColumn("_new", lit(False))
        .unionByName(revisions_df.withColumn("_new", lit(True)))
        .groupBy(*STATION_DAY_KEY)
        .agg(
            count_if(~col("_new")).alias("removed"), count_if("_new").alias("inserted")
        )
        .groupBy("station_id")
        .agg(
            F.sum("removed").alias("rows_removed"),
            F.sum("inserted").alias("rows_inserted"),
            count_if(has_date & ~in_revisions).alias("days_lost"),
            count_if(has_date & ~in_archive).alias("days_gained"),
            count_if(has_date & in_archive & in_revisions).alias("days_replaced"),
        )
    )


def climate_keyless_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row changes from an upsert by station, ignoring `extracted_at`."""
    revisions_df = load(spark, data_dir, "climate_revisions")
    # Skip rows unaffected by the upsert: they appear on both sides of the diff and cancel out.
    removed_df = BatchKeys(revisions_df, _STATION_KEY).matched(
        load(spark, data_dir, "climate_archive")
    )
    return diff_multisets(
        removed_df, revisions_df, revisions_df.drop("extracted_at").columns
    )
