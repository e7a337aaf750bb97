"""Load the weather feed into the stored climate table."""

import dataclasses
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, trunc

from gleanery.climate.feed import (
    CLIMATE,
    INITIAL_WATERMARK,
    NAMED_CLIMATE,
    PUBLISHED,
    STATION_DAY_KEY,
    validate_readings,
    clean_readings,
    latest_first_order,
    get_or_create_climate_dataset,
    parse_readings,
)
from gleanery.functions.times import utc_date
from gleanery.operators.dedupe import deduplicate_by_key
from gleanery.operators.joins import lookup
from gleanery.plans.dataset import Dataset, RunSummary
from gleanery.plans.refresh import (
    append_incremental,
    get_high_water_mark,
    insert_missing,
    stage_incremental_append,
)
from gleanery.sources.json_files import read_json, write_json
from gleanery.sources.parquet import Layout
from gleanery.sources.snapshot import Snapshot
from gleanery.sources.tables import SCHEMAS, load
from gleanery.sources.versioned import VersionedTable
from gleanery.workspace import checkpointed, new_scratch_dir, materialize_as_parquet

_MONTHLY_PROGRESS_KEY = "monthly loads"


def refresh_from_files(dataset: Dataset, json_location: str) -> RunSummary:
    """Replace the dataset with the cleaned readings in the JSON files at `json_location`."""
    feed = read_json(dataset.spark, json_location, SCHEMAS["station_readings"])
    return dataset.publish(clean_readings(feed))


def load_new_days(dataset: Dataset, feed: DataFrame) -> RunSummary:
    """Append the cleaned readings dated after the table's watermark (its latest date)."""
    appended = append_incremental(
        dataset.table, clean_readings(feed), "date", INITIAL_WATERMARK
    )
    return dataset.summarize(appended)


def backfill_late_days(table: VersionedTable, feed: DataFrame) -> DataFrame:
    """Insert missing station days on or before the table's watermark, and return them."""
    watermark = get_high_water_mark(table.read(table.head()), "date", INITIAL_WATERMARK)
    late_readings = parse_readings(feed).filter(
        col("station_id").isNotNull() & (col("date") <= watermark)
    )
    return table.read_written(
        insert_missing(table, late_readings, STATION_DAY_KEY, latest_first_order())
    )


def load_by_station(table: VersionedTable, feed: DataFrame) -> DataFrame:
    """Append readings dated after each station's own watermark, and return a per-station report.

    The report has `old_mark`, `new_mark`, `rows_appended`, and `days_skipped`: the number of days
    in the feed on or before the previous watermark.
    """
    has_station = col("station_id").isNotNull()
    existing = table.read(table.head()).filter(has_station)
    watermarks = checkpointed(
        existing.groupBy("station_id").agg(F.max("date").alias("old_mark"))
    )

    def with_default_watermark(df: DataFrame) -> DataFrame:
        return df.withColumn("old_mark", coalesce("old_mark", lit(INITIAL_WATERMARK)))

    readings = clean_readings(feed.filter(has_station)).select(*existing.columns)
    station_days = materialize_as_parquet(
        with_default_watermark(lookup(readings, watermarks, ["station_id"]))
    )
    is_new = col("date") > col("old_mark")
    table.append(station_days.filter(is_new))
    return (
        station_days.unionByName(
            with_default_watermark(watermarks), allowMissingColumns=True
        )
        .groupBy("station_id", "old_mark")
        .agg(
            greatest(F.max("date"), "old_mark").alias("new_mark"),
            count_if(is_new).alias("rows_appended"),
            count_if(~is_new).alias("days_skipped"),
        )
    )


def validate_and_publish(dataset: Dataset, feed: DataFrame) -> DataFrame:
    """Publish the valid readings, quarantine all others with their verdict, and return both.

    If there are no valid readings, no version is published.
    """
    is_valid = col("verdict") == PUBLISHED
    readings = materialize_as_parquet(validate_readings(feed))
    dataset.side_table("quarantine").replace(readings.filter(~is_valid))
    if not readings.filter(is_valid).isEmpty():
        dataset.publish(parse_readings(readings.filter(is_valid)))
    return readings


def readings_by_run(feed: DataFrame) -> DataFrame:
    """Clean and deduplicate readings within each `run_month`, the UTC month of extraction."""
    monthly_feed = feed.withColumn(
        "run_month", trunc(utc_date(col("extracted_at")), "month")
    )
    return clean_readings(monthly_feed, ["run_month", *STATION_DAY_KEY])


def stage_pending_loads(
    table: VersionedTable, run_readings: DataFrame
) -> Iterator[Snapshot]:
    """Stage the rows of each pending monthly run and yield its snapshot for publishing.

    The resume point and each run's watermark are read from the published table, so a job
    interrupted at any point can restart and produce the same result.
    """
    last_loaded_month = date.fromisoformat(
        table.head().progress.get(_MONTHLY_PROGRESS_KEY, date.min.isoformat())
    )
    months = [
        month for (month,) in run_readings.select("run_month").distinct().collect()
    ]
    for month in sorted(month for month in months if month > last_loaded_month):
        readings = run_readings.filter(col("run_month") == month)
        staged_snapshot = stage_incremental_append(
            table, readings, "date", INITIAL_WATERMARK
        )
        progress = {
            **staged_snapshot.progress,
            _MONTHLY_PROGRESS_KEY: month.isoformat(),
        }
        yield dataclasses.replace(staged_snapshot, progress=progress)


def load_pending_runs(table: VersionedTable, run_readings: DataFrame) -> DataFrame:
    """Publish one version per pending run, and return a report of all runs loaded so far."""
    for staged_snapshot in stage_pending_loads(table, run_readings):
        table.publish(staged_snapshot)
    month = col("progress")[_MONTHLY_PROGRESS_KEY].cast("date")
    versions = table.history().withColumn("run_month", month).filter(month.isNotNull())
    runs = deduplicate_by_key(versions, ["run_month"], ["snapshot_id"])
    return runs.join(table.version_sizes(), "snapshot_id", "left").select(
        "run_month",
        col("details.mark").cast("date").alias("mark"),
        col("rows_written").alias("rows_appended"),
        coalesce("row_count", lit(0)).alias("rows_after"),
    )


def climate_full_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Land the feed as JSON files, replace the stored table from them, and read it back."""
    landing_dir = new_scratch_dir(spark, "station_readings")
    write_json(load(spark, data_dir, "station_readings"), landing_dir, compressed=True)
    dataset = Dataset(
        spark,
        NAMED_CLIMATE,
        get_or_create_climate_dataset(spark, data_dir, output_root).root,
    )
    return dataset.table.read(refresh_from_files(dataset, landing_dir).snapshot_id)


def climate_incremental_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Append readings dated after the watermark and return the updated table."""
    dataset = get_or_create_climate_dataset(spark, data_dir, output_root)
    summary = load_new_days(dataset, load(spark, data_dir, "station_readings"))
    return dataset.table.read(summary.snapshot_id)


def climate_late_backfill(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Backfill late-arriving readings that the date watermark skips, and return the inserted rows."""
    table = get_or_create_climate_dataset(spark, data_dir, output_root).table
    return backfill_late_days(table, load(spark, data_dir, "station_readings"))


def climate_station_cursor_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the feed with per-station watermarks so that lagging stations are not skipped."""
    table = get_or_create_climate_dataset(spark, data_dir, output_root).table
    return load_by_station(table, load(spark, data_dir, "station_readings"))


def climate_checked_publish(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish or quarantine every reading in the feed, and return the validation results."""
    feed = load(spark, data_dir, "station_readings")
    readings = validate_and_publish(Dataset(spark, NAMED_CLIMATE, output_root), feed)
    return readings.select("reading_id", *STATION_DAY_KEY, "verdict", "deliveries")


def climate_load_restart(
    spark: SparkSession, data_dir: str, stopped_run: int = 2
) -> DataFrame:
    """Simulate failure recovery: load by month, abort one run before publishing, then restart."""
    dataset = Dataset(spark, CLIMATE)
    landing_table = dataset.side_table("runs", Layout(folders=("run_month",)))
    readings = readings_by_run(load(spark, data_dir, "station_readings"))
    landing_table.replace(
        readings.select("run_month", *dataset.table.head().schema.names)
    )
    run_readings = landing_table.read()
    for run_number, staged_snapshot in enumerate(
        stage_pending_loads(dataset.table, run_readings), start=1
    ):
        if run_number == stopped_run:
            break
        dataset.table.publish(staged_snapshot)
    return load_pending_runs(Dataset(spark, CLIMATE, dataset.root).table, run_readings)
