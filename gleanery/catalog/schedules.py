"""Detect scheduled dataset runs that did not publish a snapshot."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    explode,
    lead,
    least,
    lit,
    regexp_extract,
    sequence,
    timestamp_micros,
    unix_date,
    weekday,
    when,
)

from gleanery.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, to_utc, utc_date
from gleanery.sources.tables import RUN_TIME, load

# Default values for null schedule fields.
_DEFAULTS = {"frequency": "monthly", "day": 1, "time": "02:00"}
_TIME_OF_DAY_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def _scheduled_run_time(day: Column) -> Column:
    """Return the run time on `day` according to the row's `schedule`, or null if none is due."""
    frequency, scheduled_day, time_of_day = (
        coalesce(f"schedule.{k}", lit(v)) for k, v in _DEFAULTS.items()
    )
    is_due = (
        frequency.isin("hourly", "daily")
        | ((frequency == "weekly") & (weekday(day) == scheduled_day))
        | ((frequency == "monthly") & (dayofmonth(day) == scheduled_day))
    )
    hour = regexp_extract(time_of_day, _TIME_OF_DAY_PATTERN, 1).try_cast("bigint")
    micros = unix_date(day).cast("bigint") * MICROS_PER_DAY + hour * MICROS_PER_HOUR
    return when(is_due, timestamp_micros(micros))


def find_missed_runs(
    registry: DataFrame, snapshot_log: DataFrame, end_date: date
) -> DataFrame:
    """Find missed runs between each dataset's first snapshot and `end_date` (exclusive).

    A run is due at its scheduled UTC time truncated to the hour; hourly schedules are checked only
    once a day. It is missed if no snapshot follows on the same day. Missed runs therefore fall in
    the gaps between days with snapshots, bounded by `last_published_at` and `next_published_at`.
    Generating them from those gaps avoids joining due times to snapshots.
    """
    # Aggregating to one row per day keeps window partitions small, even for the busiest dataset.
    publish_days = snapshot_log.groupBy(
        "dataset_id", utc_date(col("created_at")).alias("first_day")
    ).agg(
        F.min("created_at").alias("earliest"),
        F.max("created_at").alias("last_published_at"),
    )
    next_published_at = lead("earliest").over(
        Window.partitionBy("dataset_id").orderBy("first_day")
    )
    last_day = least(utc_date(col("next_published_at")), lit(end_date)) - 1
    return (
        publish_days.withColumn("next_published_at", next_published_at)
        .join(registry.select(col("id").alias("dataset_id"), "schedule"), "dataset_id")
        .filter(col("first_day") <= last_day)
        .withColumn("day", explode(sequence("first_day", last_day)))
        .withColumn("due_at", _scheduled_run_time(col("day")))
        .filter(col("due_at") > col("last_published_at"))
        .select("dataset_id", "due_at", "last_published_at", "next_published_at")
    )


def dataset_missed_runs(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the scheduled runs through yesterday that published nothing and need a backfill."""
    registry, snapshot_log = (
        load(spark, data_dir, name) for name in ("dataset_registry", "snapshot_log")
    )
    return find_missed_runs(registry, snapshot_log, to_utc(now).date())
