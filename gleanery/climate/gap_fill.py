"""Impute missing daily temperatures for weather stations.

Temperature is modelled as a station's seasonal baseline plus an AR(1) anomaly that decays from
day to day. The baseline is a rolling mean of known temperatures, and the persistence coefficient
is fitted across all stations. A missing day's anomaly is estimated from the nearest observations
on either side, so short gaps track those observations and long gaps revert to the baseline.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dayofmonth,
    last,
    lit,
    month,
    struct,
    try_divide,
    unix_date,
    when,
)

from gleanery.climate.feed import STATION_DAY_KEY
from gleanery.functions.rows import all_not_null
from gleanery.operators.joins import lookup
from gleanery.sources.tables import load
from gleanery.workspace import checkpointed

# Days of each month that are held out to measure the model's error.
_HOLDOUT_DAYS = (5, 15, 25)
_SEASON_DAYS = 15
_MAX_PERSISTENCE = 0.99


def _round_aggregate(aggregate: Column) -> Column:
    """Round an aggregate to remove floating-point differences caused by summation order."""
    return F.round(aggregate, 3)


def _with_neighbours(station_days: DataFrame) -> DataFrame:
    """Add each day's baseline and anomaly, and the nearest known anomalies before and after it."""
    # Each station has one row per day here, so the date range bounds the window partition size.
    station_window = Window.partitionBy("station_id")
    day = col("_day")
    seasonal_window = station_window.orderBy(day).rangeBetween(
        -_SEASON_DAYS, _SEASON_DAYS
    )
    baseline = coalesce(
        avg("known_c").over(seasonal_window), avg("known_c").over(station_window)
    )
    known_anomaly = when(col("known_c").isNotNull(), struct("_day", "_departure"))

    def get_nearest_anomaly(order: Column) -> Column:
        preceding_window = station_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return last(known_anomaly, ignorenulls=True).over(preceding_window)

    return (
        station_days.withColumn("_day", unix_date("date"))
        .withColumn("_level", baseline)
        .withColumn("_departure", col("known_c") - col("_level"))
        .withColumns(
            {
                "_before": get_nearest_anomaly(day.asc()),
                "_after": get_nearest_anomaly(day.desc()),
            }
        )
    )


def _estimate_anomaly(persistence: float) -> Column:
    """Return the best linear estimate between two observations of an AR(1) process."""

    def get_correlation(neighbour_col: str) -> Column:
        distance_days = F.abs(col(neighbour_col)["_day"] - col("_day"))
        return coalesce(F.pow(lit(persistence), distance_days), lit(0.0))

    def get_anomaly(neighbour_col: str) -> Column:
        return coalesce(col(neighbour_col)["_departure"], lit(0.0))

    corr_before = get_correlation("_before")
    corr_after = get_correlation("_after")
    weighted_before = corr_before * (1 - corr_after**2) * get_anomaly("_before")
    weighted_after = corr_after * (1 - corr_before**2) * get_anomaly("_after")
    return (weighted_before + weighted_after) / (1 - (corr_before * corr_after) ** 2)


def fill_temperatures(station_days: DataFrame) -> DataFrame:
    """Return the rows where `known_c` is null, with an imputed temperature in `estimated_c`.

    A station with no known temperatures falls back to the mean baseline of the other gaps in the
    same country and calendar month.

    Args:
        station_days: one row per `station_id` and `date`, with `country` and `known_c` columns.
    """
    anomaly = col("_departure")
    has_previous_day = col("_before._day") == col("_day") - 1
    lagged_anomaly = when(
        anomaly.isNotNull() & has_previous_day, col("_before._departure")
    )
    slope = try_divide(F.sum(lagged_anomaly * anomaly), F.sum(lagged_anomaly**2))
    fit_metrics = Observation()
    features = _with_neighbours(station_days).observe(
        fit_metrics,
        _round_aggregate(slope).alias("persistence"),
        _round_aggregate(avg("known_c")).alias("mean"),
    )
    gaps = features.filter(col("known_c").isNull()).withColumn("_month", month("date"))
    gaps = checkpointed(gaps)
    persistence = min(max(fit_metrics.get["persistence"] or 0.0, 0.0), _MAX_PERSISTENCE)

    country_baselines = gaps.groupBy("country", "_month").agg(
        _round_aggregate(avg("_level")).alias("_normal")
    )
    baseline = coalesce("_level", "_normal", lit(fit_metrics.get["mean"] or 0.0))
    estimate = (baseline + _estimate_anomaly(persistence)).alias("estimated_c")
    return lookup(gaps, country_baselines, ["country", "_month"]).select(
        *station_days.columns, estimate
    )


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing station-day temperatures, and predict holdout days for validation."""
    observed = col("observed_c")
    is_holdout = dayofmonth("date").isin(*_HOLDOUT_DAYS)
    station_days = (
        load(spark, data_dir, "climate_archive")
        .filter(all_not_null(STATION_DAY_KEY))
        .groupBy(*STATION_DAY_KEY)
        .agg(
            avg("temperature_c").alias("observed_c"), F.min("country").alias("country")
        )
        .withColumn("known_c", when(~is_holdout, observed))
    )
    role = when(observed.isNull(), "missing").otherwise("test").alias("role")
    return fill_temperatures(station_days).select(
        *STATION_DAY_KEY, role, "observed_c", "estimated_c"
    )
