"""Weather statistics and data completeness reports."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    trunc,
    try_divide,
    xxhash64,
)

from gleanery.climate.feed import STATION_DAY_KEY, parse_readings
from gleanery.climate.revisions import is_in_year
from gleanery.countries.extract import UNKNOWN, filter_has_code
from gleanery.functions.rows import all_not_null
from gleanery.operators.joins import lookup
from gleanery.plans.dataset import Dataset
from gleanery.plans.recipe import Recipe
from gleanery.sources.tables import RUN_TIME, load

# HyperLogLog sketches use 2 ** 14 buckets, for a standard error of about 0.8%.
_SKETCH_BITS = 14


def climate_hot_days(
    spark: SparkSession, data_dir: str, above_c: float = 30.0, year: int = 2024
) -> DataFrame:
    """Return the archived readings for a given year that exceed a temperature threshold."""
    archive = load(spark, data_dir, "climate_archive")
    return archive.filter((col("temperature_c") > above_c) & is_in_year(year))


def climate_monthly_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly weather statistics by world region, dropping exact duplicates first."""
    countries = filter_has_code(load(spark, data_dir, "country_feed"))
    regions = countries.groupBy(col("cca3").alias("country")).agg(
        F.min("region").alias("region")
    )
    readings = (
        load(spark, data_dir, "climate_archive")
        .filter(col("date").isNotNull())
        .distinct()
    )
    # Country is a heavily skewed join key, so pre-aggregate by month before joining to regions.
    monthly_stats = readings.groupBy(
        "country", "station_id", trunc("date", "month").alias("month_start")
    ).agg(
        count("*").alias("rows"),
        count("temperature_c").alias("measured"),
        F.sum("temperature_c").alias("degrees"),
        F.min("temperature_c").alias("lowest"),
        F.max("temperature_c").alias("highest"),
        F.sum("precipitation_mm").alias("rain"),
    )
    return (
        lookup(monthly_stats, regions, ["country"])
        .groupBy(coalesce("region", lit(UNKNOWN)).alias("region"), "month_start")
        .agg(
            F.sum("rows").alias("readings"),
            count_distinct("station_id").alias("stations"),
            try_divide(F.sum("degrees"), F.sum("measured")).alias("mean_temperature_c"),
            F.min("lowest").alias("min_temperature_c"),
            F.max("highest").alias("max_temperature_c"),
            F.sum("rain").alias("total_precipitation_mm"),
        )
    )


def climate_station_months(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish each station's monthly statistics using the recipe in `station_months.toml`."""
    recipe_file = resources.files(__package__).joinpath("station_months.toml")
    recipe = Recipe.from_toml(recipe_file.read_text(encoding="utf-8"))
    dataset = Dataset(spark, recipe.manifest, output_root)
    summary = recipe.run(dataset, load(spark, data_dir, "climate_archive"), RUN_TIME)
    return dataset.table.read(summary.snapshot_id)


def find_date_gaps(station_days: DataFrame) -> DataFrame:
    """Return each range of missing dates between a station's consecutive reported dates."""
    # After deduplication, even a station shared by many sensors has one row per calendar day.
    distinct_days = (
        station_days.select(*STATION_DAY_KEY)
        .filter(all_not_null(STATION_DAY_KEY))
        .distinct()
    )
    previous_date = lag("date").over(Window.partitionBy("station_id").orderBy("date"))
    return distinct_days.select(
        "station_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", previous_date) - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def station_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-station date ranges missing from both the archive and the feed, for refetching."""
    archive_keys = load(spark, data_dir, "climate_archive").select(*STATION_DAY_KEY)
    feed_keys = parse_readings(load(spark, data_dir, "station_readings")).select(
        *STATION_DAY_KEY
    )
    return find_date_gaps(archive_keys.unionByName(feed_keys))


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself: only a merged sketch's estimate is independent of input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-day counts in the feed, per country and month.

    A row with a null `month_start` is the country's total across all months. It is the union of
    the monthly sketches, so the feed is scanned once and only sketches are shuffled.
    """
    feed = parse_readings(load(spark, data_dir, "station_readings"))
    key_hashes = {
        "stations": xxhash64("station_id"),
        "station_days": xxhash64(*STATION_DAY_KEY),
    }
    return (
        feed.filter(all_not_null(STATION_DAY_KEY))
        .groupBy("country", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("readings"),
            *[
                hll_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
                for name, key_hash in key_hashes.items()
            ],
        )
        .groupingSets(
            [["country", "month_start"], ["country"]], "country", "month_start"
        )
        .agg(
            F.sum("readings").alias("readings"),
            *[
                _estimate_distinct_count(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ],
        )
    )
