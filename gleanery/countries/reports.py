"""Population and data quality reports for the countries dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from gleanery.countries.extract import (
    flatten_countries,
    sources_and_defaults,
    filter_has_code,
)
from gleanery.operators.columns import sort_descending_skew_safe
from gleanery.operators.running import rank_descending
from gleanery.sources.tables import load


def population_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country count and total population per region, most populous first."""
    by_region = flatten_countries(load(spark, data_dir, "country_feed")).groupBy(
        "region"
    )
    aggregates = count("*").alias("country_count"), F.sum("population").alias(
        "total_pop"
    )
    return sort_descending_skew_safe(by_region.agg(*aggregates), "total_pop")


def countries_population_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries and territories by descending population. Ties share a rank."""
    countries_df = flatten_countries(load(spark, data_dir, "country_feed"))
    population_df = countries_df.select("country_code", "country_name", "population")
    return sort_descending_skew_safe(
        rank_descending(population_df, "population", "place"), "population"
    )


def countries_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each output column, count source nulls and source values that equal the default."""
    field_stats = [
        struct(
            lit(name).alias("field"),
            count("*").alias("row_count"),
            count_if(source.isNull()).alias("defaulted"),
            count_if(source == default).alias("genuine"),
        )
        for name, (source, default) in sources_and_defaults().items()
    ]
    records_df = filter_has_code(load(spark, data_dir, "country_feed"))
    return records_df.agg(array(*field_stats).alias("_fields")).select(
        inline("_fields")
    )
