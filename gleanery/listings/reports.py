"""Analytical queries and reports on the published listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from gleanery.listings.history import publish_current
from gleanery.operators.columns import sort_descending_skew_safe
from gleanery.operators.quality import build_coverage_report
from gleanery.operators.runs import get_latest_run
from gleanery.plans.reader import query_dataset
from gleanery.sources.tables import load

LARGE_DEVELOPERS_QUERY = """
    WITH developers AS (
        SELECT developer_name, count(*) AS listings, count(DISTINCT area_name) AS areas
        FROM data
        WHERE year = 2025 AND developer_name IS NOT NULL
        GROUP BY developer_name
    )
    SELECT *, listings / (SELECT sum(listings) FROM developers) AS share
    FROM developers
    WHERE listings > (SELECT avg(listings) FROM developers)
"""
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The rank error of an approximate quantile is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1000


def listings_per_area_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current listings per country, area and developer, sorted by descending count."""
    current = get_latest_run(load(spark, data_dir, "listing_history"))
    grouped = current.groupBy("country", "area_name", "developer_name")
    return sort_descending_skew_safe(
        grouped.agg(count("*").alias("listings")), "listings"
    )


def listings_preview(
    spark: SparkSession, data_dir: str, year: int = 2025, limit: int = 10
) -> DataFrame:
    """Return an arbitrary subset of up to `limit` current listings."""
    current = get_latest_run(load(spark, data_dir, "listing_history")).filter(
        col("year") == year
    )
    output_columns = [
        "extracted_at",
        "year",
        "country",
        "id",
        "name",
        "area_name",
        "min_price",
    ]
    return current.select(*output_columns).limit(limit)


def dataset_sql_query(
    spark: SparkSession, data_dir: str, sql: str = LARGE_DEVELOPERS_QUERY
) -> DataFrame:
    """Publish the current listings and run `sql` against them as the table `data`."""
    dataset = publish_current(spark, data_dir)
    return query_dataset(spark, dataset.root, dataset.manifest.dataset_id, sql)


def listings_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings with no location or outside the declared bounds, per run and country."""
    history = load(spark, data_dir, "listing_history")
    bboxes = load(spark, data_dir, "coverage_boxes")
    return build_coverage_report(history, bboxes, "country", ["extracted_at"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 prices per run, country and currency using mergeable sketches."""
    quantiles = percentile_approx(
        "min_price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        load(spark, data_dir, "listing_history")
        .filter(col("min_price") > 0)
        .groupBy("extracted_at", "country", "currency")
        .agg(
            count("*").alias("priced"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
