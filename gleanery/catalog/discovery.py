"""Keyword search, facet filters and summary statistics for the dataset registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    contains,
    count,
    desc,
    exists,
    explode,
    lit,
    lower,
    transform,
    trim,
    when,
)

from gleanery.operators.dedupe import top_n_per_key
from gleanery.sources.tables import load

# Registry columns required for searching and browsing.
SEARCH_SCHEMA = """id string, name string, category string, description string,
    tags array<string>, geography array<string>"""


def search(registry: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per matching (term, entry) pair.

    Terms match as case-insensitive substrings of the name, the description or any tag.
    """

    def contains_term(text: Column) -> Column:
        return coalesce(contains(lower(text), lower("term")), lit(False))

    return (
        registry.withColumn("term", explode(lit(list(dict.fromkeys(terms)))))
        .select(
            "term",
            "id",
            "name",
            contains_term(col("name")).alias("in_name"),
            contains_term(col("description")).alias("in_description"),
            coalesce(exists("tags", contains_term), lit(False)).alias("in_tags"),
        )
        .filter("in_name OR in_description OR in_tags")
    )


def has_facets(category: str | None = None, geography: str | None = None) -> Column:
    """Build a predicate for entries with exactly this `category` that list this `geography`.

    A facet set to None is ignored.
    """
    condition = lit(True)
    if category is not None:
        condition &= col("category") == category
    if geography is not None:
        condition &= array_contains("geography", geography)
    return condition


def category_totals(registry: DataFrame) -> DataFrame:
    """Count datasets and reported records per category, plus a grand total flagged `is_total`."""
    per_category = registry.groupBy("category").agg(
        count("*").alias("datasets"), F.sum("metrics.records").alias("total_records")
    )
    grand_total = per_category.agg(F.sum("datasets"), F.sum("total_records"))
    category_rows = per_category.select(lit(False).alias("is_total"), "*")
    return category_rows.union(grand_total.select(lit(True), lit(None), "*")).fillna(0)


def registry_keyword_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("real estate", "temperature"),
) -> DataFrame:
    """Return the datasets matching each keyword, with flags for the fields that matched."""
    return search(load(spark, data_dir, "dataset_registry"), terms)


def registry_facet_filter(
    spark: SparkSession,
    data_dir: str,
    category: str = "climate",
    geography: str = "XAR",
) -> DataFrame:
    """Return the datasets matching the category, the geography and both, in a single scan."""
    facets = {
        "category": has_facets(category=category),
        "geography": has_facets(geography=geography),
        "both": has_facets(category, geography),
    }
    matched_facets = array_compact(
        array(*[when(condition, name) for name, condition in facets.items()])
    )
    registry = load(spark, data_dir, "dataset_registry")
    return registry.select(
        explode(matched_facets).alias("facet"), "id", "name", "category"
    )


def registry_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's per-category and overall totals."""
    return category_totals(load(spark, data_dir, "dataset_registry"))


def registry_top_tags(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top tags per category, trimmed and lowercased. An entry counts once per tag."""
    normalized_tags = array_distinct(transform("tags", lambda tag: lower(trim(tag))))
    tag_counts = (
        load(spark, data_dir, "dataset_registry")
        .select("category", explode(normalized_tags).alias("tag"))
        .filter(col("tag") != "")
        .groupBy("category", "tag")
        .agg(count("*").alias("datasets"))
    )
    top_tags = top_n_per_key(
        tag_counts, ["category"], [desc("datasets"), "tag"], top_n, "place"
    )
    return top_tags.select("category", "place", "tag", "datasets")
