"""Run the extraction job for any built-in dataset by id."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from gleanery.climate.feed import NAMED_CLIMATE, clean_readings
from gleanery.countries.extract import COUNTRIES, extract_countries
from gleanery.listings.records import LISTINGS, extract_listings
from gleanery.plans.dataset import Dataset
from gleanery.plans.recipe import Recipe
from gleanery.session import run_concurrently
from gleanery.sources.files import join_path
from gleanery.sources.json_files import read_records
from gleanery.sources.tables import RUN_TIME, SCHEMAS
from gleanery.workspace import new_scratch_dir


def _extract_climate(feed: DataFrame, _run_time: datetime) -> DataFrame:
    return clean_readings(feed, NAMED_CLIMATE.keys, NAMED_CLIMATE.layout)


RECIPES = {
    manifest.dataset_id: Recipe(
        manifest,
        f"{table}.parquet",
        extract,
        source_schema=SCHEMAS[table],
        placed=placed,
    )
    for manifest, table, extract, placed in (
        (LISTINGS, "tile_responses", extract_listings, False),
        (COUNTRIES, "country_feed", extract_countries, False),
        (NAMED_CLIMATE, "station_readings", _extract_climate, True),
    )
}


def run_dataset(
    spark: SparkSession,
    dataset_id: str,
    data_dir: str,
    output_root: str,
    run_time: datetime,
) -> DataFrame:
    """Extract one dataset and publish it to its own directory under `output_root`.

    Returns a single summary row with `staged_records`, from the exported metadata, and
    `total_records`, counted from the published table.
    """
    if dataset_id not in RECIPES:
        raise ValueError(
            f"unknown dataset {dataset_id!r}; choose from {', '.join(RECIPES)}"
        )
    recipe = RECIPES[dataset_id]
    dataset = Dataset(spark, recipe.manifest, output_root)
    records = read_records(
        spark, join_path(data_dir, recipe.source), recipe.source_schema
    )
    summary = recipe.run(dataset, records, run_time)
    return dataset.metadata().select(
        "dataset_id",
        lit(summary.status).alias("status"),
        "dataset_name",
        substring_index("base_path", "/", -1).alias("location"),
        col("total_records").alias("staged_records"),
        lit(summary.total_records).cast("bigint").alias("total_records"),
        col("last_updated").alias("extracted_at"),
    )


def datasets_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run all extractions with the same `run_time` and return one summary row per dataset."""
    root = output_root or new_scratch_dir(spark, "datasets")
    jobs = [
        partial(run_dataset, spark, dataset_id, data_dir, root, run_time)
        for dataset_id in RECIPES
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *jobs))
