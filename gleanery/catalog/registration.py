"""Register published datasets in the central index so consumers can discover and read them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, lit, max_by, struct

from gleanery.catalog.discovery import search
from gleanery.catalog.index import publish_index, read_totals, ceil_megabytes
from gleanery.climate.feed import CLIMATE
from gleanery.countries.extract import COUNTRIES, extract_countries
from gleanery.functions.times import utc_date
from gleanery.listings.history import publish_history
from gleanery.plans.dataset import Dataset
from gleanery.session import run_concurrently
from gleanery.sources.files import Folder, join_path
from gleanery.sources.json_files import read_json
from gleanery.sources.tables import RUN_TIME, load
from gleanery.sources.versioned import TableReader
from gleanery.workspace import new_scratch_dir


def describe(dataset: Dataset) -> DataFrame:
    """Build a dataset's index entry from its manifest, snapshot history and data files."""
    manifest, table = dataset.manifest, dataset.table
    current_snapshot = table.head()
    metric_dfs = [
        table.history().select("snapshot_id", utc_date(col("created_at")).alias("day")),
        table.read(current_snapshot).agg(count("*").alias("records")),
        table.files(current_snapshot).select("length"),
    ]
    size_mb = ceil_megabytes(coalesce(F.sum("length"), lit(0)))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    ).agg(
        lit(manifest.dataset_id).alias("id"),
        lit(manifest.name).alias("name"),
        lit(manifest.category).cast("string").alias("category"),
        lit(manifest.description).cast("string").alias("description"),
        lit([*manifest.tags]).cast("array<string>").alias("tags"),
        lit([*manifest.geography]).cast("array<string>").alias("geography"),
        lit(Folder(dataset.spark, dataset.location).address()).alias("location"),
        struct(F.sum("records").alias("records"), size_mb.alias("file_size_mb")).alias(
            "metrics"
        ),
        count("day").alias("snapshots"),
        F.min("day").alias("created"),
        max_by("day", "snapshot_id").alias("updated"),
    )


def register(datasets: Sequence[Dataset], index_location: str) -> DataFrame:
    """Upsert published datasets into the index by id and return the updated index."""
    spark = datasets[0].spark
    entries = reduce(DataFrame.union, map(describe, datasets))
    if Folder(spark, index_location).exists("datasets"):
        existing_entries = read_json(
            spark, join_path(index_location, "datasets"), entries.schema
        )
        upserted_ids = [dataset.manifest.dataset_id for dataset in datasets]
        entries = entries.union(existing_entries.filter(~col("id").isin(upserted_ids)))
    return publish_index(entries.hint("rebalance"), index_location)


def read_entry_dataset(spark: SparkSession, entry: Row) -> DataFrame:
    """Read the current snapshot of the dataset that an index entry points to."""
    return TableReader(spark, entry["location"]).read()


def datasets_publish_register(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    tag: str = "Temperature",
) -> DataFrame:
    """Publish and register the three datasets, then return the index with `tag` matches flagged."""
    root = output_root or new_scratch_dir(spark, "datasets")
    countries = Dataset(spark, COUNTRIES, root)
    climate = Dataset(spark, CLIMATE, root)

    def publish_countries() -> Dataset:
        if not countries.table.last_id():
            records = load(spark, data_dir, "country_feed")
            countries.publish(extract_countries(records, RUN_TIME), RUN_TIME)
        return countries

    def publish_climate() -> Dataset:
        for batch in ("climate_archive", "climate_revisions")[
            climate.table.last_id() :
        ]:
            climate.table.append(load(spark, data_dir, batch), at=RUN_TIME)
        return climate

    published_datasets = run_concurrently(
        spark,
        lambda: publish_history(spark, data_dir, root),
        publish_countries,
        publish_climate,
    )
    index_location = join_path(root, "registry")
    index = register(published_datasets, index_location)
    tag_matches = index.join(search(index, [tag]).filter("in_tags"), "id", "left_semi")
    # A match counts as found only if its table can be opened from the indexed location.
    found_ids = [
        entry["id"]
        for entry in tag_matches.toLocalIterator()
        if read_entry_dataset(spark, entry).columns
    ]
    grand_total = (
        read_totals(spark, index_location).filter("is_total").select("total_records")
    )
    return index.select(
        "id",
        "category",
        array_join("tags", ",").alias("tags"),
        "snapshots",
        "metrics.records",
        "created",
        "updated",
        "metrics.file_size_mb",
        grand_total.scalar().alias("total_records"),
        col("id").isin(found_ids).alias("found"),
    )
