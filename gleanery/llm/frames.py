"""DataFrame utilities shared by the LLM operators."""

import json
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, row_number, xxhash64

from gleanery.session import get_shuffle_partitions
from gleanery.sources.files import Folder
from gleanery.workspace import get_shared_dir

_METADATA_FILE = "_numbers.json"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be several megabytes, so check page sizes from the first row and keep row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any column of the same name."""
    struct_column = unique_column_name(df, "fields")
    df = df.withColumn(struct_column, struct)
    fields = df.schema[struct_column].dataType.names
    return df.withColumns({field: col(struct_column)[field] for field in fields}).drop(
        struct_column
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, location: str) -> DataFrame:
    """Write `df` as Parquet to a new location and read it back.

    Spark deletes the write's shuffle files immediately instead of waiting for garbage collection.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**_WRITE_OPTIONS).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def save_metadata(
    spark: SparkSession, location: str, **numbers: np.ndarray | int
) -> None:
    """Save small arrays and scalars in a JSON sidecar file for the table at `location`."""
    metadata = {name: np.asarray(values).tolist() for name, values in numbers.items()}
    Folder(spark, location).create(_METADATA_FILE, json.dumps(metadata))


def load_metadata(spark: SparkSession, location: str) -> dict[str, list | int]:
    """Load the values written by `save_metadata`."""
    return json.loads(Folder(spark, location).read_text(_METADATA_FILE))


def staging_area(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary directory shared by all executors and deleted when the context exits."""
    return Folder(spark, get_shared_dir(spark)).temporary_subfolder()


def number_rows_by_key(
    df: DataFrame, key: str, id_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Assign consecutive row numbers from 0 within each non-null `key`, even for skewed keys.

    Each key is salted with a hash of `id_columns` to spread its rows across tasks. Row numbers in
    each salt bucket are offset by the total size of the preceding buckets. The order is arbitrary
    but deterministic across task retries.
    """
    salt_column = unique_column_name(df, "share")
    offset_column = unique_column_name(df, "first")
    num_buckets = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(salt_column, pmod(xxhash64(*id_columns), lit(num_buckets)))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(salt_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sizes = salted.groupBy(key, salt_column).agg(count("*").alias(offset_column))
    bucket_offsets = bucket_sizes.withColumn(
        offset_column, coalesce(F.sum(offset_column).over(preceding_window), lit(0))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(key, salt_column).orderBy(*id_columns)) - 1
    )
    joined = salted.join(bucket_offsets.hint("merge"), [key, salt_column])
    return joined.withColumn(output_column, col(offset_column) + index_in_bucket).drop(
        salt_column, offset_column
    )
