"""Projection and sorting helpers for cases where `withColumn` and `orderBy` are not enough."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, desc_nulls_last, explode, spark_partition_id
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name, in schema order. A missing column raises an error."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, evaluating it only once per row.

    Catalyst inlines an ordinary column's expression into every downstream filter that references
    it. It cannot do so with the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def sort_descending_skew_safe(df: DataFrame, column: str) -> DataFrame:
    """Sort by `column` descending, breaking ties by partition id so a hot key can span tasks."""
    return df.orderBy(desc_nulls_last(column), spark_partition_id())
