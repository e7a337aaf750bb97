"""Flattening of arbitrarily nested JSON objects into one row per field."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    map_entries,
    substr,
)

from gleanery.functions.documents import is_object, json_type, variant_to_map
from gleanery.workspace import checkpointed, materialize_and_count


def _explode_next_level(df: DataFrame) -> DataFrame:
    """Return each input row, followed by one row per field of its `_unopened` value."""
    parent_placeholder = array(lit(None).cast("struct<key:string, value:variant>"))
    entries = concat(parent_placeholder, map_entries(variant_to_map(col("_unopened"))))
    return df.withColumn(
        "_member", explode(coalesce(entries, parent_placeholder))
    ).withColumns(
        {
            "path": concat("path", concat_ws(".", lit(""), "_member.key")),
            "_value": coalesce("_member.value", "_value"),
            "_unopened": col("_member.value"),
        }
    )


def explode_object_fields(documents: DataFrame, column: str) -> DataFrame:
    """Return one row per object field in a variant column, with its `path` and `json_type`.

    Nested objects are expanded; arrays are not. Each iteration expands two levels and checkpoints
    only the more deeply nested objects for the next. Other columns pass through unchanged.
    """
    passthrough_columns = [name for name in documents.columns if name != column]
    objects = documents.select(
        *passthrough_columns, lit("").alias("path"), col(column).alias("_unopened")
    )
    field_dfs, remaining = [], True
    while remaining:
        parents = objects.withColumn("_value", lit(None).cast("variant"))
        fields = _explode_next_level(_explode_next_level(parents)).filter(
            col("_value").isNotNull()
        )
        field_dfs.append(fields)
        nested_objects = fields.filter(is_object(col("_unopened")))
        objects, remaining = materialize_and_count(
            checkpointed, nested_objects.select(*objects.columns)
        )
    return reduce(DataFrame.unionByName, field_dfs).select(
        *passthrough_columns,
        substr("path", lit(2)).alias("path"),
        json_type(col("_value")).alias("json_type"),
    )
