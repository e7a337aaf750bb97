"""Read and write compressed Parquet with Hive-style (`key=value`) partitioning."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    substr,
    unhex,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from gleanery.operators.reduction import MergeableAggregation
from gleanery.sources.files import join_path

_SAFE_PARTITION_VALUE_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]*\z"
_HEX_PREFIX = "~"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """The physical storage layout of a table.

    Attributes:
        folders: the partition keys, outermost first.
        derived: SQL expressions for partition keys that are not table columns, such as
            `year(date)` or `hash_bucket_sql("id", 64)`.
        descending: a column sorted in descending order across the files of each partition.
        row_group_rows: the maximum number of rows per Parquet row group.
        reduction: the merge-on-read aggregation that combines a key's rows from multiple writes.
    """

    folders: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    descending: str | None = None
    row_group_rows: int = 100_000
    reduction: MergeableAggregation | None = None

    @classmethod
    def from_dict(cls, values: Mapping) -> "Layout":
        """Deserialize a layout from a manifest or snapshot metadata."""
        reduction = values.get("reduction") and MergeableAggregation(
            **values["reduction"]
        )
        return cls(**{**values, "reduction": reduction})

    def decided_by(self, columns: Collection[str], schema: StructType) -> "Layout":
        """Return a layout with only the partition keys computable from `columns` alone."""
        other_columns = {name.lower() for name in schema.names if name not in columns}
        tokens_by_key = {
            k: re.findall(r"\w+", self.derived.get(k, k).lower()) for k in self.folders
        }
        keys = [
            key for key in self.folders if other_columns.isdisjoint(tokens_by_key[key])
        ]
        return Layout(
            keys, {key: sql for key, sql in self.derived.items() if key in keys}
        )


def hash_bucket_sql(column: str, num_buckets: int) -> str:
    """Build the SQL for a hash bucket partition key, so an upsert touches few partitions."""
    return f"pmod(xxhash64({column}), {num_buckets})"


def encode_partition_value(value: Column) -> Column:
    """Encode a string as a partition value, leaving path-safe values unchanged.

    Other values are hex-encoded, because Spark reads an empty partition value back as
    null and file systems handle spaces and accents inconsistently.
    """
    return when(value.rlike(_SAFE_PARTITION_VALUE_PATTERN), value).otherwise(
        concat(lit(_HEX_PREFIX), F.hex(value))
    )


def _decode_partition_value(value: Column) -> Column:
    decoded = unhex(substr(value, lit(2))).cast("string")
    return when(value.startswith(_HEX_PREFIX), decoded).otherwise(value)


def _get_string_partition_columns(schema: StructType, layout: Layout) -> list[str]:
    return [
        f.name
        for f in schema
        if f.name in layout.folders and f.dataType == StringType()
    ]


def _with_partition_columns(df: DataFrame, layout: Layout) -> DataFrame:
    encoded_columns = {
        key: encode_partition_value(col(key))
        for key in _get_string_partition_columns(df.schema, layout)
    }
    return df.withColumns(
        {**encoded_columns, **{key: expr(sql) for key, sql in layout.derived.items()}}
    )


def _partition_path(keys: Sequence[str]) -> Column:
    values = [
        coalesce(col(key).cast("string"), lit(_NULL_PARTITION_VALUE)) for key in keys
    ]
    return concat_ws(
        "/", *[concat(lit(f"{k}="), value) for k, value in zip(keys, values)]
    )


def _collect_partition_paths(df: DataFrame, layout: Layout) -> list[str]:
    """Return the relative paths of the partitions that `df` would be written to."""
    partitions_df = (
        _with_partition_columns(df, layout).select(*layout.folders).distinct()
    )
    return sorted(
        path
        for (path,) in partitions_df.select(_partition_path(layout.folders)).collect()
    )


def repartition_for_write(
    df: DataFrame, layout: Layout, outer_keys: Sequence[str] = ()
) -> DataFrame:
    """Shuffle `df` so small table partitions get one file and large ones are split across tasks."""
    keys = [*outer_keys, *layout.folders]
    keyed_df = df.withColumns({key: expr(sql) for key, sql in layout.derived.items()})
    if layout.descending:
        # Break ties by input partition ID so a long run of equal values can span several ranges.
        sort_columns = [*keys, desc(layout.descending), "_origin"]
        keyed_df = keyed_df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(*sort_columns)
    elif keys:
        keyed_df = keyed_df.hint("rebalance", *keys)
    return keyed_df.drop("_origin", *layout.derived)


def write_parquet(
    df: DataFrame,
    location: str,
    layout: Layout = Layout(),
    *,
    outer_keys: Sequence[str] = (),
    grouped: bool = False,
) -> int:
    """Append `df` to `location` as ZSTD Parquet and return the number of rows written.

    Args:
        outer_keys: columns of `df` to partition by ahead of the layout's partition keys.
        grouped: skip the shuffle because `df` is already distributed as by `repartition_for_write`.
    """
    keys = [*outer_keys, *layout.folders]
    sort_columns = [*keys, desc(layout.descending)] if layout.descending else keys
    df = df if grouped else repartition_for_write(df, layout, outer_keys)
    # Count rows in the write stage, where retried tasks are not double-counted.
    observation = Observation()
    df = _with_partition_columns(df, layout).observe(
        observation, count("*").alias("rows")
    )
    if sort_columns:
        df = df.sortWithinPartitions(*sort_columns)
    (
        df.write.mode("append")
        .option("compression", "zstd")
        .option("parquet.block.row.count.limit", layout.row_group_rows)
        .partitionBy(*keys)
        .parquet(str(location))
    )
    return observation.get["rows"]


def read_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    layout: Layout = Layout(),
    *,
    below: Sequence[str] = ("",),
    outer_keys: Sequence[str] = (),
    alongside: DataFrame | None = None,
    excluded: Sequence[str] = (),
    folder_column: str | None = None,
) -> DataFrame:
    """Read data written by `write_parquet`. Filters on partition keys enable partition pruning.

    Args:
        below: the subdirectories to read, at any depth.
        alongside: read only the partitions that this DataFrame's rows map to, using the
            partition keys computable from its columns.
        excluded: the relative paths of leaf partitions to skip.
        folder_column: the name of an extra column holding each row's relative partition path.
    """
    if not below:
        extra_fields = (
            [StructField(folder_column, StringType())] if folder_column else []
        )
        null_columns = [
            lit(None).cast(f.dataType).alias(f.name) for f in (*schema, *extra_fields)
        ]
        return spark.range(1).select(null_columns).limit(0)

    hidden_fields = [
        StructField(key, StringType()) for key in (*outer_keys, *layout.derived)
    ]
    reader = spark.read.schema(StructType([*schema, *hidden_fields])).option(
        "basePath", str(location)
    )
    df = reader.parquet(*[join_path(location, path) for path in below])
    partition_path = _partition_path([*outer_keys, *layout.folders])
    if excluded:
        df = df.filter(~partition_path.isin(*excluded))
    if (
        alongside is not None
        and (pruning_layout := layout.decided_by(alongside.columns, schema)).folders
    ):
        typed_df = alongside.withColumns(
            {
                f.name: col(f.name).cast(f.dataType)
                for f in schema
                if f.name in alongside.columns
            }
        )
        df = df.filter(
            _partition_path(pruning_layout.folders).isin(
                _collect_partition_paths(typed_df, pruning_layout)
            )
        )
    encoded_columns = _get_string_partition_columns(schema, layout)
    columns = [
        _decode_partition_value(col(n)).alias(n) if n in encoded_columns else f"`{n}`"
        for n in schema.names
    ]
    return df.select(
        *columns, *([partition_path.alias(folder_column)] if folder_column else [])
    )
