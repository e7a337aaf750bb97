"""Co-locate rows by both key and table partition in a single shuffle.

When a table's keys determine its partitions, rows can be evenly range-partitioned by partition
and key. Each task sorts its range once, compares the rows for each key and writes the result.
These pre-partitioned rows keep their derived partition keys as columns, so Spark knows they are
already sorted for the write.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from gleanery.operators.columns import conform_to_schema
from gleanery.operators.dedupe import deduplicate_by_key
from gleanery.session import get_shuffle_partitions
from gleanery.sources.parquet import Layout, repartition_for_write, write_parquet

# Keys are counted in hash buckets small enough that a skewed key dominates its bucket.
_GROUPS_PER_RANGE = 4


def can_range_partition(
    layout: Layout, keys: Sequence[str], schema: StructType
) -> bool:
    """Return whether `keys` alone determine a row's partition and the layout has no sort order."""
    partition_keys = layout.decided_by(keys, schema).folders
    return (
        bool(partition_keys)
        and len(partition_keys) == len(layout.folders)
        and not layout.descending
    )


def _with_derived_columns(rows: DataFrame, layout: Layout) -> DataFrame:
    return rows.withColumns({key: expr(sql) for key, sql in layout.derived.items()})


class KeyRangePartitioner:
    """Range-partitions `rows` by table partition and key, planned from one pass over the keys.

    A key cannot span ranges, so the caller must first deduplicate or separate out skewed keys:
    those whose hash bucket averages more than `rows_per_key` rows per key.

    Attributes:
        crowded: a predicate matching rows with a skewed key.
        crowded_share: the approximate fraction of keys flagged as skewed.
        within: the expressions to put before the keys in a window's `partitionBy` so that the
            rows stay pre-partitioned.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], layout: Layout, rows_per_key: int
    ):
        self._keys, self._layout = keys, layout
        # Hashes compare faster than strings, and hashing the first key clusters related rows in files.
        self.within = [*layout.folders, xxhash64(keys[0])]
        # With this many ranges, duplicates make a task no larger than in a shuffle of distinct keys.
        max_ranges = rows_per_key * get_shuffle_partitions(rows.sparkSession)
        key_hash = xxhash64(*keys)
        bucket = pmod(key_hash, lit(_GROUPS_PER_RANGE * max_ranges))
        count_exprs = count("*").alias("rows"), approx_count_distinct(
            key_hash, rsd=0.1
        ).alias("keys")
        bucket_stats = rows.groupBy(bucket.alias("number")).agg(*count_exprs).collect()
        skewed_buckets = [
            b["number"] for b in bucket_stats if b["rows"] > rows_per_key * b["keys"]
        ]
        self.crowded = bucket.isin(skewed_buckets)
        self.crowded_share = len(skewed_buckets) / max(len(bucket_stats), 1)
        self._ranges = min(
            max_ranges,
            sum(b["rows"] for b in bucket_stats) // layout.row_group_rows + 1,
        )

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Range-partition `rows` and add the derived partition columns."""
        layout = self._layout
        partition_exprs = [
            expr(layout.derived.get(key, f"`{key}`")) for key in layout.folders
        ]
        partitioned_df = rows.repartitionByRange(
            self._ranges, *partition_exprs, *self._keys
        )
        return _with_derived_columns(partitioned_df, layout)


def deduplicate_and_partition(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    layout: Layout,
) -> DataFrame:
    """Apply `deduplicate_by_key` and return the result pre-partitioned for `layout`.

    Above two rows per key, it is cheaper to deduplicate first and shuffle the result again.
    Skewed keys are handled that way, so none of them can overload a task.
    """
    partitioner = can_range_partition(
        layout, keys, rows.schema
    ) and KeyRangePartitioner(rows, keys, layout, rows_per_key=2)
    if not partitioner or partitioner.crowded_share > 0.25:
        return _with_derived_columns(
            repartition_for_write(deduplicate_by_key(rows, keys, order_by), layout),
            layout,
        )
    if partitioner.crowded_share:
        deduplicated_df = deduplicate_by_key(
            rows.filter(partitioner.crowded), keys, order_by
        )
        rows = rows.filter(~partitioner.crowded).unionByName(deduplicated_df)
    return deduplicate_by_key(
        partitioner.shuffle(rows), keys, order_by, partitioner.within
    )


def write_prepartitioned(
    rows: DataFrame, location: str, schema: StructType, layout: Layout
) -> int:
    """Conform pre-partitioned `rows` to `schema` and call `write_parquet` without a shuffle."""
    write_schema = StructType([*schema, *(rows.schema[key] for key in layout.derived)])
    write_layout = replace(layout, derived={key: f"`{key}`" for key in layout.derived})
    return write_parquet(
        conform_to_schema(rows, write_schema), location, write_layout, grouped=True
    )
