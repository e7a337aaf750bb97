"""Many-to-one lookup joins that allow Spark to split skewed keys.

Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits
skewed partitions across tasks. It only splits them if both sides come directly from a shuffle,
which is not the case for a side that was just aggregated by the join key. A null-safe join
condition hashes differently from the aggregation, which forces that shuffle back into the plan.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from gleanery.functions.rows import all_not_null
from gleanery.session import get_shuffle_partitions
from gleanery.sources.placement import KeyRangePartitioner

# Session config key and default for the maximum size of broadcast keys, in bytes.
BROADCAST_THRESHOLD_CONF = "spark.gleanery.broadcastKeyBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Spark's memory overhead per value.
_OVERHEAD_BYTES = 24
# Keys with at least this fraction of the rows are salted. Less frequent keys are left to AQE.
_HOT_KEY_FRACTION = 0.01


def lookup(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with at most one row per key, using null-safe equality."""
    renamed = per_key.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    join_condition = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return rows.join(renamed, join_condition, how).drop(
        *[f"_other_{key}" for key in keys]
    )


def salted_lookup(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run `lookup` as a sort-merge join, salting the hot keys in `rows`.

    Spark detects skew by compressed size, so it misses hot keys whose rows compress well.
    Detecting hot keys costs one extra pass over the key columns of `rows`.
    """
    key_hash = xxhash64(*keys)
    sampled = rows.select(key_hash.alias("key")).sample(0.01, seed=0)
    (hot_key_hashes,) = sampled.freqItems(["key"], _HOT_KEY_FRACTION).first()
    num_salts = when(
        key_hash.isin(hot_key_hashes), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = per_key.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def _estimate_total_bytes(rows: DataFrame) -> Column:
    lengths = [octet_length(col(name).cast("string")) for name in rows.columns]
    row_bytes = sum(coalesce(length, lit(0)) + _OVERHEAD_BYTES for length in lengths)
    return coalesce(F.sum(row_bytes), lit(0))


def measured_lookup(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup` as a broadcast join if `per_key` fits the threshold, else as a salted join."""
    if per_key.agg(_estimate_total_bytes(per_key)).first()[
        0
    ] <= _get_broadcast_threshold(rows):
        return lookup(rows, broadcast(per_key), keys, how)
    return salted_lookup(rows, per_key, keys, how)


class BatchKeys:
    """The keys of a batch, for semi and anti joins against a potentially much larger table.

    AQE only discovers that the keys can be broadcast after it has started shuffling the table.
    Measuring their size up front avoids that shuffle. Keys that contain a null never match.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str]):
        self._names = list(keys)
        self._keys = batch.select(*keys).filter(all_not_null(keys))

    @cached_property
    def are_few(self) -> bool:
        """Whether the keys are small enough to broadcast, so the filtered table is not shuffled."""
        threshold = _get_broadcast_threshold(self._keys)
        size_expr = _estimate_total_bytes(self._keys)
        distinct_ratio = try_divide(approx_count_distinct(xxhash64("*")), count("*"))
        # One shuffle-free pass decides most cases. The estimate can only rule out a broadcast.
        total_bytes, approx_distinct_bytes = self._keys.agg(
            size_expr, size_expr * distinct_ratio
        ).first()
        if total_bytes <= threshold:
            return True
        return (
            approx_distinct_bytes <= threshold
            and self._keys.distinct().agg(size_expr).first()[0] <= threshold
        )

    def matched(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch."""
        return self._filter(rows, "left_semi")

    def unmatched(
        self, rows: DataFrame, partitioner: KeyRangePartitioner | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the batch.

        Args:
            partitioner: compare keys within its ranges, leaving the result partitioned by output
                directory. `rows` must not contain any of the partitioner's hot (`crowded`) keys.
        """
        if partitioner is None:
            return self._filter(rows, "left_anti")
        keys = self._keys.filter(~partitioner.crowded).withColumn(
            "_in_batch", lit(True)
        )
        combined = partitioner.shuffle(rows.unionByName(keys, allowMissingColumns=True))
        in_batch = F.max("_in_batch").over(
            Window.partitionBy(*partitioner.within, *self._names)
        )
        return (
            combined.withColumn("_in_batch", in_batch)
            .filter(isnull("_in_batch"))
            .drop("_in_batch")
        )

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        keys = self._keys.distinct()
        if self.are_few:
            return rows.join(broadcast(keys), self._names, how).select(*rows.columns)
        return salted_lookup(rows, keys, self._names, how)
