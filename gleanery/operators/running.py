"""Running totals, ranks and as-of lookups that avoid sorting an entire key in one task.

A regular window sends each key to a single task, and an unpartitioned window sends all rows to
one. Here the ordering column is split into ranges of roughly equal size. Windows are partitioned
by key and range, and each is seeded with the total of the preceding ranges, which is computed from
one aggregate row per range.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    col,
    get,
    lit,
    pmod,
    rank,
    spark_partition_id,
    try_add,
    when,
    xxhash64,
)

from gleanery.session import get_shuffle_partitions

# An aggregate that can merge its own partial results: `F.sum`, `F.min` or `F.max`.
AggregateFunction = Callable[[str], Column]

_RANGE_COLUMN = "_range"
_ROLE_COLUMN = "_role"
# Sort order for rows at the same position. A range's seed row has a null role and sorts first.
_EVENT, _PROBE = 0, 1
_SAMPLES_PER_RANGE = 500


@dataclass(frozen=True)
class Ranges:
    """Range partitioning of an integer column. Boundaries affect load balance, never results.

    Attributes:
        cuts: the inclusive upper bound of every range but the last, in ascending order, mapped to
            the number of ranges that the rows with exactly that value would fill.
    """

    column: str
    cuts: Mapping[float, int]

    @classmethod
    def balancing(cls, df: DataFrame, column: str) -> "Ranges":
        """Build one range per shuffle partition, each with roughly the same number of rows."""
        num_ranges = max(get_shuffle_partitions(df.sparkSession), 2)
        # Quantile summaries are merged in a single task, so compute them on a bounded sample.
        fraction = min(_SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1), 1.0)
        sample = df.select(column).sample(fraction, seed=0)
        quantiles = sample.approxQuantile(
            column, [n / num_ranges for n in range(1, num_ranges)], 0.1 / num_ranges
        )
        return cls(column, Counter(quantiles or [0.0]))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the index of the range that each row falls in."""
        splits = [
            -math.inf,
            *[math.nextafter(bound, math.inf) for bound in self.cuts],
            math.inf,
        ]
        return Bucketizer(
            splits=splits, inputCol=self.column, outputCol=_RANGE_COLUMN
        ).transform(df)

    def is_last(self) -> Column:
        """Return whether a row's value is its range's upper bound, as every hot value is."""
        value = col(self.column)
        current_double = value.cast("double")
        next_double = try_add(value, lit(1)).cast("double")
        # Beyond 53 bits, several integers map to one double; only the largest is the upper bound.
        return current_double.isin(list(self.cuts)) & ~next_double.eqNullSafe(
            current_double
        )

    def tasks_for_last(self) -> Column:
        """Return the number of tasks to use for the rows at the upper bound of this row's range."""
        return get(lit(list(self.cuts.values())), col(_RANGE_COLUMN).cast("int"))


def _accumulate_within_ranges(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, AggregateFunction],
    frame_end: int,
) -> DataFrame:
    """Compute running `aggregates` over a window frame that ends at `frame_end`.

    The result includes an extra seed row per key and range, with nulls in the `order_by` columns.
    """
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*keys, _RANGE_COLUMN)
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_ranges)
                for name, agg_fn in aggregates.items()
            }
        )
    )
    running_window = (
        Window.partitionBy(xxhash64(*keys, _RANGE_COLUMN), *keys, _RANGE_COLUMN)
        .orderBy(*map(asc_nulls_first, order_by))
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    seeded = bucketed.unionByName(seed_rows, allowMissingColumns=True)
    return seeded.withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in aggregates.items()}
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    ranges: Ranges,
    aggregates: Mapping[str, AggregateFunction],
    *,
    include_own: bool = True,
) -> DataFrame:
    """Replace each column in `aggregates` with its running aggregate per key.

    Rows are ordered by `ranges.column`, which must be non-null and unique within a key. If
    `include_own` is false, the current row is excluded and each key's first row has null totals.
    """
    frame_end = Window.currentRow if include_own else -1
    accumulated = _accumulate_within_ranges(
        ranges.assign(df), keys, [ranges.column], aggregates, frame_end
    )
    return accumulated.filter(col(ranges.column).isNotNull()).drop(_RANGE_COLUMN)


def with_totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_column: str,
    aggregates: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Add to each probe the `aggregates` of its key's events at or before its `order_column` value.

    With `F.max` over a struct whose first field is `order_column`, this is an as-of join. Probes
    and events are unioned and sorted rather than joined, so the cost is one shuffle of both.
    `order_column` must be non-null. Identical rows go to the same partition, so deduplicate the
    probes first if they may contain duplicates.
    """
    timeline = probes.withColumn(_ROLE_COLUMN, lit(_PROBE)).unionByName(
        events.select(
            *keys, order_column, *aggregates, lit(_EVENT).alias(_ROLE_COLUMN)
        ),
        allowMissingColumns=True,
    )
    ranges = Ranges.balancing(timeline, order_column)

    # Any number of rows may tie at a range's upper bound. Their order is irrelevant as long as
    # events precede probes, so salt them into fractional ranges between this range and the next.
    num_salts = ranges.tasks_for_last()
    salt = col(_ROLE_COLUMN) * num_salts + pmod(xxhash64(*timeline.columns), num_salts)
    range_offset = when(ranges.is_last(), (salt + 1) / (2 * num_salts + 1)).otherwise(
        0.0
    )
    bucketed = ranges.assign(timeline).withColumn(
        _RANGE_COLUMN, col(_RANGE_COLUMN) + range_offset
    )

    accumulated = _accumulate_within_ranges(
        bucketed, keys, [order_column, _ROLE_COLUMN], aggregates, Window.currentRow
    )
    return accumulated.filter(col(_ROLE_COLUMN) == _PROBE).drop(
        _RANGE_COLUMN, _ROLE_COLUMN
    )


def rank_ascending(df: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Add `rank_column`: 1 plus the number of rows with a smaller integer in `column`."""
    ranges = Ranges.balancing(df, column)
    # Each upper bound gets its own bucket. Its rows all tie, so they can be split across tasks.
    bucket_id = (col(_RANGE_COLUMN) * 2).cast("int") + ranges.is_last().cast("int")
    bucketed = ranges.assign(df).withColumn(_RANGE_COLUMN, bucket_id)
    bucket_sizes = dict(bucketed.groupBy(_RANGE_COLUMN).count().collect())
    bucket_ids = range(2 * len(ranges.cuts))
    rank_offsets = lit(
        [0, *accumulate(bucket_sizes.get(n, 0) for n in bucket_ids)]
    ).cast("array<bigint>")
    local_rank = rank().over(
        Window.partitionBy(_RANGE_COLUMN, "_share").orderBy(column)
    )
    salted = bucketed.withColumn("_share", when(ranges.is_last(), spark_partition_id()))
    return salted.withColumn(
        rank_column, rank_offsets[col(_RANGE_COLUMN)] + local_rank
    ).drop(_RANGE_COLUMN, "_share")


def rank_descending(df: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Add `rank_column`: 1 plus the number of rows with a larger integer in `column`."""
    # Bitwise NOT reverses the order and, unlike negation, cannot overflow.
    inverted = df.withColumn("_reversed", bitwise_not(column))
    return rank_ascending(inverted, "_reversed", rank_column).drop("_reversed")
