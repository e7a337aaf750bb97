"""Declarative aggregation that merges rows with the same key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, min_by, struct


@dataclass(frozen=True)
class MergeableAggregation:
    """An associative aggregation: merging partial results equals aggregating all rows at once.

    Attributes:
        latest, earliest: SQL ordering expression. The row with the maximum (`latest`) or minimum
            (`earliest`) value supplies all columns not listed in `summed` or `greatest`.
        keep: SQL predicate that is true for a live aggregated row and false for a tombstone.
    """

    keys: Sequence[str]
    latest: str | None = None
    earliest: str | None = None
    summed: Sequence[str] = ()
    greatest: Sequence[str] = ()
    keep: str = "true"

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key. Map-side partial aggregation prevents hot-key skew."""
        aggregates = [F.sum(name).alias(name) for name in self.summed]
        aggregates += [F.max(name).alias(name) for name in self.greatest]
        other_columns = df.drop(*self.keys, *self.summed, *self.greatest).columns
        if other_columns:
            select_by = min_by if self.earliest else max_by
            order_by = expr(f"struct({self.earliest or self.latest})")
            aggregates.append(
                select_by(struct(*other_columns), order_by).alias("_chosen")
            )
        aggregated = df.groupBy(*self.keys).agg(*aggregates)
        return aggregated.select(
            [f"_chosen.{n}" if n in other_columns else n for n in df.columns]
        )
