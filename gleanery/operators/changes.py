"""Change detection between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    lit,
    struct,
    when,
)

from gleanery.functions.rows import all_not_null

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def diff_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key that was inserted, deleted or updated between `old` and `new`.

    Rows with the same key are assumed identical and deduplicated, and rows with a null in any key
    column are dropped. Shared columns not in `ignore` are compared with null-safe equality. The
    result has the keys, `operation`, `changed_columns` for updates, and each side's row as the
    structs `old` and `new`.
    """

    def deduplicate_and_nest(df: DataFrame, name: str) -> DataFrame:
        value_columns = [column for column in df.columns if column not in keys]
        deduplicated = df.filter(all_not_null(keys)).dropDuplicates(list(keys))
        return deduplicated.select(*keys, struct(*value_columns).alias(name))

    excluded_columns = {*keys, *ignore}
    column_diffs = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), lit(name))
        for name in new.columns
        if name in old.columns and name not in excluded_columns
    ]
    in_both = col("old").isNotNull() & col("new").isNotNull()
    changed_columns = when(in_both, array_compact(array(*column_diffs)))
    operation = (
        when(in_both, UPDATE).when(col("old").isNull(), INSERT).otherwise(DELETE)
    )
    return (
        deduplicate_and_nest(old, "old")
        .join(deduplicate_and_nest(new, "new"), list(keys), "full")
        .select(
            *keys,
            operation.alias("operation"),
            changed_columns.alias("changed_columns"),
            "old",
            "new",
        )
        .filter((col("operation") != UPDATE) | (array_size("changed_columns") > 0))
    )


def diff_multisets(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return combinations of `columns` whose row counts differ, with `operation` and `copies`."""
    weighted = new.select(*columns, lit(1).alias("_weight")).unionByName(
        old.select(*columns, lit(-1).alias("_weight"))
    )
    count_delta = col("_balance")
    return (
        weighted.groupBy(*columns)
        .agg(F.sum("_weight").alias("_balance"))
        .filter(count_delta != 0)
        .select(
            *columns,
            when(count_delta > 0, INSERT).otherwise(DELETE).alias("operation"),
            F.abs(count_delta).alias("copies"),
        )
    )


def count_changes(
    changes: DataFrame, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count `changes` per `operation` in a keyed diff, a multiset diff or a change feed."""
    total = F.sum("copies") if "copies" in changes.columns else count("*")
    return changes.groupBy(*group_by, "operation").agg(total.alias("changes"))
