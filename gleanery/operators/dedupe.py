"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
    sort_prefix: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_column`.

    Null is treated as a key value. Spark applies the window group limit both before and after
    the shuffle, so each input task sends at most `n` rows per key, even for skewed keys.

    Args:
        sort_prefix: columns determined by the keys. Each output partition is sorted by them.
    """
    # Sorting is fastest when the 8-byte prefixes differ, which holds for hashes but not most IDs.
    window = Window.partitionBy(*(sort_prefix or [xxhash64(*keys)]), *keys).orderBy(
        *order_by
    )
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= n
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sort_prefix: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep the first row per key by `order_by`, which should break all ties between distinct rows."""
    return top_n_per_key(df, keys, order_by, 1, "_place", sort_prefix).drop("_place")
