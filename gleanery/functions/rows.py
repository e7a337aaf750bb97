"""Row-level expressions over multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex
from pyspark.sql.types import DoubleType


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash of `columns` for null-safe row comparison.

    Use it to avoid shuffling wide values that are needed only for comparison.
    """
    schema = df.schema
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    normalized_columns = [
        (
            (col(name) + 0.0).alias(name)
            if schema[name].dataType == DoubleType()
            else col(name)
        )
        for name in columns
    ]
    json_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return unhex(sha2(to_json(struct(*normalized_columns), json_options), 256))


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all `columns` are non-null."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).isNotNull()
    return condition
