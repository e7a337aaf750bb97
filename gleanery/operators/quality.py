"""Data quality checks that validate a table against its manifest. Each returns a report."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from gleanery.functions.geometry import in_bbox
from gleanery.functions.rows import all_not_null, fingerprint
from gleanery.functions.times import hours_between, to_utc
from gleanery.operators.joins import lookup

BYTES_PER_MB = 1_000_000
# Maximum dataset age (30 days), unless overridden in the manifest.
DEFAULT_FRESHNESS_HOURS = 720


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *, wide: bool = False
) -> DataFrame:
    """Report each duplicate or null-containing key with `problem`, `row_count` and `distinct_rows`.

    Args:
        wide: compare rows by hash to avoid shuffling large values.
    """
    value_columns = [name for name in df.columns if name not in keys]
    distinct_row_counts = df.groupBy(
        *keys, *([fingerprint(df, value_columns)] if wide else value_columns)
    ).agg(count("*").alias("_copies"))
    violation = when(~all_not_null(keys), "null_key").when(
        col("row_count") > 1, "repeated_key"
    )
    return (
        distinct_row_counts.groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .select(*keys, violation.alias("problem"), "row_count", "distinct_rows")
        .filter(col("problem").isNotNull())
    )


def find_schema_violations(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate `df` against the expected schema, returning one row per `field`.

    Each row reports whether the field is `present`, and counts its nulls (`missing`) and the
    values that cannot be cast to the expected type (`unfit`).
    """

    def build_field_stats(name: str, data_type) -> Column:
        is_present = name in df.columns
        value = col(name) if is_present else lit(None)
        return struct(
            lit(name).alias("field"),
            lit(is_present).alias("present"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing"),
            count_if(value.isNotNull() & value.try_cast(data_type).isNull()).alias(
                "unfit"
            ),
        )

    field_stats = array(
        *[build_field_stats(field.name, field.dataType) for field in expected_schema]
    )
    return df.agg(field_stats.alias("_fields")).select(inline("_fields"))


def build_volume_report(sizes: DataFrame) -> DataFrame:
    """Compare each dataset's `records` and `size_bytes` with their expected values.

    A ratio is null unless `expected_records` or `expected_file_size_mb` is positive.
    """

    def ratio(actual: Column, expected_column: str) -> Column:
        return when(col(expected_column) > 0, actual / col(expected_column))

    size_mb = col("size_bytes") / BYTES_PER_MB
    return sizes.select(
        "dataset_id",
        "records",
        size_mb.alias("size_mb"),
        ratio(col("records"), "expected_records").alias("record_ratio"),
        ratio(size_mb, "expected_file_size_mb").alias("size_ratio"),
        (col("records") == 0).alias("is_empty"),
    )


def build_freshness_report(updates: DataFrame, now: datetime) -> DataFrame:
    """Compare the age of each dataset's `last_updated` with its `freshness_hours`."""
    age = hours_between(col("last_updated"), lit(to_utc(now)))
    max_age = coalesce("freshness_hours", lit(DEFAULT_FRESHNESS_HOURS))
    state = when(age.isNull(), "never").when(age > max_age, "stale").otherwise("fresh")
    return updates.select(
        "dataset_id",
        "last_updated",
        age.alias("age_hours"),
        max_age.alias("limit_hours"),
        state.alias("state"),
    )


def build_coverage_report(
    points: DataFrame,
    boxes: DataFrame,
    region_column: str,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Count points that lack coordinates or fall outside their region's box, by group and region.

    `swapped` counts the outside points that would be inside if longitude and latitude were
    swapped. Both `swapped` and `outside` are null for a region with no bounding box.
    """
    longitude = col("longitude")
    latitude = col("latitude")
    has_coordinates = all_not_null(["longitude", "latitude"])
    is_outside = has_coordinates & ~in_bbox(longitude, latitude)
    has_box = count("min_lon") > 0
    return (
        lookup(points, boxes, [region_column])
        .groupBy(*group_columns, region_column)
        .agg(
            count("*").alias("row_count"),
            count_if(~has_coordinates).alias("unplaced"),
            when(has_box, count_if(is_outside)).alias("outside"),
            when(has_box, count_if(is_outside & in_bbox(latitude, longitude))).alias(
                "swapped"
            ),
        )
    )
