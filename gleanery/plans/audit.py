"""Data quality checks that validate a published table against its manifest."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from gleanery.functions.geometry import in_bbox
from gleanery.functions.times import hours_between, to_utc
from gleanery.operators.joins import measured_lookup
from gleanery.operators.quality import (
    BYTES_PER_MB,
    find_key_violations,
    find_schema_violations,
)
from gleanery.plans.dataset import Dataset, Manifest
from gleanery.sources.arrow_files import read_file_schemas
from gleanery.sources.snapshot import Snapshot

# Expected sizes are estimates. A table passes if it is within this factor of them.
_SIZE_TOLERANCE = 2
_POINT_COLUMNS = ("longitude", "latitude")


def _build_check(
    name: str, observed: Column, expected: float | None, passed: Column
) -> Column:
    return struct(
        lit(name).alias("check"),
        observed.cast("double").alias("observed"),
        lit(expected).cast("double").alias("expected"),
        coalesce(passed, lit(False)).alias("passed"),
    )


def _check_no_violations(name: str, violation_count: Column) -> Column:
    count = coalesce(violation_count, lit(0))
    return _build_check(name, count, 0, count == 0)


def _check_within_tolerance(name: str, size: Column, expected: int | None) -> Column:
    if not expected:
        return _build_check(name, size, None, size > 0)
    within_tolerance = size.between(
        expected / _SIZE_TOLERANCE, expected * _SIZE_TOLERANCE
    )
    return _build_check(name, size, expected, within_tolerance)


def _run_checks(df: DataFrame, *checks: Column) -> DataFrame:
    return df.agg(array(*checks).alias("_checks")).select(inline("_checks"))


def _find_schema_mismatches(
    dataset: Dataset, snapshot: Snapshot
) -> tuple[set[str], set[str]]:
    """Return the columns missing from any file and those with a type mismatch in any file."""
    types, path = col("types"), col("path")
    column_checks = [
        struct(
            lit(column.name).alias("name"),
            (types[column.name].isNull() & ~path.contains(f"/{column.name}=")).alias(
                "lacks"
            ),
            (types[column.name] != column.dataType.simpleString()).alias("differs"),
        )
        for column in snapshot.schema
    ]
    file_schemas_df = read_file_schemas(dataset.table.files(snapshot))
    results = file_schemas_df.select(inline(array(*column_checks))).distinct().collect()
    return {row.name for row in results if row.lacks}, {
        row.name for row in results if row.differs
    }


def _check_coverage(
    df: DataFrame, manifest: Manifest, country_bboxes: DataFrame | None
) -> DataFrame:
    bounds = {name: lit(value) for name, value in manifest.coverage.items()}
    if country_bboxes is not None:
        df = measured_lookup(
            df.select("country", *_POINT_COLUMNS), country_bboxes, ["country"]
        )
        bounds = {name: coalesce(name, value) for name, value in bounds.items()}
    outside_count = count_if(~in_bbox(*map(col, _POINT_COLUMNS)))
    return _run_checks(
        df.withColumns(bounds), _check_no_violations("outside_coverage", outside_count)
    )


def _check_record_count(dataset: Dataset, snapshot: Snapshot) -> Column:
    expected = dataset.manifest.expected_records
    count = F.count("*")
    if expected or snapshot.parent_snapshot_id not in dataset.table.kept_ids():
        return _check_within_tolerance("records", count, expected)
    previous_count = dataset.table.read(snapshot.parent_snapshot_id).count()
    return _build_check(
        "records", count, previous_count, count * _SIZE_TOLERANCE > previous_count
    )


def audit_dataset(
    dataset: Dataset, now: datetime, country_bboxes: DataFrame | None = None
) -> DataFrame:
    """Audit the current version, returning `observed`, `expected` and `passed` for each `check`.

    Column names and types are read from each file's Parquet footer. Freshness is measured from
    the latest `extracted_at`, or from the version's creation time if that column is missing.
    Coverage and file size are checked only if the manifest declares them. Without an expected
    record count, the table must have more than half as many rows as the previous version.

    Args:
        country_bboxes: a bounding box per `country`, overriding the manifest's coverage.
    """
    manifest = dataset.manifest
    snapshot = dataset.table.head()
    missing_columns, mistyped_columns = _find_schema_mismatches(dataset, snapshot)
    # Drop columns stored with the wrong type, since reading them would fail.
    df = dataset.table.read(snapshot).drop(*mistyped_columns)
    field_name = col("field")
    is_missing = field_name.isin([*missing_columns]) | ~(
        col("present") | field_name.isin([*mistyped_columns])
    )
    last_updated = (
        F.max("extracted_at")
        if "extracted_at" in df.columns
        else lit(snapshot.created_at)
    )
    age = hours_between(last_updated, lit(to_utc(now)))
    max_age = manifest.freshness_hours
    results = [
        _run_checks(
            df,
            _check_record_count(dataset, snapshot),
            _build_check("age_hours", age, max_age, age <= max_age),
        ),
        _run_checks(
            find_schema_violations(df, StructType.fromDDL(manifest.fields)),
            _check_no_violations("absent_columns", count_if(is_missing)),
            _check_no_violations("mistyped_columns", lit(len(mistyped_columns))),
            _check_no_violations("unfit_values", F.sum("unfit")),
        ),
    ]
    if manifest.keys and set(manifest.keys) <= set(df.columns):
        key_violations_df = find_key_violations(
            df.select(*manifest.keys), manifest.keys
        )
        null_check = _check_no_violations(
            "null_keys", count_if(col("problem") == "null_key")
        )
        duplicate_check = _check_no_violations(
            "repeated_keys", count_if(col("problem") == "repeated_key")
        )
        results.append(_run_checks(key_violations_df, null_check, duplicate_check))
    if manifest.coverage and set(_POINT_COLUMNS) <= set(df.columns):
        results.append(_check_coverage(df, manifest, country_bboxes))
    if expected_mb := manifest.expected_file_size_mb:
        size_check = _check_within_tolerance(
            "size_mb", ceil(F.sum("length") / BYTES_PER_MB), expected_mb
        )
        results.append(_run_checks(dataset.table.files(snapshot), size_check))
    report_df = reduce(DataFrame.unionByName, results)
    return report_df.select(lit(manifest.dataset_id).alias("dataset_id"), "*")
