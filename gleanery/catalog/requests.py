"""Resolve version requests to snapshots and estimate the most requested datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    try_to_date,
    unix_micros,
    when,
)

from gleanery.functions.times import end_of_utc_day
from gleanery.operators.running import with_totals_as_of
from gleanery.sources.tables import load
from gleanery.workspace import checkpointed

_MIN_SORT_KEY = -(2**63)
# This many counters keep the frequent-items sketch error below 0.2% of the total row count.
_MAX_TRACKED_DATASETS = 2000


def _dataset_id() -> Column:
    return substring_index("dataset_ref", "@", 1)


def _parse_tag_date() -> Column:
    """Parse a request's `@YYYYMMDD` tag as a date, returning null if it is missing or invalid."""
    digits = regexp_extract("dataset_ref", r"\A[^@]*@([0-9]{8})\z", 1)
    return try_to_date(nullif(digits, lit("")), "yyyyMMdd")


def _build_snapshot_timelines(snapshot_log: DataFrame) -> DataFrame:
    """Build two timelines per dataset, one keyed by snapshot id and one by creation time.

    Each timeline starts with a sentinel row that only marks the dataset as `_known`.
    """
    by_id = explode(lit([True, False])).alias("_by_id")
    sort_key = when(col("_by_id"), col("snapshot_id")).otherwise(
        unix_micros("created_at")
    )
    snapshots = snapshot_log.select("*", by_id).withColumns(
        {
            "_position": sort_key,
            "_newest": struct(sort_key, "snapshot_id", "created_at"),
        }
    )
    datasets = snapshot_log.select("dataset_id").distinct().select("*", by_id)
    sentinels = datasets.withColumns(
        {"_position": lit(_MIN_SORT_KEY), "_known": lit(True)}
    )
    return snapshots.unionByName(sentinels, allowMissingColumns=True)


def resolve_requests(requests: DataFrame, snapshot_log: DataFrame) -> DataFrame:
    """Resolve each distinct request to a snapshot, or report why it cannot be resolved.

    Only snapshots that existed at request time are eligible. Selector precedence is
    `snapshot_id`, then `as_of`, then a date tag. With no selector, the latest snapshot is used.
    """
    by_id = col("snapshot_id").isNotNull()
    by_tag = ~by_id & col("as_of").isNull() & col("dataset_ref").contains("@")
    as_of_time = least("requested_at", coalesce("as_of", end_of_utc_day(col("_day"))))
    parsed_requests = requests.withColumn(
        "_day", when(by_tag, _parse_tag_date())
    ).select(
        "request_id",
        "requested_at",
        _dataset_id().alias("dataset_id"),
        by_id.alias("_by_id"),
        coalesce("snapshot_id", unix_micros(as_of_time)).alias("_position"),
        (by_tag & col("_day").isNull()).alias("_bad_tag"),
    )
    joined_requests = with_totals_as_of(
        checkpointed(parsed_requests.distinct()),
        _build_snapshot_timelines(snapshot_log),
        ["dataset_id", "_by_id"],
        "_position",
        {"_newest": F.max, "_known": F.max},
    )

    candidate = col("_newest")
    matches_selector = ~col("_by_id") | (candidate["snapshot_id"] == col("_position"))
    existed_at_request = candidate["created_at"] <= col("requested_at")
    resolved_snapshot = when(
        matches_selector & existed_at_request & ~col("_bad_tag"), candidate
    )
    outcome = (
        when(col("_known").isNull(), "unknown_dataset")
        .when(col("_bad_tag"), "bad_tag")
        .when(resolved_snapshot.isNull(), "no_version")
        .otherwise("ok")
    )
    return joined_requests.select(
        "request_id",
        "dataset_id",
        outcome.alias("outcome"),
        resolved_snapshot["snapshot_id"].alias("resolved_snapshot_id"),
        resolved_snapshot["created_at"].alias("created_at"),
    )


def version_request_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged request to a snapshot by id, timestamp or tag, defaulting to latest."""
    requests, snapshot_log = (
        load(spark, data_dir, name) for name in ("version_requests", "snapshot_log")
    )
    return resolve_requests(requests, snapshot_log)


def approx_popular_datasets(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Estimate which datasets get at least `min_share` of requests, using a single-pass sketch.

    The default threshold includes every dataset with 1% or more and none with under 0.5%.
    """
    requests = load(spark, data_dir, "version_requests").filter(
        col("dataset_ref").isNotNull()
    )
    top_k = lit(int(1 / min_share) + 1)
    sketch = call_function(
        "approx_top_k", _dataset_id(), top_k, lit(_MAX_TRACKED_DATASETS)
    )
    return (
        requests.agg(sketch.alias("_top"), count("*").alias("_all"))
        .select("_all", inline("_top").alias("dataset_id", "requests"))
        .filter(col("requests") >= col("_all") * min_share)
        .drop("_all")
    )
