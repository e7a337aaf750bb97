"""Snapshot history tables, with one full extract per run identified by `extracted_at`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gleanery.functions.rows import all_not_null, fingerprint
from gleanery.functions.times import from_micros, to_utc
from gleanery.operators.changes import DELETE, INSERT, UPDATE
from gleanery.operators.joins import lookup, measured_lookup
from gleanery.operators.running import rank_ascending
from gleanery.workspace import checkpointed

RUN_METADATA_COLUMNS = ("extracted_at", "year", "month")


def with_run_metadata(df: DataFrame, run_time: datetime) -> DataFrame:
    """Prepend columns for the run timestamp and its UTC year and month."""
    run_time_utc = to_utc(run_time)
    metadata = zip(
        RUN_METADATA_COLUMNS, (run_time_utc, run_time_utc.year, run_time_utc.month)
    )
    return df.select(*[lit(value).alias(name) for name, value in metadata], "*")


def get_latest_run(history: DataFrame) -> DataFrame:
    """Return the rows of the latest run."""
    return history.filter(
        col("extracted_at") == history.agg(F.max("extracted_at")).scalar()
    )


def get_latest_run_time(history: DataFrame) -> datetime | None:
    """Return the timestamp of the latest run, or None if there are no runs."""
    (micros,) = history.agg(unix_micros(F.max("extracted_at"))).first()
    return None if micros is None else from_micros(micros)


def get_run_at(history: DataFrame, run_time: datetime | None) -> DataFrame:
    """Return the rows extracted at exactly `run_time`."""
    return history.filter(col("extracted_at") == lit(run_time))


def with_run_numbers(history: DataFrame) -> DataFrame:
    """Add `run`, numbered chronologically from 1, and `next_run_at`, null for the latest run."""
    runs = history.select(unix_micros("extracted_at").alias("_micros")).distinct()
    ranked_runs = rank_ascending(checkpointed(runs), "_micros", "run")
    run_times = ranked_runs.select(
        "run", timestamp_micros("_micros").alias("extracted_at")
    )
    next_run_times = run_times.select(col("run") - 1, "extracted_at").toDF(
        "run", "next_run_at"
    )
    run_lookup = checkpointed(lookup(run_times, next_run_times, ["run"]))
    return measured_lookup(history, run_lookup, ["extracted_at"])


def _deduplicate_per_run(
    history: DataFrame, keys: Sequence[str], values: Sequence[Column | str]
):
    """Drop exact duplicates and keys containing nulls, leaving one row per key and run."""
    df = with_run_numbers(history).filter(all_not_null(keys))
    df = df.select(*keys, "run", "extracted_at", "next_run_at", *values)
    return df.distinct()


def _run_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("run")


def _previous_run_value(keys: Sequence[str], value: Column | str) -> Column:
    """Return the key's `value` in the previous run, or null if the key was absent from that run."""
    window = _run_window(keys)
    return when(lag("run").over(window) == col("run") - 1, lag(value).over(window))


def with_previous_run(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` per key and run, with the previous run's values in the `previous` struct."""
    df = _deduplicate_per_run(history, keys, columns)
    previous = _previous_run_value(keys, struct(*columns))
    return df.select(*keys, "extracted_at", *columns, previous.alias("previous"))


def build_change_feed(
    history: DataFrame, keys: Sequence[str], payload_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the inserts, updates and deletes between consecutive runs in a single pass.

    All columns except the run metadata are compared. The result contains the keys, `run`,
    `extracted_at`, `operation` and the new values of `payload_columns`, which are null for deletes.
    """
    other_columns = [
        name
        for name in history.columns
        if name not in {*keys, *RUN_METADATA_COLUMNS, *payload_columns}
    ]
    other_columns_hash = (
        fingerprint(history, other_columns) if other_columns else lit(0)
    )
    df = _deduplicate_per_run(
        history, keys, [*payload_columns, other_columns_hash.alias("_rest")]
    )
    current = struct(*payload_columns, "_rest")
    previous = _previous_run_value(keys, current)
    in_next_run = lead("run").over(_run_window(keys)).eqNullSafe(col("run") + 1)
    df = df.withColumns(
        {
            "_arrival": when(previous.isNull(), INSERT).when(
                previous != current, UPDATE
            ),
            "_departure": when(col("next_run_at").isNotNull() & ~in_next_run, DELETE),
        }
    )

    def build_change(run: Column, time_column: str, operation_column: str) -> Column:
        return struct(
            run.alias("run"),
            col(time_column).alias("extracted_at"),
            col(operation_column).alias("operation"),
        )

    candidate_changes = array(
        build_change(col("run"), "extracted_at", "_arrival"),
        build_change(col("run") + 1, "next_run_at", "_departure"),
    )
    changes = df.select(*keys, inline(candidate_changes), *payload_columns).filter(
        col("operation").isNotNull()
    )
    is_upsert = col("operation") != DELETE
    return changes.withColumns(
        {name: when(is_upsert, col(name)) for name in payload_columns}
    )


def build_validity_periods(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 rows by merging consecutive runs in which a key's `columns` are unchanged.

    `valid_from` is the timestamp of the period's first run, `valid_to` is that of the first run
    after the period (null if there is none yet), and `versions` is the number of runs it spans.
    """
    current = struct(*columns)
    is_period_start = ~_previous_run_value(keys, current).eqNullSafe(current)
    valid_from = F.max("_start").over(_run_window(keys))
    return (
        _deduplicate_per_run(history, keys, columns)
        .withColumn("_start", when(is_period_start, col("extracted_at")))
        .withColumn("valid_from", valid_from)
        .groupBy(*keys, "valid_from", *columns)
        .agg(
            max_by("next_run_at", "run").alias("valid_to"), count("*").alias("versions")
        )
        .select(*keys, "valid_from", "valid_to", "versions", *columns)
    )
