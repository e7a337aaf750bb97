"""Write strategies for refreshing a published table. Each publishes exactly one version.

Only partitions that contain affected rows are rewritten. If the batch has few keys, the unchanged
rows in those partitions are copied without a shuffle. With many keys, they are shuffled once if
the keys determine the partition, and twice otherwise.

Key-based refreshes read their batch more than once. Materialize an expensive or non-deterministic
batch first, for example with `temporary_table`. Extra keyword arguments are passed to
`VersionedTable.publish`.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gleanery.operators.columns import conform_to_schema
from gleanery.operators.dedupe import deduplicate_by_key
from gleanery.operators.joins import BatchKeys
from gleanery.sources.placement import KeyRangePartitioner, can_range_partition
from gleanery.sources.snapshot import Snapshot
from gleanery.sources.versioned import PartitionRewrite, VersionedTable

HighWaterMark = date | int | None

_FOLDED = "rows folded"
_ADDED = "rows added since"
# Compact once the rows added since the last compaction reach this multiple of the compacted size.
_COMPACTION_RATIO = 3
# One match is enough to mark a partition for rewrite, so probe with this many batch keys first.
_PROBE_ROWS = 1000


def _stage_rewrite(
    table: VersionedTable,
    rewrite: PartitionRewrite,
    retained_df: DataFrame,
    new_df: DataFrame | None = None,
    *,
    shuffled: bool = False,
    placed: DataFrame | None = None,
) -> Snapshot:
    """Stage a rewrite's retained and new rows. Set `shuffled` if a join shuffled `retained_df`."""
    if rewrite.arranged and not shuffled:
        return table.stage(rewrite.draft, new_df, copied=retained_df, placed=placed)
    output_df = (
        retained_df
        if new_df is None
        else retained_df.unionByName(conform_to_schema(new_df, retained_df.schema))
    )
    return table.stage(rewrite.draft, output_df, placed=placed)


def _plan_shared_ranges(
    rewrite: PartitionRewrite, batch: DataFrame, keys: Sequence[str]
) -> KeyRangePartitioner | None:
    """Return a range partitioner that lets the key join and the write share a shuffle, or None."""
    existing_keys = rewrite.rows.select(*keys)
    batch_keys = batch.select(*keys)
    layout = rewrite.draft.layout
    # Equal keys of different types hash differently, so they could land in different partitions.
    is_compatible = existing_keys.dtypes == batch_keys.dtypes and can_range_partition(
        layout, keys, rewrite.rows.schema
    )
    if not is_compatible or layout.reduction or existing_keys.isEmpty():
        return None
    # A key usually has an existing row, a new row or both.
    return KeyRangePartitioner(
        existing_keys.union(batch_keys), keys, layout, rows_per_key=3
    )


def _exclude_where(df: DataFrame, condition: Column) -> DataFrame:
    return df.filter(~coalesce(condition, lit(False)))


def get_high_water_mark(
    df: DataFrame, cursor: str, default: HighWaterMark = None
) -> HighWaterMark:
    """Return the maximum of a date or numeric column, or `default` if it has no non-null values."""
    (high_water_mark,) = df.agg(F.max(cursor)).first()
    return default if high_water_mark is None else high_water_mark


def stage_incremental_append(
    table: VersionedTable, batch: DataFrame, cursor: str, default: HighWaterMark = None
) -> Snapshot:
    """Stage an unpublished version for `append_incremental`, with the high-water mark in `details`."""
    base = table.head()
    # Rows from the last incremental load have the highest cursor values, so skip the full scan.
    last_write_has_max = base.details.get("cursor") == cursor and base.rows_written > 0
    existing_df = table.read_written(base) if last_write_has_max else table.read(base)
    high_water_mark = (
        get_high_water_mark(existing_df, cursor, default) if base.paths else default
    )
    new_df = batch.filter(
        col(cursor).isNotNull()
        if high_water_mark is None
        else col(cursor) > high_water_mark
    )
    details = {
        "cursor": cursor,
        "mark": None if high_water_mark is None else str(high_water_mark),
    }
    return table.stage(base.successor("append", details=details), new_df)


def append_incremental(
    table: VersionedTable,
    batch: DataFrame,
    cursor: str,
    default: HighWaterMark = None,
    **publishing,
) -> Snapshot:
    """Append the rows whose `cursor` is strictly greater than the table's high-water mark.

    An empty table uses `default`. If that is None, all rows with a non-null cursor are appended.
    """
    return table.publish(
        stage_incremental_append(table, batch, cursor, default), **publishing
    )


def insert_missing(
    table: VersionedTable,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] = (),
    *,
    keys_decide_folder: bool = False,
    **publishing,
) -> Snapshot:
    """Append one row for each key not yet in the table. Batch keys must not contain nulls.

    Args:
        order: tie-breaker for batch rows that share a key; unnecessary for exact duplicates.
        keys_decide_folder: whether rows with the same key always land in the same partition, even
            if the table is partitioned by other columns. Allows pruning all other partitions.
    """
    base = table.head()
    candidates_df = batch.withColumn("_is_new", lit(True))
    if base.paths:
        existing_df = table.read(
            base, alongside=batch if keys_decide_folder else batch.select(*keys)
        )
        batch_keys = BatchKeys(batch, keys)
        existing_keys = (
            batch_keys.matched(existing_df) if batch_keys.are_few else existing_df
        ).select(*keys)
        flagged_keys = existing_keys.withColumn("_is_new", lit(False))
        candidates_df = candidates_df.unionByName(
            flagged_keys, allowMissingColumns=True
        )
    # Existing keys sort before batch rows, so one shuffle drops both existing keys and duplicates.
    new_df = deduplicate_by_key(candidates_df, keys, ["_is_new", *order]).filter(
        "_is_new"
    )
    return table.publish(table.stage(base.successor("append"), new_df), **publishing)


def upsert(
    table: VersionedTable, batch: DataFrame, keys: Sequence[str], **publishing
) -> Snapshot:
    """Delete every existing row whose key is in `batch`, and insert the whole batch.

    Keys need not be unique on either side: upserting by station replaces all rows for that
    station. Keys containing a null never match.
    """
    draft = table.head().successor("upsert")
    batch_keys = BatchKeys(batch, keys)
    if not draft.paths:
        return table.publish(table.stage(draft, batch), **publishing)
    probe_keys = batch.select(*keys).limit(_PROBE_ROWS)
    probe = (
        BatchKeys(probe_keys, keys).matched
        if probe_keys.count() == _PROBE_ROWS
        else None
    )
    rewrite = table.take_out(
        draft, batch_keys.matched, alongside=batch.select(*keys), probe=probe
    )
    existing_df = rewrite.rows
    partitioned_df = None
    shuffled = not batch_keys.are_few
    if shuffled and (partitioner := _plan_shared_ranges(rewrite, batch, keys)):
        partitioned_df = batch_keys.unmatched(
            existing_df.filter(~partitioner.crowded), partitioner
        )
        existing_df = existing_df.filter(partitioner.crowded)
        batch_keys = BatchKeys(batch.filter(partitioner.crowded), keys)
    retained_df = batch_keys.unmatched(existing_df)
    staged = _stage_rewrite(
        table, rewrite, retained_df, batch, shuffled=shuffled, placed=partitioned_df
    )
    return table.publish(staged, **publishing)


def merge(table: VersionedTable, batch: DataFrame, **publishing) -> Snapshot:
    """Merge `batch` into a table whose layout defines a reduction, using merge-on-read.

    The batch is pre-aggregated and appended, so the cost depends only on its size, and readers
    finish the aggregation. Occasionally the whole table is compacted instead. Compaction becomes
    less frequent as the table grows, keeping total write amplification below 3x.
    """
    draft = table.head().successor("upsert")
    aggregation = draft.layout.reduction
    new_df = conform_to_schema(batch, draft.schema)
    compacted_count, added_count = (
        draft.progress.get(key, 0) for key in (_FOLDED, _ADDED)
    )
    if added_count < _COMPACTION_RATIO * compacted_count:
        staged = table.stage(draft, aggregation.combine(new_df))
        row_counts = {_ADDED: added_count + staged.rows_written}
    else:
        compacted_df = aggregation.combine(table.read(draft).union(new_df)).filter(
            aggregation.keep
        )
        staged = table.stage(draft.holding(()), compacted_df)
        row_counts = {_FOLDED: staged.rows_written, _ADDED: 0}
    return table.publish(
        replace(staged, progress={**staged.progress, **row_counts}), **publishing
    )


def delete_where(table: VersionedTable, condition: Column, **publishing) -> Snapshot:
    """Delete the rows where `condition` is true. Rows where it is null are retained."""
    rewrite = table.take_out(
        table.head().successor("delete"), lambda df: df.filter(condition)
    )
    retained_df = _exclude_where(rewrite.rows, condition)
    return table.publish(_stage_rewrite(table, rewrite, retained_df), **publishing)


def replace_where(
    table: VersionedTable, condition: Column, batch: DataFrame, **publishing
) -> Snapshot:
    """Replace the existing rows that match `condition` with the rows of `batch` that match it."""
    rewrite = table.take_out(
        table.head().successor("upsert"), lambda df: df.filter(condition)
    )
    retained_df = _exclude_where(rewrite.rows, condition)
    return table.publish(
        _stage_rewrite(table, rewrite, retained_df, batch.filter(condition)),
        **publishing,
    )
