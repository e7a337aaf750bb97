"""An exactly-once `foreachBatch` sink for versioned tables."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gleanery.session import run_concurrently
from gleanery.sources.snapshot import Snapshot
from gleanery.sources.versioned import VersionedTable
from gleanery.workspace import temporary_table

# Called as `update(table, batch_df, progress=...)`; commits one snapshot recording the progress.
TableUpdate = Callable[..., Snapshot]
# Every micro-batch writes small files, so compact after this many snapshots.
COMPACT_EVERY = 100
_COMPACTED_VERSION_KEY = "compacted in version"


def build_multi_table_writer(
    stream_df: DataFrame, updates: Mapping[VersionedTable, TableUpdate]
) -> DataStreamWriter:
    """Build a writer that passes every micro-batch to each table's update function.

    Spark replays the in-flight batch after a restart. The batch ID is committed in the same
    snapshot as its rows, so each table can skip batches it has already applied.
    With multiple target tables, the batch is materialized first to avoid recomputing it.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        with (
            temporary_table(spark, batch_df)
            if len(updates) > 1
            else nullcontext(batch_df)
        ) as df:
            pending_updates = [
                partial(update, table, df, progress={progress_key: batch_id})
                for table, update in updates.items()
                if table.head().progress.get(progress_key, -1) < batch_id
            ]
            run_concurrently(spark, *pending_updates)
        for table in updates:
            head = table.head()
            last_compaction_id = head.progress.get(_COMPACTED_VERSION_KEY, 0)
            if head.snapshot_id - last_compaction_id >= COMPACT_EVERY:
                table.compact(
                    last_compaction_id,
                    progress={_COMPACTED_VERSION_KEY: head.snapshot_id + 1},
                )

    return stream_df.writeStream.foreachBatch(process_batch)
