"""Keep a downstream replica in sync through change data capture (CDC) instead of full reloads.

In addition to its key and value columns, the replica stores `inserted_at` (run time of the row's
last insert), `changed_at` (run time of its last insert or update) and that last `operation`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gleanery.operators.changes import DELETE, INSERT
from gleanery.operators.reduction import MergeableAggregation
from gleanery.plans.refresh import merge
from gleanery.sources.parquet import Layout
from gleanery.sources.snapshot import Snapshot
from gleanery.sources.versioned import VersionedTable

_PROGRESS_KEY = "change sets"


def open_replica_table(
    spark: SparkSession, location: str, schema_ddl: str, keys: Sequence[str]
) -> VersionedTable:
    """Open the replica table at `location`. The latest change event per key determines its row."""
    aggregation = MergeableAggregation(
        keys,
        latest="changed_at",
        greatest=["inserted_at"],
        keep=f"operation != '{DELETE}'",
    )
    schema_ddl = (
        f"{schema_ddl}, inserted_at timestamp, changed_at timestamp, operation string"
    )
    return VersionedTable(spark, location, schema_ddl, Layout(reduction=aggregation))


def apply_changes(
    replica: VersionedTable, changes_df: DataFrame, **publish_kwargs
) -> Snapshot:
    """Merge a batch of change events, which may span several runs, into `replica`.

    Reapplying the latest change set is idempotent.
    """
    run_time = col("extracted_at")
    events_df = changes_df.withColumns(
        {
            "inserted_at": when(col("operation") == INSERT, run_time),
            "changed_at": run_time,
        }
    )
    return merge(replica, events_df, **publish_kwargs)


def sync_replica(
    replica: VersionedTable, changes_df: DataFrame, up_to_run: int
) -> Snapshot:
    """Apply all pending change sets up to and including `up_to_run` to `replica`.

    A replica that is several runs behind catches up in a single merge. This is a no-op if it is
    already up to date.
    """
    snapshot = replica.head()
    last_applied_run = snapshot.progress.get(_PROGRESS_KEY, 0)
    if up_to_run <= last_applied_run:
        return snapshot
    pending_df = changes_df.filter(col("run").between(last_applied_run + 1, up_to_run))
    return apply_changes(replica, pending_df, progress={_PROGRESS_KEY: up_to_run})
