"""Stream the snapshot log to track each dataset's current version in the registry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from gleanery.operators.reduction import MergeableAggregation
from gleanery.plans.dataset import Dataset, Manifest
from gleanery.plans.refresh import merge
from gleanery.sources.parquet import Layout
from gleanery.sources.snapshot import Snapshot
from gleanery.sources.tables import load
from gleanery.sources.versioned import VersionedTable
from gleanery.streaming.replay import replay
from gleanery.streaming.sink import build_multi_table_writer

_LATEST_SNAPSHOT_REDUCTION = MergeableAggregation(
    ["dataset_id"], latest="current_snapshot_id", summed=["snapshots"]
)
CURRENT_VERSIONS = Manifest(
    dataset_id="current_versions",
    name="The current version of each dataset",
    fields="""dataset_id string, current_snapshot_id bigint, updated_at timestamp,
        operation string, snapshots bigint, listed boolean, category string""",
    keys=("dataset_id",),
    layout=Layout(reduction=_LATEST_SNAPSHOT_REDUCTION),
)


def follow_writes(
    log: DataFrame, registry: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Upsert each dataset's highest logged snapshot ID and its registry category into `table`."""
    lookup_df = registry.selectExpr("id AS dataset_id", "true AS listed", "category")

    def upsert_latest(
        target: VersionedTable, batch_df: DataFrame, **publish_kwargs
    ) -> Snapshot:
        # Aggregate to one row per dataset first to avoid skew on the join key.
        latest_df = _LATEST_SNAPSHOT_REDUCTION.combine(batch_df).join(
            lookup_df, "dataset_id", "left"
        )
        return merge(target, latest_df.fillna(False, ["listed"]), **publish_kwargs)

    commits_df = log.select(
        "dataset_id",
        col("snapshot_id").alias("current_snapshot_id"),
        col("created_at").alias("updated_at"),
        "operation",
        lit(1).alias("snapshots"),
    )
    return build_multi_table_writer(commits_df, {table: upsert_latest})


def stream_registry_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot log in arbitrary order and return each dataset's current version."""
    table = Dataset(spark, CURRENT_VERSIONS).table
    registry = load(spark, data_dir, "dataset_registry")
    log = load(spark, data_dir, "snapshot_log")
    replay(log, partial(follow_writes, registry=registry, table=table))
    return table.read(table.head())
