"""Dataset manifests and the storage of each dataset's table and run metadata."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gleanery.operators.quality import DEFAULT_FRESHNESS_HOURS
from gleanery.sources.exports import new_export
from gleanery.sources.files import Folder, join_path
from gleanery.sources.parquet import Layout
from gleanery.sources.snapshot import Snapshot
from gleanery.sources.versioned import HISTORY, VersionedTable
from gleanery.workspace import new_scratch_dir

DATASET_ID = r"[A-Za-z0-9][\w.-]*"
# Number of versions to retain unless the manifest overrides it.
DEFAULT_RETENTION = 12

_logger = logging.getLogger(__name__)


class TooFewRecords(RuntimeError):
    """Raised when an extraction produces too few records to publish."""


@dataclass(frozen=True)
class Manifest:
    """A dataset's schema, metadata and data quality expectations.

    Attributes:
        fields: the published schema as DDL. Rows are conformed to it before writing.
        keys: the columns expected to uniquely identify a row.
        retention_snapshots: the number of versions `Dataset.expire_old_versions` retains.
        freshness_hours: the maximum allowed age of the latest version.
        coverage: the expected bounding box, as `min_lon`, `max_lon`, `min_lat` and `max_lat`.
        description, category, tags, geography: metadata the registry displays and searches.
    """

    dataset_id: str
    name: str
    fields: str
    keys: Sequence[str] = ()
    layout: Layout = Layout()
    retention_snapshots: int = DEFAULT_RETENTION
    freshness_hours: int = DEFAULT_FRESHNESS_HOURS
    expected_records: int | None = None
    expected_file_size_mb: int | None = None
    coverage: Mapping[str, float] | None = None
    description: str | None = None
    category: str | None = None
    tags: Sequence[str] = ()
    geography: Sequence[str] = ()

    def __post_init__(self):
        if not re.fullmatch(DATASET_ID, self.dataset_id):
            raise ValueError(f"{self.dataset_id!r} cannot name a dataset's own folder")


@dataclass(frozen=True)
class RunSummary:
    """The result of a run. `total_records` is recounted from the published table."""

    dataset_id: str
    dataset_name: str
    location: str
    snapshot_id: int
    rows_written: int
    total_records: int
    extracted_at: datetime
    status: str = "Export Complete"

    def __str__(self) -> str:
        return (
            f"{self.status}: {self.location} is at version {self.snapshot_id}, with "
            f"{self.total_records} records ({self.rows_written} written), "
            f"as of {self.extracted_at.isoformat()}"
        )


class Dataset:
    """A dataset stored in its own directory under `output_root`. It never writes outside it.

    `output_root` defaults to a new scratch directory on the cluster's shared storage.
    """

    def __init__(
        self, spark: SparkSession, manifest: Manifest, output_root: str | None = None
    ):
        self.spark = spark
        self.manifest = manifest
        self.root = str(output_root or new_scratch_dir(spark, "datasets"))
        self.location = join_path(self.root, manifest.dataset_id)
        self.table = VersionedTable(
            spark, self.location, manifest.fields, manifest.layout
        )

    def side_table(
        self, name: str, layout: Layout | None = None, fields: str | None = None
    ) -> VersionedTable:
        """Return an auxiliary table, such as one for raw responses or quarantined rows."""
        return VersionedTable(
            self.spark, join_path(self.location, name), fields, layout
        )

    def publish(
        self,
        rows: DataFrame,
        run_time: datetime | None = None,
        min_records: int | None = None,
        *,
        placed: bool = False,
    ) -> RunSummary:
        """Overwrite the table with `rows`, export the run metadata and return a run summary.

        With fewer than `min_records` rows, the run fails and the previous version stays current.
        By default it fails only if it would empty a non-empty table, as a source outage would.
        Set `placed` to skip the shuffle if `rows` is already partitioned for the manifest's layout.
        """
        base = self.table.head()
        empty_draft = self.table.emptied(base, rows.schema)
        draft = (
            self.table.stage(empty_draft, placed=rows)
            if placed
            else self.table.stage(empty_draft, rows)
        )
        if min_records is None:
            min_records = (
                0 if draft.rows_written or self.table.read(base).isEmpty() else 1
            )
        if draft.rows_written < min_records:
            raise TooFewRecords(
                f"only {draft.rows_written} records for {self.location}"
            )
        snapshot = self.table.publish(draft, at=run_time)
        self._export_metadata(snapshot)
        return self.summarize(snapshot)

    def summarize(self, snapshot: Snapshot) -> RunSummary:
        """Read a version back to count its rows, then log and return the run summary."""
        summary = RunSummary(
            dataset_id=self.manifest.dataset_id,
            dataset_name=self.manifest.name,
            location=self.location,
            snapshot_id=snapshot.snapshot_id,
            rows_written=snapshot.rows_written,
            total_records=self.table.read(snapshot.snapshot_id).count(),
            extracted_at=snapshot.created_at,
        )
        _logger.info("%s", summary)
        return summary

    def metadata(self) -> DataFrame:
        """Return the single metadata row exported by the last full refresh."""
        return self.spark.read.parquet(join_path(self.location, "metadata"))

    def expire_old_versions(self) -> list[str]:
        """Apply retention to the main and side tables, and return the paths now safe to delete."""
        dataset_dir = Folder(self.spark, self.location)
        side_table_names = [
            name
            for name in dataset_dir.names()
            if dataset_dir.exists(f"{name}/{HISTORY}")
        ]
        tables = [self.table, *map(self.side_table, side_table_names)]
        unused_paths = [
            p
            for table in tables
            for p in table.retain(self.manifest.retention_snapshots)
        ]
        for path in unused_paths:
            _logger.info("free to delete: %s", path)
        return unused_paths

    def _export_metadata(self, snapshot: Snapshot) -> None:
        columns = {
            "dataset_id": lit(self.manifest.dataset_id),
            "dataset_name": lit(self.manifest.name),
            "base_path": lit(self.location),
            "history_path": lit(join_path(self.location, HISTORY)),
            "data_path": lit(join_path(self.location, *snapshot.paths)),
            "total_records": lit(snapshot.rows_written).cast("bigint"),
            "last_updated": lit(snapshot.created_at),
            "note": lit(f"Published as version {snapshot.snapshot_id}"),
        }
        metadata_df = (
            self.spark.range(1, numPartitions=1).withColumns(columns).drop("id")
        )
        with new_export(self.spark, join_path(self.location, "metadata")) as export_dir:
            metadata_df.write.parquet(export_dir)
