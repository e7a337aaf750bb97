"""Versioned Parquet tables with snapshot isolation and time travel.

Each write stores its rows in a new directory, then commits a small JSON snapshot file listing the
directories that make up the table. Readers only follow committed snapshots, so they never see a
partial write, and snapshots share unchanged directories. Data files are never modified or
deleted. A table supports one writer at a time; a concurrent writer hits a snapshot ID conflict.

    <location>/write_id=000001-5f3a.../country=XAR/year=2025/month=11/part-....parquet
    <location>/history/000001.json
"""

import bisect
import dataclasses
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import filterfalse, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    lit,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from gleanery.functions.times import to_utc
from gleanery.operators.columns import conform_to_schema
from gleanery.sources.files import Folder, join_path
from gleanery.sources.parquet import (
    Layout,
    repartition_for_write,
    read_parquet,
    write_parquet,
)
from gleanery.sources.placement import write_prepartitioned
from gleanery.sources.snapshot import (
    WRITE_ID_COLUMN,
    SnapshotProperties,
    Snapshot,
    is_own,
    write_of,
)

HISTORY = "history"
_FOLDER_COLUMN = "_folder"
_EXPIRED = "expired"
_HISTORY_SCHEMA = """snapshot_id bigint, created_at timestamp, parent_snapshot_id bigint,
    operation string, rows_written bigint, progress map<string, string>,
    details map<string, string>"""


class VersionNotFound(LookupError):
    """The requested version does not exist or has expired."""


class ConcurrentWrite(RuntimeError):
    """Another writer committed a snapshot after this write started."""


class PartitionRewrite(NamedTuple):
    """A draft snapshot with the partitions to rewrite removed, plus those partitions' rows.

    Attributes:
        arranged: whether the rows can be written back without a shuffle.
    """

    draft: Snapshot
    rows: DataFrame
    arranged: bool


def new_write_id(snapshot_id: int) -> str:
    """Generate a write ID that is unique across retries and concurrent writers."""
    return f"{snapshot_id:06d}-{uuid.uuid4().hex[:16]}"


def _snapshot_file_name(snapshot_id: int) -> str:
    return f"{snapshot_id:06d}.json"


def _referencing_snapshot_ids(snapshots: Sequence[Snapshot]) -> Column:
    """Return an array column with the IDs of the `snapshots` that reference a row's partition."""
    folder = col(_FOLDER_COLUMN)
    top_level_dir = substring_index(_FOLDER_COLUMN, "/", 1)
    write_path = when(folder.startswith(WRITE_ID_COLUMN), top_level_dir).otherwise(
        folder
    )
    snapshot_ids = [
        when(write_path.isin([*s.paths]) & ~folder.isin([*s.excluded]), s.snapshot_id)
        for s in snapshots
    ]
    return array_compact(array(*snapshot_ids)).cast("array<bigint>")


class TableReader:
    """Read-only access to a versioned table by its location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._root = Folder(spark, self.location)
        self._history = Folder(spark, join_path(self.location, HISTORY))

    def last_id(self) -> int:
        """Return the latest snapshot ID, or 0 if the table has no snapshots."""

        def is_unused(snapshot_id: int) -> bool:
            return not self._history.exists(_snapshot_file_name(snapshot_id))

        # IDs are contiguous, so an exponential search avoids listing a stream's long history.
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def kept_ids(self) -> range:
        """Return the IDs of the retained (unexpired) snapshots, oldest first."""
        last_expired_id = max(map(int, self._history.names(_EXPIRED)), default=0)
        return range(last_expired_id + 1, self.last_id() + 1)

    def snapshots(self) -> list[Snapshot]:
        """Return the retained snapshots, oldest first."""
        return [self._load(snapshot_id) for snapshot_id in self.kept_ids()]

    def snapshot(self, snapshot_id: int | None = None) -> Snapshot:
        """Return the snapshot with the given ID, or the latest by default."""
        retained_ids = self.kept_ids()
        if not retained_ids:
            raise VersionNotFound(f"{self.location} has no published version")
        if snapshot_id is not None and snapshot_id not in retained_ids:
            raise VersionNotFound(f"{self.location} has no version {snapshot_id}")
        return self._load(snapshot_id or retained_ids[-1])

    def snapshot_as_of(self, timestamp: datetime) -> Snapshot:
        """Return the latest snapshot created at or before `timestamp`."""
        candidates_df = self.history().filter(col("created_at") <= to_utc(timestamp))
        latest = candidates_df.orderBy(desc("created_at"), desc("snapshot_id")).first()
        if latest is None:
            raise VersionNotFound(f"{self.location} has no version as of {timestamp}")
        return self._load(latest.snapshot_id)

    def head(self) -> Snapshot:
        """Return the current snapshot."""
        return self.snapshot()

    def history(self) -> DataFrame:
        """Return one row per retained snapshot: ID, timestamp, parent, operation and metadata."""
        snapshot_files = [
            join_path(self._history.location, _snapshot_file_name(n))
            for n in self.kept_ids()
        ]
        return self.spark.read.schema(_HISTORY_SCHEMA).json(snapshot_files)

    def read(
        self, version: Snapshot | int | None = None, alongside: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot (the latest by default), scanning only its own files.

        Args:
            alongside: prune the scan to the partitions matching this DataFrame's partition values.
        """
        snapshot = version if isinstance(version, Snapshot) else self.snapshot(version)
        rows = self._scan(snapshot, alongside)
        reduction = snapshot.layout.reduction
        return reduction.combine(rows).filter(reduction.keep) if reduction else rows

    def read_written(self, snapshot: Snapshot) -> DataFrame:
        """Read only the rows written by this snapshot's commit, such as an appended batch."""
        return self._scan(
            snapshot.holding(snapshot.paths[-1:] if snapshot.rows_written else ())
        )

    def read_every_version(self) -> DataFrame:
        """Read the stored rows of all retained snapshots, tagged with their `snapshot_id`.

        Partitions shared by several snapshots are scanned once.
        """
        return self._per_version(lambda rows: rows)

    def version_sizes(self) -> DataFrame:
        """Return the `snapshot_id` and stored `row_count` of each non-empty retained snapshot."""
        partition_counts_df = self._per_version(
            lambda rows: rows.groupBy(_FOLDER_COLUMN).count()
        )
        return partition_counts_df.groupBy("snapshot_id").agg(
            F.sum("count").alias("row_count")
        )

    def read_all_files(self) -> DataFrame:
        """Read every data file in the table directory: current, superseded or uncommitted."""
        return self._scan(self.head().holding(self._write_folders(), excluded=()))

    def files(self, snapshot: Snapshot) -> DataFrame:
        """Return the `path` and `length` in bytes of each data file in a snapshot."""
        paths = [
            join_path(self.location, p) if is_own(p) else p for p in snapshot.paths
        ]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        folder = regexp_extract("path", f"({WRITE_ID_COLUMN}=.*)/[^/]+$", 1)
        return files_df.filter(~folder.isin([*snapshot.excluded])).select(
            "path", "length"
        )

    def unused_paths(self) -> list[str]:
        """List paths no retained snapshot references. Safe to delete while no write is running."""
        retained = self.snapshots()
        unused = {
            *self._write_folders(),
            *(folder for s in retained for folder in s.excluded),
        }
        for snapshot in retained:
            paths, excluded = set(snapshot.paths), set(snapshot.excluded)
            unused = {f for f in unused if write_of(f) not in paths or f in excluded}
        return [join_path(self.location, folder) for folder in sorted(unused)]

    def _load(self, snapshot_id: int) -> Snapshot:
        return Snapshot.from_json(
            self._history.read_text(_snapshot_file_name(snapshot_id))
        )

    def _write_folders(self) -> list[str]:
        return list(filter(is_own, self._root.names()))

    def _scan(
        self,
        snapshot: Snapshot,
        alongside: DataFrame | None = None,
        folder: str | None = None,
    ) -> DataFrame:
        rows = read_parquet(
            self.spark,
            self.location,
            snapshot.schema,
            snapshot.layout,
            below=list(filter(is_own, snapshot.paths)),
            outer_keys=[WRITE_ID_COLUMN],
            alongside=alongside,
            excluded=snapshot.excluded,
            folder_column=folder,
        )
        for path in filterfalse(is_own, snapshot.paths):
            external_df = self.spark.read.schema(snapshot.schema).parquet(path)
            rows = rows.unionByName(
                external_df.withColumns({folder: lit(path)} if folder else {})
            )
        return rows

    def _per_version(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `transform`, then repeat each partition's result per snapshot referencing it."""
        dfs = []
        for _, group in groupby(
            self.snapshots() or [self.head()], lambda s: (s.schema, s.layout)
        ):
            snapshots = list(group)
            paths = sorted({path for snapshot in snapshots for path in snapshot.paths})
            rows = transform(
                self._scan(
                    snapshots[0].holding(paths, excluded=()), folder=_FOLDER_COLUMN
                )
            )
            dfs.append(
                rows.withColumn(
                    "snapshot_id", explode(_referencing_snapshot_ids(snapshots))
                )
            )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        ).drop(_FOLDER_COLUMN)


class VersionedTable(TableReader):
    """A writable versioned table.

    `schema` and `layout` apply until the first snapshot is committed, and to full overwrites.
    Write methods forward extra keyword arguments to `publish`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        layout: Layout | None = None,
    ):
        super().__init__(spark, location)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._layout = layout

    def head(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if nothing has been committed yet."""
        if latest_id := self.last_id():
            return self._load(latest_id)
        return Snapshot(0, self._schema or StructType(), self._layout or Layout())

    def emptied(self, base: Snapshot, schema: StructType) -> Snapshot:
        """Return an empty draft for fully overwriting `base` with rows of the given `schema`."""
        layout = self._layout or base.layout
        return base.successor(
            "replace", schema=self._schema or schema, layout=layout
        ).holding(())

    def take_out(
        self,
        draft: Snapshot,
        filter_affected: Callable[[DataFrame], DataFrame],
        alongside: DataFrame | None = None,
        probe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> PartitionRewrite:
        """Remove the partitions containing affected rows from `draft` so they can be rewritten.

        An imported external table counts as a single partition, as does a merge-on-read table.

        Args:
            filter_affected: selects the stored rows that will change, preserving their columns.
            alongside: only search the partitions matching this DataFrame's partition values.
            probe: cheaply selects some affected rows, whose partitions then skip the full search.
        """
        if draft.layout.reduction:
            return PartitionRewrite(draft.holding(()), self.read(draft), False)

        def collect_partitions(rows: DataFrame) -> set[str]:
            return {
                folder for (folder,) in rows.select(_FOLDER_COLUMN).distinct().collect()
            }

        existing_df = self._scan(draft, alongside, _FOLDER_COLUMN)
        affected = collect_partitions(probe(existing_df)) if probe else set()
        unchecked_df = existing_df.filter(~col(_FOLDER_COLUMN).isin([*affected]))
        if not (affected and unchecked_df.isEmpty()):
            affected |= collect_partitions(filter_affected(unchecked_df))
        write_paths = sorted(set(map(write_of, affected)))
        rows = self._scan(draft.holding(write_paths), folder=_FOLDER_COLUMN)
        is_affected = col(_FOLDER_COLUMN).isin([*affected])
        unaffected = (
            collect_partitions(rows.filter(~is_affected))
            if affected.difference(write_paths)
            else ()
        )
        removed_paths = set(write_paths).difference(map(write_of, unaffected))
        remaining_paths = [path for path in draft.paths if path not in removed_paths]
        # A sort order spans all files in a partition, so sorted layouts must be re-sorted.
        skip_shuffle = all(map(is_own, write_paths)) and not draft.layout.descending
        pruned_draft = draft.holding(
            remaining_paths, excluded=sorted(affected.union(draft.excluded))
        )
        return PartitionRewrite(
            pruned_draft, rows.filter(is_affected).drop(_FOLDER_COLUMN), skip_shuffle
        )

    def stage(
        self,
        draft: Snapshot,
        rows: DataFrame | None = None,
        *,
        copied: DataFrame | None = None,
        placed: DataFrame | None = None,
    ) -> Snapshot:
        """Write data files and add them to `draft`. Readers cannot see them until it is committed.

        Args:
            rows: rows with any partitioning; they are repartitioned to match the table layout.
            copied: rows as read from the table's own files, which need no shuffle.
            placed: rows already partitioned for writing, as by `gleanery.sources.placement`.
        """
        schema = draft.schema or rows.schema
        layout = draft.layout
        dfs = [] if copied is None else [conform_to_schema(copied, schema)]
        if rows is not None:
            dfs.append(repartition_for_write(conform_to_schema(rows, schema), layout))
        folder = f"{WRITE_ID_COLUMN}={new_write_id(draft.snapshot_id)}"
        output_path = join_path(self.location, folder)
        row_count = (
            0
            if placed is None
            else write_prepartitioned(placed, output_path, schema, layout)
        )
        if dfs:
            row_count += write_parquet(
                reduce(DataFrame.union, dfs), output_path, layout, grouped=True
            )
        paths = [*draft.paths, folder] if row_count else draft.paths
        return draft.holding(paths, schema=schema, rows_written=row_count)

    def publish(
        self,
        draft: Snapshot,
        at: datetime | None = None,
        progress: SnapshotProperties | None = None,
    ) -> Snapshot:
        """Atomically commit `draft` as the current snapshot, with timestamp `at` (default: now)."""
        snapshot = dataclasses.replace(
            draft,
            created_at=to_utc(at or datetime.now(UTC)),
            progress={**draft.progress, **(progress or {})},
        )
        try:
            self._history.create(
                _snapshot_file_name(snapshot.snapshot_id), snapshot.to_json()
            )
        except FileExistsError as exc:
            raise ConcurrentWrite(f"{self.location} changed during the write") from exc
        return snapshot

    def replace(self, rows: DataFrame, **publish_kwargs) -> Snapshot:
        """Overwrite the whole table with `rows`."""
        return self.publish(
            self.stage(self.emptied(self.head(), rows.schema), rows), **publish_kwargs
        )

    def clear(self, **publish_kwargs) -> Snapshot:
        """Truncate the table by committing an empty snapshot."""
        return self.publish(
            self.head().successor("delete").holding(()), **publish_kwargs
        )

    def adopt(self, location: str, **publish_kwargs) -> Snapshot:
        """Import external Parquet files in place as the table's full contents, without copying.

        The files must not be modified afterwards. The first refresh that changes any of their rows
        rewrites all of them into the table's own directory.
        """
        draft = self.emptied(
            self.head(), self._schema or self.spark.read.parquet(location).schema
        )
        return self.publish(
            draft.holding([Folder(self.spark, location).address()]), **publish_kwargs
        )

    def append(self, rows: DataFrame, **publish_kwargs) -> Snapshot:
        """Append `rows` in a new snapshot that reuses the existing data files."""
        return self.publish(
            self.stage(self.head().successor("append"), rows), **publish_kwargs
        )

    def compact(self, after: int = 0, **publish_kwargs) -> Snapshot:
        """Compact all writes since snapshot `after` into one, preserving the table's contents."""
        draft = self.head().successor("compact")
        min_path = f"{WRITE_ID_COLUMN}={after + 1:06d}"
        recent_paths = [
            path for path in draft.paths if is_own(path) and path >= min_path
        ]
        rows = self._scan(draft.holding(recent_paths))
        layout = draft.layout
        rows = layout.reduction.combine(rows) if layout.reduction else rows
        pruned_draft = draft.holding(
            [path for path in draft.paths if path not in recent_paths]
        )
        staged = self.stage(
            pruned_draft, rows if layout.folders else rows.hint("rebalance")
        )
        return self.publish(staged, **publish_kwargs)

    def restore(self, snapshot_id: int, **publish_kwargs) -> Snapshot:
        """Roll back to an earlier snapshot by committing a new one, without copying data."""
        draft = self.snapshot(snapshot_id).successor(
            "restore", snapshot_id=self.last_id() + 1
        )
        return self.publish(draft, **publish_kwargs)

    def retain(self, num_snapshots: int) -> list[str]:
        """Expire all but the latest `num_snapshots` and return the paths that can be deleted."""
        if num_snapshots < 1:
            raise ValueError("a table keeps at least its current version")
        ids_to_expire = self.kept_ids()[:-num_snapshots]
        if ids_to_expire:
            self._history.create(f"{_EXPIRED}/{ids_to_expire[-1]:06d}")
        return self.unused_paths()
