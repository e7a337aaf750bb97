"""Publish multiple versions or tables in a single write pass instead of one scan for each."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, unix_micros
from pyspark.sql.types import StructType

from gleanery.functions.times import from_micros
from gleanery.operators.columns import conform_to_schema
from gleanery.plans.dataset import Manifest
from gleanery.sources.files import Folder, join_path
from gleanery.sources.parquet import encode_partition_value, read_parquet, write_parquet
from gleanery.sources.snapshot import WRITE_ID_COLUMN, Snapshot
from gleanery.sources.versioned import VersionedTable, new_write_id

_TABLE_KEY = "table"


def publish_runs(table: VersionedTable, history_df: DataFrame) -> list[Snapshot]:
    """Publish each run in `history_df`, in chronological order, as a full overwrite of the table.

    Each version is timestamped with its run's `extracted_at` and written to its own directory.
    Runs that are not newer than the current version are skipped, so the job is idempotent.
    """
    base = table.head()
    run_micros = unix_micros("extracted_at")
    if base.created_at:
        history_df = history_df.filter(col("extracted_at") > base.created_at)
    row_counts = sorted(history_df.groupBy(run_micros).count().collect())
    if not row_counts:
        return []
    template = table.emptied(base, history_df.schema)
    write_ids = [
        new_write_id(template.snapshot_id + offset) for offset in range(len(row_counts))
    ]
    run_times = lit([micros for micros, _ in row_counts]).cast("array<bigint>")
    write_id_expr = map_from_arrays(run_times, lit(write_ids))[run_micros]
    output_df = conform_to_schema(history_df, template.schema).withColumn(
        WRITE_ID_COLUMN, write_id_expr
    )
    write_parquet(
        output_df, table.location, template.layout, outer_keys=[WRITE_ID_COLUMN]
    )

    published = []
    for write_id, (micros, row_count) in zip(write_ids, row_counts):
        draft = _attach_write(table.emptied(base, template.schema), write_id, row_count)
        base = table.publish(draft, at=from_micros(micros))
        published.append(base)
    return published


def _attach_write(draft: Snapshot, write_id: str, row_count: int) -> Snapshot:
    return draft.holding(
        [f"{WRITE_ID_COLUMN}={write_id}"] if row_count else [], rows_written=row_count
    )


class TableFamily:
    """Independently versioned tables sharing a schema and layout, one per value of a string column.

    Args:
        members_df: its distinct values in `column`, such as countries, identify the member tables.
    """

    def __init__(
        self, location: str, manifest: Manifest, members_df: DataFrame, column: str
    ):
        self._spark = members_df.sparkSession
        self._location = location
        self._column = column
        self._schema = StructType.fromDDL(manifest.fields)
        self._layout = manifest.layout
        encoded_df = (
            members_df.select(column)
            .distinct()
            .select(column, encode_partition_value(col(column)))
        )
        self._folders = {
            member: f"{_TABLE_KEY}={name}" for member, name in encoded_df.collect()
        }
        self.tables: Mapping[str, VersionedTable] = {
            member: VersionedTable(
                self._spark, join_path(location, table_dir), self._schema, self._layout
            )
            for member, table_dir in sorted(self._folders.items())
        }

    def read(self) -> DataFrame:
        """Return the union of the current versions of all member tables."""
        snapshots = {member: table.head() for member, table in self.tables.items()}
        excluded = [
            f"{self._folders[m]}/{path}"
            for m in snapshots
            for path in snapshots[m].excluded
        ]
        return self._read(
            {member: snapshot.paths for member, snapshot in snapshots.items()}, excluded
        )

    def replace(
        self, rows: DataFrame, members: Collection[str], at: datetime | None = None
    ) -> None:
        """Overwrite each table in `members` with its subset of `rows`, which may be empty."""
        tables = {member: self.tables[member] for member in members}
        drafts = {
            member: t.emptied(t.head(), self._schema) for member, t in tables.items()
        }
        if not drafts:
            return
        write_id = new_write_id(max(draft.snapshot_id for draft in drafts.values()))
        output_df = conform_to_schema(rows, self._schema).filter(
            col(self._column).isin(list(tables))
        )
        outer_columns = {
            _TABLE_KEY: encode_partition_value(col(self._column)),
            WRITE_ID_COLUMN: lit(write_id),
        }
        write_parquet(
            output_df.withColumns(outer_columns),
            self._location,
            self._layout,
            outer_keys=[*outer_columns],
        )

        root = Folder(self._spark, self._location)
        write_dir = f"{WRITE_ID_COLUMN}={write_id}"
        written_paths = {
            m: [write_dir]
            for m in tables
            if root.exists(f"{self._folders[m]}/{write_dir}")
        }
        row_counts = dict(
            self._read(written_paths).groupBy(self._column).count().collect()
        )
        for member, draft in drafts.items():
            tables[member].publish(
                _attach_write(draft, write_id, row_counts.get(member, 0)), at=at
            )

    def _read(
        self, paths: Mapping[str, Sequence[str]], excluded: Sequence[str] = ()
    ) -> DataFrame:
        return read_parquet(
            self._spark,
            self._location,
            self._schema,
            self._layout,
            below=[f"{self._folders[m]}/{path}" for m in paths for path in paths[m]],
            outer_keys=[_TABLE_KEY, WRITE_ID_COLUMN],
            excluded=excluded,
        )
