"""Snapshot metadata for versioned tables."""

import dataclasses
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql.types import StructType

from gleanery.sources.parquet import Layout

SnapshotProperties = Mapping[str, int | str | None]
WRITE_ID_COLUMN = "write_id"


def is_own(path: str) -> bool:
    """Return whether `path` is in the table directory rather than registered external data."""
    return path.startswith(f"{WRITE_ID_COLUMN}=")


def write_of(folder: str) -> str:
    """Return the entry of `Snapshot.paths` that contains a partition directory."""
    return folder.partition("/")[0] if is_own(folder) else folder


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Snapshot 0 represents the empty table before the first write.

    Attributes:
        paths: the data directories, one per write, relative to the table unless external.
        excluded: the partition directories under `paths` that have since been superseded.
        progress: the checkpoint of each loader, inherited by later snapshots.
        details: writer-supplied metadata for this snapshot only.
    """

    snapshot_id: int
    schema: StructType
    layout: Layout
    paths: Sequence[str] = ()
    excluded: Sequence[str] = ()
    operation: str | None = None
    created_at: datetime | None = None
    parent_snapshot_id: int | None = None
    rows_written: int = 0
    progress: SnapshotProperties = field(default_factory=dict)
    details: SnapshotProperties = field(default_factory=dict)

    def successor(self, operation: str, **changes) -> "Snapshot":
        """Return the next snapshot, uncommitted, with the same data unless `changes` override it."""
        defaults = {
            "snapshot_id": self.snapshot_id + 1,
            "parent_snapshot_id": self.snapshot_id or None,
            "created_at": None,
            "rows_written": 0,
            "details": {},
        }
        return dataclasses.replace(self, operation=operation, **{**defaults, **changes})

    def holding(self, paths: Sequence[str], **changes) -> "Snapshot":
        """Return a copy with the given `paths`, dropping exclusions that no longer apply."""
        excluded = [
            f for f in changes.pop("excluded", self.excluded) if write_of(f) in paths
        ]
        return dataclasses.replace(self, paths=paths, excluded=excluded, **changes)

    def to_json(self) -> str:
        """Serialize the snapshot to JSON for the table history."""
        nested = {
            "schema": self.schema.jsonValue(),
            "layout": dataclasses.asdict(self.layout),
        }
        return json.dumps(
            {**vars(self), **nested, "created_at": self.created_at.isoformat()}
        )

    @classmethod
    def from_json(cls, text: str) -> "Snapshot":
        """Deserialize a snapshot from the output of `to_json`."""
        record = json.loads(text)
        record["schema"] = StructType.fromJson(record["schema"])
        record["layout"] = Layout.from_dict(record["layout"])
        record["created_at"] = datetime.fromisoformat(record["created_at"])
        return cls(**record)
