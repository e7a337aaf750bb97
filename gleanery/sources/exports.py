"""Rerunnable exports, stored as plain files directly under a location so any tool can read them.

Each export is staged in a numbered directory next to its location and moved into place once
complete. The export it replaces is archived in its own numbered directory. A job that fails
while writing therefore leaves the previous export intact, and nothing is ever deleted.

    <location>/country=XAR/...          the current export, with its version in `_EXPORT`
    <location>.exports/000001/...       an archived export
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gleanery.sources.files import Folder, join_path

_EXPORT_MARKER = "_EXPORT"


def _move_contents(parent: Folder, source: str, target: str) -> None:
    for name in parent.names(source, hidden=True):
        if name != _EXPORT_MARKER:
            parent.rename(f"{source}/{name}", f"{target}/{name}")


@contextmanager
def new_export(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new staging path and publish its contents to `location` if the block succeeds.

    Raises `FileExistsError` if `location` is non-empty and is not a previous export.
    """
    parent_path, _, name = Folder(spark, location).address().rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    versions_dir = f"{name}.exports"
    marker = f"{name}/{_EXPORT_MARKER}"
    if parent.names(name, hidden=True) and not parent.exists(marker):
        raise FileExistsError(f"{location} holds something other than an export")
    version = f"{max(map(int, parent.names(versions_dir)), default=0) + 1:06d}"
    yield join_path(parent_path, versions_dir, version)

    parent.create(f"{versions_dir}/{version}/{_EXPORT_MARKER}", version)
    # Move the old marker out last and the new one in first, so an interrupted move can be retried.
    if parent.exists(marker):
        archive_dir = f"{versions_dir}/{int(parent.read_text(marker)):06d}"
        _move_contents(parent, name, archive_dir)
        parent.rename(marker, f"{archive_dir}/{_EXPORT_MARKER}")
    parent.rename(f"{versions_dir}/{version}/{_EXPORT_MARKER}", marker)
    _move_contents(parent, f"{versions_dir}/{version}", name)
