"""Helpers for small metadata files on any Hadoop file system configured for the session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path segments onto `root`, which may be a path or a URI."""
    return "/".join([str(root).rstrip("/"), *parts])


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location)
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._to_path(self.location).getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._to_path(join_path(self.location, name))

    def address(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path("")).toString()

    def uri(self) -> str:
        """Return `address` as a URI with special characters escaped."""
        return self._system.makeQualified(self._path("")).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry `name` under it, exists."""
        return self._system.exists(self._path(name))

    def names(self, subdir: str = "", *, hidden: bool = False) -> list[str]:
        """List sorted entry names in the directory or `subdir`, skipping hidden ones by default."""
        if not self.exists(subdir):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(subdir))
        )
        return sorted(
            name for name in entry_names if hidden or not name.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry under this directory, failing if the target already exists."""
        target = self._path(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(name), target
        ):
            raise FileExistsError(join_path(self.location, new_name))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(name))
        try:
            yield join_path(self.location, name)
        finally:
            self._system.delete(self._path(name), True)
