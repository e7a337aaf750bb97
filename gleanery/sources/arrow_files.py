"""Direct file I/O from tasks via PyArrow, for cases Spark's readers and writers do not cover."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

# Maps each Arrow S3 client option to its Hadoop config key under `fs.s3a.`.
_S3_OPTIONS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}


@dataclass(frozen=True)
class ArrowFiles:
    """Provides Arrow file systems configured with the Spark session's storage settings."""

    s3_settings: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "ArrowFiles":
        """Capture the session's S3 settings for use on executors."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        key_pattern = "|".join(
            [*_S3_OPTIONS.values(), "connection.ssl.enabled", "path.style.access"]
        )
        return cls(
            dict(
                hadoop_conf.getValByRegex(rf"^fs\.s3a\.(bucket\..+\.)?({key_pattern})$")
            )
        )

    def s3_options(self, bucket: str) -> dict:
        """Return the S3 client options for a bucket. Per-bucket settings override global ones."""

        def get_setting(name: str) -> str | None:
            global_value = self.s3_settings.get(f"fs.s3a.{name}")
            return self.s3_settings.get(f"fs.s3a.bucket.{bucket}.{name}", global_value)

        options = {
            option: get_setting(name)
            for option, name in _S3_OPTIONS.items()
            if get_setting(name)
        }
        options["scheme"] = (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
        return options | {
            "force_virtual_addressing": get_setting("path.style.access") != "true"
        }

    def locate(self, uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Resolve a URI to a file system and a path within it."""
        parts = urlsplit(uri)
        if not re.fullmatch("s3[an]?", parts.scheme):
            return pyarrow.fs.FileSystem.from_uri(uri)
        filesystem = pyarrow.fs.S3FileSystem(**self.s3_options(parts.netloc))
        return filesystem, parts.netloc + unquote(parts.path)

    @contextmanager
    def task_file(self, directory_uri: str, extension: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream for the current task's part file in a directory.

        The file is written under a temporary name and renamed on success, so failed or retried
        task attempts are safe.
        """
        task_context, (filesystem, directory) = TaskContext.get(), self.locate(
            directory_uri
        )
        filesystem.create_dir(directory)
        temp_path = f"{directory}/_attempt-{task_context.taskAttemptId()}"
        with filesystem.open_output_stream(temp_path, buffer_size=2**20) as file:
            yield file
        filesystem.move(
            temp_path, f"{directory}/part-{task_context.partitionId():06d}.{extension}"
        )


def read_file_schemas(files_df: DataFrame) -> DataFrame:
    """Return each Parquet file's `path` and a `types` map of column name to type from its footer."""
    arrow_files = ArrowFiles.of(files_df.sparkSession)

    def read_column_types(uri: str) -> list[tuple[str, str]]:
        filesystem, path = arrow_files.locate(quote(uri, safe="/:@"))
        schema = pq.read_schema(path, filesystem=filesystem)
        return [
            (column.name, from_arrow_type(column.type).simpleString())
            for column in schema
        ]

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [read_column_types(uri) for uri in batch["path"].to_pylist()]
            yield batch.append_column(
                "types", pa.array(types, pa.map_(pa.string(), pa.string()))
            )

    return files_df.select("path").mapInArrow(
        read_footers, "path string, types map<string, string>"
    )
