"""Read published datasets by reference: `id`, `id@YYYYMMDD` or `id@v5`."""

import re
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.changes import diff_multisets, diff_by_key
from gleanery.operators.runs import RUN_METADATA_COLUMNS
from gleanery.plans.dataset import DATASET_ID
from gleanery.sources.files import join_path
from gleanery.sources.geoparquet import write_geoparquet
from gleanery.sources.snapshot import Snapshot
from gleanery.sources.versioned import TableReader, VersionNotFound

_DATASET_REF_PATTERN = re.compile(
    rf"(?P<id>{DATASET_ID})(@(?P<tag>[0-9]{{8}})|@v(?P<number>[0-9]+))?"
)


def _end_of_day(tag: str) -> datetime:
    try:
        return datetime.combine(date.fromisoformat(tag), time.max, UTC)
    except ValueError as error:
        raise VersionNotFound(f"the tag {tag} is not a date") from error


def resolve(
    spark: SparkSession,
    root: str,
    ref: str,
    *,
    snapshot_id: int | None = None,
    as_of: datetime | None = None,
) -> tuple[TableReader, Snapshot]:
    """Resolve `ref` to a read-only table under `root` and the snapshot to read.

    Selectors apply in order of precedence: version number, `as_of`, then the date tag, which is
    interpreted as the end of that UTC day. Defaults to the latest version.
    """
    match = _DATASET_REF_PATTERN.fullmatch(ref)
    if not match:
        raise VersionNotFound(
            f"expected a dataset as id, id@YYYYMMDD or id@vNUMBER, got {ref!r}"
        )
    table = TableReader(spark, join_path(root, match["id"]))
    if snapshot_id is None and match["number"]:
        snapshot_id = int(match["number"])
    if snapshot_id is not None or not (as_of or match["tag"]):
        return table, table.snapshot(snapshot_id)
    return table, table.snapshot_as_of(as_of or _end_of_day(match["tag"]))


def open_dataset(spark: SparkSession, root: str, ref: str, **selector) -> DataFrame:
    """Read the dataset version selected by `resolve`."""
    table, snapshot = resolve(spark, root, ref, **selector)
    return table.read(snapshot)


def export_geoparquet(
    spark: SparkSession, root: str, ref: str, location: str
) -> DataFrame:
    """Export all columns of a version as GeoParquet, overwriting any previous export."""
    return write_geoparquet(open_dataset(spark, root, ref), location)


def run_sql_query(
    df: DataFrame,
    table_name: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query with `df` exposed as `table_name`.

    The SQL is wrapped as the body of a WITH clause, so write statements fail to parse and no
    temporary view is left in the session.
    """
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    wrapped_query = f"WITH {table_name} AS (SELECT * FROM {{rows}}) (\n{query}\n)"
    return df.sparkSession.sql(wrapped_query, parameters, rows=df)


def query_dataset(
    spark: SparkSession, root: str, ref: str, sql: str, **selector
) -> DataFrame:
    """Run a Spark SQL query with the version selected by `resolve` exposed as the table `data`."""
    return run_sql_query(open_dataset(spark, root, ref, **selector), "data", sql)


def diff_datasets(
    spark: SparkSession, root: str, old_ref: str, new_ref: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Diff two versions by key, or as multisets of rows if no `keys` are given.

    Run metadata columns are ignored; otherwise every refresh would mark every row as changed.
    """
    old_df = open_dataset(spark, root, old_ref)
    new_df = open_dataset(spark, root, new_ref)
    if keys:
        return diff_by_key(old_df, new_df, keys, ignore=RUN_METADATA_COLUMNS)
    common_columns = [
        name
        for name in new_df.columns
        if name in old_df.columns and name not in RUN_METADATA_COLUMNS
    ]
    return diff_multisets(old_df, new_df, common_columns)
