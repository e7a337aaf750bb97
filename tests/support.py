"""Helpers for comparing results."""

import importlib
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.jobs import PACKAGES, discover_jobs
from gleanery.sources.tables import SCHEMAS


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time fields."""
    return datetime(*fields, tzinfo=UTC)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing values become null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables) -> str:
    """Write the built-in jobs' input tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def data_files(location: str) -> set[Path]:
    """Recursively find the Parquet files in a local directory."""
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))


def get_queries_with_reference_sql() -> dict[str, tuple[Callable, str]]:
    """Return (job, SQL) pairs, keyed by name, for queries that have reference SQL."""
    jobs, queries = discover_jobs(), {}
    for package in PACKAGES:
        for constant, sql in vars(
            importlib.import_module(f"gleanery.{package}.sql")
        ).items():
            if constant.endswith("_SQL"):
                name = constant.removesuffix("_SQL").lower()
                queries[name] = jobs[name], sql
    return queries


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def _nulls_first_key(row: tuple) -> tuple:
    return tuple((value is not None, 0 if value is None else value) for value in row)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first. Timestamps are timezone-aware."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, in the same sort order as `collect_sorted_rows`."""
    return sorted(map(tuple, rows), key=_nulls_first_key)


def assert_same_table(
    actual: DataFrame, expected: pa.Table, *, summed: tuple[str, ...] = ()
):
    """Assert that column names, types and rows match. Only `summed` columns use a tolerance."""
    table = actual.toArrow()
    assert table.column_names == expected.column_names
    assert table.schema.types == expected.schema.types
    columns = sorted(table.column_names, key=lambda name: name in summed)
    num_exact_cols = len([name for name in columns if name not in summed])
    actual_rows = collect_sorted_rows(table.select(columns))
    expected_rows = collect_sorted_rows(expected.select(columns))
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row[:num_exact_cols] == expected_row[:num_exact_cols]
        for a, b in zip(row[num_exact_cols:], expected_row[num_exact_cols:]):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (
                row,
                expected_row,
            )


def evaluate(
    spark, sql_type: str, values: list, build_expr: Callable[[Column], Column]
) -> list:
    """Evaluate a column expression on each of `values`, preserving input order."""
    df = make_df(spark, f"place int, value {sql_type}", enumerate(values))
    results = df.select("place", build_expr(col("value")).alias("result")).toArrow()
    return results.sort_by("place")["result"].to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark) -> Iterator[list[str]]:
    """Yield a list, populated on exit with the plan of every query and write in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def flush_and_count_executions() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsCount()

    plans = []
    initial_count = flush_and_count_executions()
    yield plans
    executions = status_store.executionsList(
        initial_count, flush_and_count_executions() - initial_count
    )
    plans.extend(
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    )
