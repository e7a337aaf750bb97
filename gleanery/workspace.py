"""Materialize intermediate results so that they survive executor loss.

All results are written to the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from gleanery.sources.files import Folder, join_path

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured directory shared by all executors.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, for jobs without an output location."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def _write_and_read_parquet(
    spark: SparkSession, rows: DataFrame, location: str
) -> DataFrame:
    rows.write.mode("append").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `checkpointed`, but write Parquet, which is much smaller and allows column pruning.

    Iterative self-joins must use this. A checkpoint inherits its plan's size estimate, which each
    self-join squares, until Spark spends minutes just computing that estimate.
    """
    return _write_and_read_parquet(
        rows.sparkSession, rows, new_scratch_dir(rows.sparkSession, "rows")
    )


def materialize_and_count(
    materialize: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    condition: Column | None = None,
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them (or only those matching `condition`) in a single pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Write `rows` to a temporary table, yield it as read by `spark`, and delete it on exit."""
    with Folder(spark, get_shared_dir(spark)).temporary_subfolder() as location:
        yield _write_and_read_parquet(spark, rows, location)


@contextmanager
def loop_state() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `materialize_as_parquet` that keeps only its latest table, until exit."""
    with ExitStack() as stack:

        def materialize(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_table(rows.sparkSession, rows))

        yield materialize
