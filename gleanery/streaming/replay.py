"""Replay a static table through a streaming job, for backfills or to test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter

from gleanery.sources.files import Folder, join_path
from gleanery.workspace import new_scratch_dir


def replay(
    df: DataFrame, job: Callable[[DataFrame], DataStreamWriter], num_batches: int = 3
) -> None:
    """Randomly split `df` into `num_batches` batches and run `job` on each in turn.

    The job stops after every batch and restarts from its checkpoint. The split ignores event time
    and keys, so the job sees late data and duplicates across batches.
    """
    spark = df.sparkSession
    scratch_dir = Folder(spark, new_scratch_dir(spark, "replay"))
    batched_df = df.withColumn("delivery", floor(rand(seed=0) * num_batches))
    batched_df.write.partitionBy("delivery").parquet(
        join_path(scratch_dir.location, "waiting")
    )
    for index, name in enumerate(scratch_dir.names("waiting")):
        scratch_dir.rename(f"waiting/{name}", f"inbox/{index}")
        stream_df = spark.readStream.schema(df.schema).parquet(
            join_path(scratch_dir.location, "inbox/*")
        )
        writer = job(stream_df).option(
            "checkpointLocation", join_path(scratch_dir.location, "checkpoint")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
