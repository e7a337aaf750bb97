"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from functools import partial

import pytest

from gleanery.climate.feed import INITIAL_WATERMARK
from gleanery.plans.dataset import Dataset
from gleanery.sources.tables import load
from gleanery.streaming.crawl import (
    CRAWL_HEALTH,
    FOUND_LISTINGS,
    dedupe_listings,
    watch_crawl,
)
from gleanery.streaming.readings import (
    CURRENT_READINGS,
    LANDED_READINGS,
    append_readings,
    upsert_readings,
)
from gleanery.streaming.registry import CURRENT_VERSIONS, follow_writes
from gleanery.streaming.replay import replay
from tests.odd_tables import MALFORMED_BODIES
from tests.support import collect_sorted_rows

# Each entry is (manifest, source table, writer factory taking the stream, dataset and registry).
STREAMS = [
    (FOUND_LISTINGS, "tile_responses", lambda df, ds, _: dedupe_listings(df, ds)),
    (CRAWL_HEALTH, "tile_responses", lambda df, ds, _: watch_crawl(df, ds.table)),
    (
        CURRENT_READINGS,
        "station_readings",
        lambda df, ds, _: upsert_readings(df, ds.table),
    ),
    (
        LANDED_READINGS,
        "station_readings",
        lambda df, ds, _: append_readings(df, ds.table, INITIAL_WATERMARK),
    ),
    (
        CURRENT_VERSIONS,
        "snapshot_log",
        lambda df, ds, registry: follow_writes(df, registry, ds.table),
    ),
]


@pytest.mark.parametrize(
    ("manifest", "source", "writer"),
    STREAMS,
    ids=[stream[0].dataset_id for stream in STREAMS],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, tmp_path, manifest, source, writer
):
    df, registry = (
        load(spark, awkward_dir, name) for name in (source, "dataset_registry")
    )
    input_dir = str(tmp_path / "inbox")

    def run_stream(name: str) -> Dataset:
        dataset = Dataset(spark, manifest, tmp_path / name)
        stream_writer = writer(
            spark.readStream.schema(df.schema).parquet(input_dir), dataset, registry
        )
        stream_writer = stream_writer.option(
            "checkpointLocation", str(tmp_path / name / "checkpoint")
        )
        stream_writer.trigger(availableNow=True).start().awaitTermination()
        return dataset

    first_batch, second_batch = df.randomSplit([0.8, 0.2], seed=1)
    first_batch.write.mode("append").parquet(input_dir)
    run_stream("crashing")
    # Simulate a crash after the batch is published but before Spark commits it to the checkpoint.
    (tmp_path / "crashing/checkpoint/commits/0").unlink()
    (tmp_path / "crashing/checkpoint/commits/.0.crc").unlink()
    second_batch.write.mode("append").parquet(input_dir)

    restarted = run_stream("crashing").table
    baseline = run_stream("undisturbed").table
    assert (restarted.last_id(), baseline.last_id()) == (2, 1)
    assert collect_sorted_rows(restarted.read()) == collect_sorted_rows(baseline.read())


def test_bad_responses_are_quarantined_once(spark, awkward_rows, awkward_dir, tmp_path):
    dataset = Dataset(spark, FOUND_LISTINGS, tmp_path)
    replay(
        load(spark, awkward_dir, "tile_responses"),
        partial(dedupe_listings, dataset=dataset),
        4,
    )
    bad_response_ids = [
        (response["response_id"],)
        for response in awkward_rows["tile_responses"]
        if response["status"] != 200 or response["body"] in MALFORMED_BODIES
    ]
    assert dataset.table.last_id() == 4
    assert collect_sorted_rows(
        dataset.side_table("quarantine").read().select("response_id")
    ) == sorted(bad_response_ids)


def test_stream_compacts_small_files(spark, awkward_dir, tmp_path, monkeypatch):
    def ingest_readings(name: str):
        table = Dataset(spark, LANDED_READINGS, tmp_path / name).table
        readings = load(spark, awkward_dir, "station_readings")
        replay(readings, partial(append_readings, table=table, mark=INITIAL_WATERMARK))
        return table

    uncompacted = ingest_readings("scattered")
    monkeypatch.setattr("gleanery.streaming.sink.COMPACT_EVERY", 3)
    compacted = ingest_readings("merged")
    num_partitions = compacted.read().select("year", "month").distinct().count()
    assert compacted.files(compacted.head()).count() == num_partitions
    assert uncompacted.files(uncompacted.head()).count() > num_partitions
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
        uncompacted.read()
    )
    assert compacted.head().progress.items() >= compacted.snapshot(3).progress.items()


@pytest.mark.parametrize(
    "stream", [STREAMS[1], STREAMS[2]], ids=lambda s: s[0].dataset_id
)
def test_write_amplification_is_bounded_over_ten_batches(
    spark, small_dir, tmp_path, stream
):
    manifest, source, writer = stream
    df = load(spark, small_dir, source)
    dataset = Dataset(spark, manifest, tmp_path)
    df.repartition(10).write.parquet(str(tmp_path / "inbox"))
    stream_reader = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
    stream_writer = writer(
        stream_reader.parquet(str(tmp_path / "inbox")), dataset, None
    )
    query = stream_writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    versions = dataset.table.snapshots()
    assert len(versions) == 10 and not query.lastProgress["stateOperators"]
    assert sum(version.rows_written for version in versions) <= 2 * df.count()
    assert len(versions[-1].paths) < 10
