"""Streaming ingestion of the weather feed.

Both jobs are stateless and use no streaming watermark. Deduplication relies on the target table,
so late readings are never dropped, and each micro-batch writes only its own rows.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year
from pyspark.sql.streaming import DataStreamWriter

from gleanery.climate.feed import (
    CLIMATE,
    INITIAL_WATERMARK,
    STATION_DAY_KEY,
    parse_readings,
)
from gleanery.functions.rows import all_not_null
from gleanery.operators.reduction import MergeableAggregation
from gleanery.plans.dataset import Dataset, Manifest
from gleanery.plans.refresh import get_high_water_mark, insert_missing, merge
from gleanery.sources.parquet import Layout
from gleanery.sources.tables import load
from gleanery.sources.versioned import VersionedTable
from gleanery.streaming.replay import replay
from gleanery.streaming.sink import build_multi_table_writer

CURRENT_READINGS = Manifest(
    dataset_id="current_readings",
    name="The latest reading of each station and day",
    fields=f"reading_id bigint, {CLIMATE.fields}",
    keys=STATION_DAY_KEY,
    layout=Layout(
        reduction=MergeableAggregation(
            STATION_DAY_KEY, latest="extracted_at, reading_id"
        )
    ),
)
LANDED_READINGS = Manifest(
    dataset_id="landed_readings",
    name="Every new reading, once",
    fields=f"reading_id bigint, year int, month int, {CLIMATE.fields}",
    keys=("reading_id",),
    layout=Layout(("year", "month")),
)


def upsert_readings(feed: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Upsert the latest successful reading for each station and day into `table`."""
    readings_df = parse_readings(feed).filter(all_not_null(STATION_DAY_KEY))
    return build_multi_table_writer(
        readings_df.select(*table.head().schema.names), {table: merge}
    )


def append_readings(
    feed: DataFrame, table: VersionedTable, mark: date
) -> DataStreamWriter:
    """Append successful readings dated after the high-water mark `mark`, skipping duplicates."""
    insert_new = partial(
        insert_missing, keys=LANDED_READINGS.keys, keys_decide_folder=True
    )
    readings_df = parse_readings(feed).filter(col("date") > mark)
    output_df = readings_df.withColumns({"year": year("date"), "month": month("date")})
    return build_multi_table_writer(
        output_df.select(*table.head().schema.names), {table: insert_new}
    )


def stream_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return the readings with corrections upserted."""
    table = Dataset(spark, CURRENT_READINGS).table
    replay(
        load(spark, data_dir, "station_readings"), partial(upsert_readings, table=table)
    )
    return table.read(table.head())


def stream_readings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and return the readings after the archive's high-water mark."""
    high_water_mark = get_high_water_mark(
        load(spark, data_dir, "climate_archive"), "date", INITIAL_WATERMARK
    )
    table = Dataset(spark, LANDED_READINGS).table
    feed = load(spark, data_dir, "station_readings")
    replay(feed, partial(append_readings, table=table, mark=high_water_mark))
    return table.read(table.head())
