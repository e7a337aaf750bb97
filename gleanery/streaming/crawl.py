"""Streaming jobs over crawl responses: listing deduplication and crawl health metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from gleanery.listings.records import HIT_PRECEDENCE, validate_hits
from gleanery.operators.answers import HTTP_OK
from gleanery.operators.reduction import MergeableAggregation
from gleanery.plans.dataset import Dataset, Manifest
from gleanery.plans.refresh import merge
from gleanery.sources.parquet import Layout
from gleanery.sources.snapshot import Snapshot
from gleanery.sources.tables import load
from gleanery.sources.versioned import VersionedTable
from gleanery.streaming.replay import replay
from gleanery.streaming.sink import build_multi_table_writer

_WINDOW_KEYS = ("country", "window_start")
_METRIC_COLUMNS = (
    "requests",
    "succeeded",
    "throttled",
    "timed_out",
    "other_failures",
    "body_bytes",
)
FOUND_LISTINGS = Manifest(
    dataset_id="found_listings",
    name="The listings that a running crawl has found",
    fields="""id bigint, response_id bigint, position int, country string, area_name string,
        name string, developer_name string, min_price double, status string, hits bigint""",
    keys=("id",),
    layout=Layout(
        reduction=MergeableAggregation(
            ["id"], earliest=", ".join(HIT_PRECEDENCE), summed=["hits"]
        )
    ),
)
CRAWL_HEALTH = Manifest(
    dataset_id="crawl_health",
    name="A crawl's responses per country and minute",
    fields="""country string, window_start timestamp, requests bigint, succeeded bigint,
        throttled bigint, timed_out bigint, other_failures bigint, body_bytes bigint""",
    keys=_WINDOW_KEYS,
    layout=Layout(reduction=MergeableAggregation(_WINDOW_KEYS, summed=_METRIC_COLUMNS)),
)
_HTTP_TOO_MANY_REQUESTS = 429


def dedupe_listings(responses: DataFrame, dataset: Dataset) -> DataStreamWriter:
    """Deduplicate listings by ID into `dataset` and route invalid responses to its `quarantine`."""

    def merge_listings(
        table: VersionedTable, hits_df: DataFrame, **publish_kwargs
    ) -> Snapshot:
        return merge(
            table,
            hits_df.filter("id IS NOT NULL").withColumn("hits", lit(1)),
            **publish_kwargs,
        )

    def quarantine_invalid(
        table: VersionedTable, hits_df: DataFrame, **publish_kwargs
    ) -> Snapshot:
        rejected_df = hits_df.filter("reason IS NOT NULL").withColumn(
            "status", col("http_status")
        )
        return table.append(
            rejected_df.select(*responses.columns, "reason"), **publish_kwargs
        )

    updates = {
        dataset.side_table("quarantine"): quarantine_invalid,
        dataset.table: merge_listings,
    }
    return build_multi_table_writer(
        validate_hits(responses, dataset.table.head().schema.names), updates
    )


def watch_crawl(responses: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Aggregate request outcomes into `table` by country and one-minute window.

    Each micro-batch's counts are added to those in the table. The query is stateless and needs no
    watermark, so late responses are still counted in the correct window.
    """
    status = col("status")
    micros = unix_micros("fetched_at")
    metric_exprs = [
        lit(1),
        status == HTTP_OK,
        status == _HTTP_TOO_MANY_REQUESTS,
        status.isNull(),
        ~status.isin(HTTP_OK, _HTTP_TOO_MANY_REQUESTS),
        octet_length("body"),
    ]
    metrics_df = responses.select(
        "country",
        timestamp_micros(micros - pmod(micros, lit(60_000_000))).alias("window_start"),
        *[
            coalesce(expr.cast("bigint"), lit(0)).alias(name)
            for expr, name in zip(metric_exprs, _METRIC_COLUMNS)
        ],
    )
    return build_multi_table_writer(metrics_df, {table: merge})


def stream_listings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crawl responses as a stream and return the deduplicated listings."""
    dataset = Dataset(spark, FOUND_LISTINGS)
    replay(
        load(spark, data_dir, "tile_responses"),
        partial(dedupe_listings, dataset=dataset),
    )
    return dataset.table.read(dataset.table.head()).drop("position")


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crawl and return success, throttle, timeout and other failure counts by minute."""
    table = Dataset(spark, CRAWL_HEALTH).table
    replay(load(spark, data_dir, "tile_responses"), partial(watch_crawl, table=table))
    return table.read(table.head())
