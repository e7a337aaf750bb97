"""Crawl listings tile by tile from a live API or from recorded responses.

A crawl maintains three side tables. `area_responses` and `responses` store the area and tile
search responses to avoid duplicate requests, and `quarantine` stores rejected records.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, pmod, xxhash64

from gleanery.functions.geometry import geojson_type
from gleanery.listings.records import (
    LISTINGS,
    validate_hits,
    deduplicate_hits,
    extract_crawl_errors,
)
from gleanery.listings.requests import (
    TILE_KEY,
    RecordedAreaSource,
    plan_tiles,
    replay_of,
    fetch_bboxes,
    find_pending_tiles,
)
from gleanery.operators.answers import HTTP_OK
from gleanery.operators.tiling import BOUNDS_COLUMNS, split_into_tiles
from gleanery.plans.dataset import Dataset, RunSummary
from gleanery.plans.refresh import get_high_water_mark
from gleanery.session import run_concurrently
from gleanery.sources.tables import RUN_TIME, SCHEMAS, load, get_table_path
from gleanery.sources.web import FetchPolicy, HttpSource, Source, parse_headers
from gleanery.workspace import checkpointed, temporary_table

# Low bits of a response id used for the bounding box hash. The high bits hold the attempt number.
_BBOX_BITS = 52


def _response_id(attempt: int) -> Column:
    """Build a deterministic id that increases with `attempt`, independent of tasks or batching."""
    return pmod(xxhash64("country", *BOUNDS_COLUMNS), lit(1 << _BBOX_BITS)) + (
        attempt << _BBOX_BITS
    )


def _with_response_id(responses_df: DataFrame, attempt: int = 0) -> DataFrame:
    """Add a `response_id` column, preserving source-provided ids on the first attempt."""
    if "response_id" in responses_df.columns and not attempt:
        return responses_df
    return responses_df.withColumn("response_id", _response_id(attempt))


class Crawl:
    """Orchestrate a crawl of `dataset`: search for areas, fetch their tiles, and publish.

    Args:
        waves: number of batches to split tile requests into. Each batch's responses are committed
            separately, so an interrupted crawl loses at most one batch.
    """

    def __init__(
        self, dataset: Dataset, policy: FetchPolicy = FetchPolicy(), waves: int = 1
    ):
        self.dataset = dataset
        self._policy = policy
        self._waves = waves
        self.areas = dataset.side_table(
            "area_responses", fields=SCHEMAS["area_responses"]
        )
        self.responses = dataset.side_table(
            "responses", fields=SCHEMAS["tile_responses"]
        )
        self.quarantine = dataset.side_table("quarantine")

    def search_areas(
        self, coverage_df: DataFrame, source: Source, step: Decimal | None = None
    ) -> DataFrame:
        """Search each country's coverage box for areas, then store and return the responses.

        Args:
            step: tile size in degrees. If set, search once per tile instead of once per country.
        """
        country_bounds = dict(
            zip(BOUNDS_COLUMNS, map(col, ("min_lon", "max_lat", "max_lon", "min_lat")))
        )
        bboxes_df = (
            split_into_tiles(coverage_df, step)
            if step
            else coverage_df.withColumns(country_bounds)
        )
        responses_df = fetch_bboxes(
            bboxes_df.select("country", *BOUNDS_COLUMNS), source, self._policy
        )
        return self.areas.read(self.areas.replace(_with_response_id(responses_df)))

    def start(self, area_responses_df: DataFrame, source: Source) -> None:
        """Clear the previous crawl's tile responses and fetch every tile of the areas."""
        self.responses.clear()
        self._request(plan_tiles(area_responses_df), source)

    def resume(self, area_responses_df: DataFrame, source: Source) -> DataFrame:
        """Fetch tiles with no successful stored response and return them with attempt counts."""
        stored_df = self.responses.read(self.responses.head())
        pending_df = checkpointed(find_pending_tiles(area_responses_df, stored_df))
        self._request(pending_df, source)
        return pending_df

    def publish(self, run_time: datetime, min_records: int | None = None) -> RunSummary:
        """Overwrite the dataset with the crawled listings if the minimum record count is met."""
        spark = self.dataset.spark
        area_responses_df = self.areas.read(self.areas.head())
        with temporary_table(spark, validate_hits(self.responses.read())) as hits_df:
            _, summary = run_concurrently(
                spark,
                lambda: self.quarantine.replace(
                    extract_crawl_errors(area_responses_df, hits_df), at=run_time
                ),
                lambda: self.dataset.publish(
                    deduplicate_hits(hits_df, run_time), run_time, min_records
                ),
            )
        return summary

    def tally(self) -> DataFrame:
        """Count requested and successful boxes in both searches, plus listings, per country."""

        def count_requests(responses_df: DataFrame, search_type: str) -> DataFrame:
            any_succeeded = bool_or(col("status") == HTTP_OK).alias("answered")
            bboxes_df = responses_df.groupBy("country", *BOUNDS_COLUMNS).agg(
                any_succeeded
            )
            return bboxes_df.groupBy("country").agg(
                count("*").alias(f"{search_type}_requests"),
                count_if("answered").alias(f"{search_type}_answers"),
            )

        listing_counts_df = (
            self.dataset.table.read()
            .groupBy("country")
            .agg(count("*").alias("listings"))
        )
        return (
            count_requests(self.areas.read(), "area")
            .join(count_requests(self.responses.read(), "tile"), "country", "left")
            .join(listing_counts_df, "country", "left")
            .fillna(0)
        )

    def _request(self, tiles_df: DataFrame, source: Source) -> None:
        batches = [tiles_df.select("country", "area_name", *BOUNDS_COLUMNS)]
        if self._waves > 1:
            batches = checkpointed(batches[0]).randomSplit([1.0] * self._waves, seed=0)
        snapshot, attempt = self.responses.head(), 0
        if snapshot.paths:
            max_response_id = get_high_water_mark(
                self.responses.read(snapshot), "response_id", 0
            )
            attempt = (max(max_response_id, 0) >> _BBOX_BITS) + 1
        for batch_df in batches:
            responses_df = fetch_bboxes(batch_df, source, self._policy)
            self.responses.append(_with_response_id(responses_df, attempt))


def listings_crawl_publish(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replay a crawl from recorded area and tile responses, publish it, and return the table."""
    crawl = Crawl(Dataset(spark, LISTINGS, output_root))
    source = replay_of(load(spark, data_dir, "tile_responses"))
    area_responses_df = crawl.areas.read(
        crawl.areas.adopt(get_table_path(data_dir, "area_responses"))
    )
    crawl.start(area_responses_df, source)
    published_df = crawl.dataset.table.read(crawl.publish(run_time).snapshot_id)
    result_df = published_df.withColumn("geometry", geojson_type(col("geometry")))
    return result_df.withColumnRenamed("geometry", "geometry_type")


def listings_crawl_resume(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Resume the recorded crawl and return the tiles that were pending."""
    crawl = Crawl(Dataset(spark, LISTINGS, output_root))
    if not crawl.responses.last_id():
        crawl.responses.adopt(get_table_path(data_dir, "tile_responses"))
    source = replay_of(load(spark, data_dir, "tile_responses"))
    pending_df = crawl.resume(load(spark, data_dir, "area_responses"), source)
    return pending_df.select(*TILE_KEY, "tries", "last_status")


def live_api_crawl(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    areas_url: str | None = None,
    tiles_url: str | None = None,
    rate_limit: float | None = None,
    headers: Sequence[str] = (),
    tries: int = 3,
) -> DataFrame:
    """Search each coverage box and tile once, publish, and return crawl counts per country.

    A search with no URL replays its recorded responses. Headers use the format `Name: value`.
    """

    def create_source(
        url: str | None, replay_factory: Callable[[DataFrame], Source], table_name: str
    ) -> Source:
        return (
            HttpSource(url)
            if url
            else replay_factory(load(spark, data_dir, table_name))
        )

    policy = FetchPolicy(parse_headers(headers), rate_limit, tries=tries)
    crawl = Crawl(Dataset(spark, LISTINGS, output_root), policy)
    coverage_df = load(spark, data_dir, "coverage_boxes")
    area_responses_df = crawl.search_areas(
        coverage_df, create_source(areas_url, RecordedAreaSource, "area_responses")
    )
    crawl.start(
        area_responses_df, create_source(tiles_url, replay_of, "tile_responses")
    )
    crawl.publish(run_time)
    return crawl.tally()
