"""Plan, send and replay the bounding box requests of a crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    current_timestamp,
    desc,
    max_by,
    octet_length,
    struct,
)

from gleanery.functions.numbers import millionths, plain_decimal
from gleanery.listings.areas import extract_area_bboxes
from gleanery.operators.answers import parse_response_array
from gleanery.operators.dedupe import deduplicate_by_key
from gleanery.operators.joins import lookup, measured_lookup
from gleanery.operators.tiling import BOUNDS_COLUMNS, split_into_tiles
from gleanery.sources.recorded import RecordedSource
from gleanery.sources.tables import load
from gleanery.sources.versioned import VersionedTable
from gleanery.sources.web import PARAMS_COLUMN, FetchPolicy, Source, fetch
from gleanery.workspace import new_scratch_dir

# Map the bounding box request parameters of the area and tile searches to their columns.
BBOX_PARAMETERS = {
    "topLeft[lat]": "tl_lat",
    "topLeft[long]": "tl_long",
    "bottomRight[lat]": "br_lat",
    "bottomRight[long]": "br_long",
}
# Composite key of a tile: its `BOUNDS_COLUMNS` in microdegrees.
TILE_KEY = ("west_e6", "north_e6", "east_e6", "south_e6")


def _with_tile_key(tiles: DataFrame) -> DataFrame:
    return tiles.withColumns(
        {key: millionths(col(column)) for key, column in zip(TILE_KEY, BOUNDS_COLUMNS)}
    )


def plan_tiles(area_responses: DataFrame) -> DataFrame:
    """Return the distinct tiles to request, assigning shared tiles to the first area by name.

    That area takes precedence when listings are deduplicated, so the other requests are redundant.
    """
    tiles = split_into_tiles(extract_area_bboxes(area_responses)).select(
        "country", "area_name", *BOUNDS_COLUMNS
    )
    order_by = [asc_nulls_last("area_name"), "country", *BOUNDS_COLUMNS]
    return deduplicate_by_key(_with_tile_key(tiles), TILE_KEY, order_by)


def find_pending_tiles(
    area_responses: DataFrame, tile_responses: DataFrame
) -> DataFrame:
    """Return the planned tiles that have no valid response, with `tries` and `last_status`."""
    attempt_stats = (
        _with_tile_key(parse_response_array(tile_responses))
        .groupBy(*TILE_KEY)
        .agg(
            count("*").alias("tries"),
            max_by("status", "response_id").alias("last_status"),
            count("elements").alias("_good"),
        )
    )
    planned_tiles = plan_tiles(area_responses).join(
        attempt_stats, list(TILE_KEY), "left"
    )
    return (
        planned_tiles.fillna(0, ["tries", "_good"])
        .filter(col("_good") == 0)
        .drop("_good")
    )


def fetch_bboxes(bboxes: DataFrame, source: Source, policy: FetchPolicy) -> DataFrame:
    """Query `source` with each row's `BOUNDS_COLUMNS`, appending the parameters and response."""
    params = {
        name: plain_decimal(col(column)) for name, column in BBOX_PARAMETERS.items()
    }
    return fetch(bboxes, source, params, policy)


def replay_of(responses: DataFrame) -> Source:
    """Return a source that replays the latest recorded response for each bounding box."""
    return RecordedSource(responses, BBOX_PARAMETERS, millionths)


class RecordedAreaSource(Source):
    """Serves a country's bounding box request from responses recorded for smaller boxes.

    The result is paginated, with one row for the latest attempt of each recorded box that overlaps
    the requested box. A request with no overlapping box appears as a timeout.
    """

    def __init__(self, recorded_responses: DataFrame):
        self._last = deduplicate_by_key(
            recorded_responses, ["country", *BOUNDS_COLUMNS], [desc("response_id")]
        )

    def answer(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        west, north, east, south = map(col, BOUNDS_COLUMNS)
        page_bounds = struct(*BOUNDS_COLUMNS).alias("_page")
        pages = self._last.select(
            "country", page_bounds, "response_id", "status", "body"
        )
        matched = measured_lookup(pages, requests, ["country"], "inner").filter(
            (col("_page.tl_long") < east)
            & (col("_page.br_long") > west)
            & (col("_page.br_lat") < north)
            & (col("_page.tl_lat") > south)
        )
        join_keys = ["country", *BOUNDS_COLUMNS]
        unmatched = lookup(
            requests, matched.select(join_keys).distinct(), join_keys, "left_anti"
        )
        responses = matched.drop("_page").unionByName(
            unmatched, allowMissingColumns=True
        )
        return responses.withColumn("fetched_at", current_timestamp())


def land_responses(
    bboxes: DataFrame,
    source: Source,
    table: VersionedTable,
    view_name: str,
    policy: FetchPolicy,
) -> DataFrame:
    """Fetch each bounding box, write the responses to `table` and register them as a temp view."""
    snapshot = table.replace(fetch_bboxes(bboxes, source, policy))
    table.read(snapshot).createOrReplaceTempView(view_name)
    return table.spark.table(view_name)


def tile_fetch_landing(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    rate_limit: float | None = None,
) -> DataFrame:
    """Replay each area's tile requests and return the parameters, status and response size."""
    recorded_responses = load(spark, data_dir, "tile_responses")
    landed_responses = land_responses(
        recorded_responses.select("area_name", *BOUNDS_COLUMNS).distinct(),
        RecordedSource(recorded_responses, BBOX_PARAMETERS),
        VersionedTable(spark, location or new_scratch_dir(spark, "tile_answers")),
        "tile_answers",
        FetchPolicy(rate_limit=rate_limit),
    )
    return landed_responses.select(
        "area_name",
        *BOUNDS_COLUMNS,
        concat_ws(",", *[col(PARAMS_COLUMN)[name] for name in BBOX_PARAMETERS]).alias(
            "params"
        ),
        "status",
        octet_length("body").cast("bigint").alias("body_bytes"),
    )
