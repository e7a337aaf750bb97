"""Bounding boxes, tiling and overlap detection for crawl areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from gleanery.functions.documents import get_field_text
from gleanery.functions.geometry import (
    BBOX_COLUMNS,
    extent,
    shape_from_variant,
    bbox_union_aggregates,
)
from gleanery.functions.rows import all_not_null
from gleanery.operators.answers import explode_response_elements
from gleanery.operators.columns import with_column_computed_once
from gleanery.operators.components import connected_components
from gleanery.operators.containment import count_covering_boxes
from gleanery.operators.joins import lookup, measured_lookup, salted_lookup
from gleanery.operators.overlap import find_overlap_edges
from gleanery.operators.runs import get_latest_run
from gleanery.operators.tiling import (
    BOUNDS_COLUMNS,
    split_into_tiles,
    build_quadtree_tiles,
)
from gleanery.sources.tables import load
from gleanery.workspace import checkpointed


def extract_area_bboxes(responses_df: DataFrame) -> DataFrame:
    """Extract each area's id, name, geometry type and bounding box from successful responses."""
    areas_df = explode_response_elements(
        responses_df, "struct<id:string, name:string, geometry:variant>"
    )
    geometry = col("element.geometry")
    return with_column_computed_once(
        areas_df, "_extent", extent(shape_from_variant(geometry))
    ).select(
        "response_id",
        "position",
        "country",
        col("element.id").alias("area_id"),
        col("element.name").alias("area_name"),
        get_field_text(geometry, "type").alias("geometry_type"),
        *[f"_extent.{bound}" for bound in BBOX_COLUMNS],
    )


def group_overlapping(areas_df: DataFrame) -> DataFrame:
    """Group areas into connected components of overlapping bounding boxes.

    Return one row per area id with its group's id, size and bounding box.
    """
    valid_df = areas_df.filter(all_not_null(["area_id", *BBOX_COLUMNS]))
    bboxes_df = checkpointed(valid_df.groupBy("area_id").agg(*bbox_union_aggregates()))
    # Deduplicate identical bounding boxes into a single graph node.
    nodes_df = checkpointed(
        bboxes_df.groupBy(*BBOX_COLUMNS).agg(
            F.min("area_id").alias("node"), count("*").alias("areas")
        )
    )
    components_df = lookup(
        nodes_df, connected_components(find_overlap_edges(nodes_df)), ["node"]
    )
    components_df = checkpointed(
        components_df.withColumn("component", coalesce("component", "node"))
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.sum("areas").alias("group_size"),
        *bbox_union_aggregates(),
    )
    members_df = measured_lookup(bboxes_df, components_df, BBOX_COLUMNS).select(
        "area_id", "component"
    )
    return measured_lookup(members_df, groups_df, ["component"]).drop("component")


def reassign_areas(listings_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Return each listing id's current area and the area a crawl of `areas_df` would assign."""
    coord_columns = ["longitude", "latitude"]
    valid_df = listings_df.filter(col("id").isNotNull())
    distinct_df = checkpointed(
        valid_df.select("id", "area_name", *coord_columns).distinct()
    )
    bboxes_df = areas_df.withColumnsRenamed({"area_id": "owner", "area_name": "name"})
    with_coords_df = distinct_df.filter(all_not_null(coord_columns))
    missing_coords_df = distinct_df.filter(~all_not_null(coord_columns))
    joined_df = salted_lookup(
        with_coords_df,
        count_covering_boxes(with_coords_df, bboxes_df),
        coord_columns,
        "left",
    )
    return joined_df.unionByName(missing_coords_df, allowMissingColumns=True).select(
        "id",
        col("area_name").alias("old_area_name"),
        col("name").alias("new_area_name"),
        coalesce("owners", lit(0)).alias("covering_areas"),
    )


def area_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of every area in each area search response."""
    return extract_area_bboxes(load(spark, data_dir, "area_responses")).drop("country")


def area_tile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles to request for each area."""
    tiles_df = split_into_tiles(
        extract_area_bboxes(load(spark, data_dir, "area_responses"))
    )
    return tiles_df.select(
        "response_id", "position", "col_idx", "row_idx", "area_name", *BOUNDS_COLUMNS
    )


def overlapping_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas whose bounding boxes overlap transitively, so overlaps are crawled only once."""
    return group_overlapping(
        extract_area_bboxes(load(spark, data_dir, "area_responses"))
    )


def listings_area_reassign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the current listings to the newly fetched areas without recrawling."""
    current_df = get_latest_run(load(spark, data_dir, "listing_history"))
    return reassign_areas(
        current_df, extract_area_bboxes(load(spark, data_dir, "area_responses"))
    )


def adaptive_tile_split(
    spark: SparkSession, data_dir: str, result_limit: int = 10, deepest_level: int = 6
) -> DataFrame:
    """Build quadtree tiles from the current listings to fit the source's result limit.

    A tile is split until it holds at most `result_limit` listings or reaches `deepest_level`.
    """
    has_valid_coords = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    current_df = get_latest_run(load(spark, data_dir, "listing_history")).filter(
        has_valid_coords
    )
    points_df = current_df.select("id", "longitude", "latitude").distinct()
    tiles_df = build_quadtree_tiles(points_df, result_limit, deepest_level)
    return tiles_df.withColumnRenamed("points", "listings")
