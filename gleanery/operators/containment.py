"""Spatial join that finds the named bounding boxes containing each point."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gleanery.functions.geometry import BBOX_COLUMNS, in_bbox
from gleanery.functions.rows import all_not_null
from gleanery.operators.grid import (
    CELL_COLUMNS,
    FINEST_LEVEL,
    find_dense_cells,
    split_boxes_by_cell,
    choose_grid_levels,
    assign_points_to_cells,
)
from gleanery.operators.joins import lookup
from gleanery.workspace import checkpointed, materialize_and_count

_POINT_COLUMNS = ("longitude", "latitude")


def _aggregate_owners(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("owners").alias("owners"), F.min("name").alias("name")
    )


def _build_weighted_boxes(owner_boxes: DataFrame) -> DataFrame:
    """Return each distinct box with its `owners` count and minimum `name`.

    An owner with multiple distinct boxes could be double-counted, so its boxes retain their
    `owner` value and are not merged with those of other owners.
    """
    multi_box_owners = owner_boxes.groupBy("owner").count().filter(col("count") > 1)
    weighted = lookup(owner_boxes, multi_box_owners, ["owner"]).withColumns(
        {"owner": when(col("count").isNotNull(), col("owner")), "owners": lit(1)}
    )
    return _aggregate_owners(weighted, *BBOX_COLUMNS, "owner")


def _join_points_to_boxes(points: DataFrame, fragments: DataFrame) -> DataFrame:
    is_inside = in_bbox(col("longitude"), col("latitude"))
    matches = lookup(points, fragments, CELL_COLUMNS, "inner").filter(is_inside)
    return matches.select(*_POINT_COLUMNS, "owner", "owners", "name")


def count_covering_boxes(
    points: DataFrame, boxes: DataFrame, max_per_cell: int = 256
) -> DataFrame:
    """Return the distinct `owners` count and minimum `name` of the boxes covering each point.

    Uncovered points are omitted. A cell is joined once it has at most `max_per_cell` distinct
    points or at most `max_per_cell` distinct fragments, so the join cost is linear in its row
    count. Denser cells are subdivided. Duplicate points, duplicate boxes and all boxes that cover
    an entire cell are each collapsed into one row.

    Args:
        points: rows with `longitude` and `latitude`.
        boxes: rows with `owner`, `name` and `BBOX_COLUMNS`; bounds are inclusive.
    """
    unique_points = (
        points.select(*_POINT_COLUMNS).filter(all_not_null(_POINT_COLUMNS)).distinct()
    )
    valid_boxes = boxes.filter(all_not_null(["owner", *BBOX_COLUMNS]))
    owner_boxes = checkpointed(
        valid_boxes.groupBy("owner", *BBOX_COLUMNS).agg(F.min("name").alias("name"))
    )
    fragments, matches = _build_weighted_boxes(owner_boxes), []
    for level in choose_grid_levels(owner_boxes):
        unique_points = checkpointed(assign_points_to_cells(unique_points, level))
        fragments = checkpointed(
            _aggregate_owners(
                split_boxes_by_cell(fragments, level),
                *CELL_COLUMNS,
                *BBOX_COLUMNS,
                "owner"
            )
        )
        dense_per_side = [
            find_dense_cells(df, max_per_cell) for df in (fragments, unique_points)
        ]
        dense_cells, dense_count = materialize_and_count(
            checkpointed, lookup(*dense_per_side, CELL_COLUMNS, "left_semi")
        )
        if not dense_count or level == FINEST_LEVEL:
            matches.append(_join_points_to_boxes(unique_points, fragments))
            break
        matches.append(
            _join_points_to_boxes(
                unique_points, lookup(fragments, dense_cells, CELL_COLUMNS, "left_anti")
            )
        )
        unique_points = lookup(unique_points, dense_cells, CELL_COLUMNS, "left_semi")
        fragments = lookup(fragments, dense_cells, CELL_COLUMNS, "left_semi")

    per_owner = _aggregate_owners(
        reduce(DataFrame.unionByName, matches), *_POINT_COLUMNS, "owner"
    )
    distinct_owner_count = when(col("owner").isNull(), col("owners")).otherwise(1)
    return _aggregate_owners(
        per_owner.withColumn("owners", distinct_owner_count), *_POINT_COLUMNS
    )
