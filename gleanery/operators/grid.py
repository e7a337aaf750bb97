"""An adaptive global grid that subdivides dense cells, for spatial joins of boxes and points.

A box is split into one fragment per cell it intersects. Bounds that extend beyond the cell are set
to infinity, so fragments that cover the same part of a cell compare equal and can be merged.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    signum,
    when,
)

CELL_COLUMNS = ("level", "cell_lon", "cell_lat")
# Cells at this level are a few micrometres wide and are not subdivided further.
FINEST_LEVEL = 18

_COARSEST_DEGREES = 4.0
_SUBDIVISION_FACTOR = 4
# Limits on the average and maximum number of fragments per box at the starting level.
_MAX_AVG_FRAGMENTS = 9
_MAX_FRAGMENTS = 100_000


def _cell_degrees(level: int) -> float:
    return _COARSEST_DEGREES / _SUBDIVISION_FACTOR**level


def _compress_out_of_range(coordinate: str) -> Column:
    """Compress coordinates beyond +/-180 degrees into a bounded margin.

    The mapping preserves order, so finer cells can still separate out-of-range values.
    """
    excess = F.abs(coordinate) - 180
    compressed = signum(coordinate) * least(180 + log1p(excess) / 4, lit(360.0))
    return when(excess > 0, compressed).otherwise(col(coordinate))


def _index(coordinate: str, level: int) -> Column:
    return floor(_compress_out_of_range(coordinate) / _cell_degrees(level))


def choose_grid_levels(boxes: DataFrame) -> range:
    """Return the grid levels to process, starting at the finest within the fragment limits."""
    width, height = (
        _compress_out_of_range(f"max_{axis}") - _compress_out_of_range(f"min_{axis}")
        for axis in ("lon", "lat")
    )

    def is_within_limits(level: int) -> Column:
        fragment_count = (width / _cell_degrees(level) + 1) * (
            height / _cell_degrees(level) + 1
        )
        return (avg(fragment_count) <= _MAX_AVG_FRAGMENTS) & (
            F.max(fragment_count) <= _MAX_FRAGMENTS
        )

    level_checks = boxes.agg(
        *map(is_within_limits, range(1, FINEST_LEVEL // 2))
    ).first()
    return range(level_checks.count(True), FINEST_LEVEL + 1)


def assign_points_to_cells(points: DataFrame, level: int) -> DataFrame:
    """Add the grid cell at `level` that contains each row's `longitude` and `latitude`."""
    cell = lit(level), _index("longitude", level), _index("latitude", level)
    return points.withColumns(dict(zip(CELL_COLUMNS, cell)))


def split_boxes_by_cell(boxes: DataFrame, level: int) -> DataFrame:
    """Split boxes, or fragments from the previous level, into one fragment per cell at `level`."""
    is_fragmented = "level" in boxes.columns
    for axis in ("lon", "lat"):
        min_column = f"min_{axis}"
        max_column = f"max_{axis}"
        cell_column = f"cell_{axis}"
        min_index = start = _index(min_column, level)
        max_index = end = _index(max_column, level)
        if is_fragmented:
            start = greatest(min_index, col(cell_column) * _SUBDIVISION_FACTOR)
            end = least(
                max_index,
                col(cell_column) * _SUBDIVISION_FACTOR + (_SUBDIVISION_FACTOR - 1),
            )
        boxes = boxes.withColumn(
            cell_column, explode(sequence(start, end))
        ).withColumns(
            {
                min_column: when(min_index < col(cell_column), -math.inf).otherwise(
                    col(min_column)
                ),
                max_column: when(max_index > col(cell_column), math.inf).otherwise(
                    col(max_column)
                ),
            }
        )
    return boxes.withColumn("level", lit(level))


def find_dense_cells(df: DataFrame, max_per_cell: int) -> DataFrame:
    """Return the cells that contain more than `max_per_cell` rows."""
    return (
        df.groupBy(*CELL_COLUMNS)
        .count()
        .filter(col("count") > max_per_cell)
        .drop("count")
    )
