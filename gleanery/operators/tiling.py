"""Splitting of geographic areas into tiles small enough for a single request."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from gleanery.session import get_shuffle_partitions

# Tile side length in degrees, small enough for the listing search to return complete results.
TILE_STEP = Decimal("0.03")
# West, north, east and south.
BOUNDS_COLUMNS = ("tl_long", "tl_lat", "br_long", "br_lat")


def _explode_tile_indexes(min_column: str, max_column: str, step: Decimal) -> Column:
    """Explode into one zero-based index per tile needed to span `min_column` to `max_column`."""
    num_tiles = ceil((col(max_column) - col(min_column)) / float(step)).cast("int")
    return explode(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)))


def split_into_tiles(boxes: DataFrame, step: Decimal = TILE_STEP) -> DataFrame:
    """Split each box into one row per tile, adding `col_idx`, `row_idx` and `BOUNDS_COLUMNS`.

    Tiles start at the north-west corner, and the last column and row are clipped to the box. A
    box with zero width or height produces no tiles. Offsets are multiplied as decimals, so
    adjacent tiles compute exactly the same double for their shared edge.
    """

    def offset(index: Column) -> Column:
        return (index * lit(step)).cast("double")

    col_idx = col("col_idx")
    row_idx = col("row_idx")
    # Exploding adds no partitions, so repartition a large box's tile columns before exploding rows.
    num_partitions = get_shuffle_partitions(boxes.sparkSession)
    strips = boxes.withColumn(
        "col_idx", _explode_tile_indexes("min_lon", "max_lon", step)
    ).repartition(num_partitions)
    return strips.withColumn(
        "row_idx", _explode_tile_indexes("min_lat", "max_lat", step)
    ).withColumns(
        {
            "tl_long": col("min_lon") + offset(col_idx),
            "tl_lat": col("max_lat") - offset(row_idx),
            "br_long": least(col("min_lon") + offset(col_idx + 1), "max_lon"),
            "br_lat": greatest(col("max_lat") - offset(row_idx + 1), "min_lat"),
        }
    )


def build_quadtree_tiles(
    points: DataFrame, max_per_cell: int, max_level: int, step: Decimal = TILE_STEP
) -> DataFrame:
    """Return quadtree cells over `longitude` and `latitude` with at most `max_per_cell` points.

    Level 0 cells are `step` degrees wide. Cells at `max_level` are never split and may be
    `over_limit`. No iteration is needed: points are counted once at the finest level, and a cell
    is a leaf if its parent had to be split but it does not.
    """

    def finest_index(coordinate: str) -> Column:
        return floor(col(coordinate) / float(step) * 2**max_level)

    def cell_at(level: int) -> Column:
        return struct(
            lit(level).alias("level"),
            shiftright("_col", max_level - level).alias("col_idx"),
            shiftright("_row", max_level - level).alias("row_idx"),
        )

    root_columns = {
        "_tree_col": shiftright("_col", max_level),
        "_tree_row": shiftright("_row", max_level),
    }
    # Each tree has at most 4 ** max_level leaves, so partition by root to avoid further shuffles.
    finest_cells = (
        points.groupBy(
            finest_index("longitude").alias("_col"),
            finest_index("latitude").alias("_row"),
        )
        .count()
        .withColumns(root_columns)
        .repartition(*root_columns)
    )
    ancestors = inline(array(*[cell_at(level) for level in range(max_level + 1)]))
    sibling_window = Window.partitionBy(
        *root_columns, "level", shiftright("col_idx", 1), shiftright("row_idx", 1)
    )
    level = col("level")
    is_over_limit = col("points") > max_per_cell
    return (
        finest_cells.select(*root_columns, "count", ancestors)
        .groupBy(*root_columns, "level", "col_idx", "row_idx")
        .agg(F.sum("count").alias("points"))
        .withColumn(
            "_reached",
            (level == 0) | (F.sum("points").over(sibling_window) > max_per_cell),
        )
        .filter(col("_reached") & (~is_over_limit | (level == max_level)))
        .select(
            "level", "col_idx", "row_idx", "points", is_over_limit.alias("over_limit")
        )
    )
