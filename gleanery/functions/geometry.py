"""GeoJSON shapes as Spark columns.

Every shape is a `struct<type, coords>` with coordinates normalized to MultiPolygon nesting:
polygons, rings, then [longitude, latitude] positions. This lets one expression handle all types.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    get_json_object,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from gleanery.functions.documents import (
    STRICT_JSON_OPTIONS,
    is_present,
    get_field,
    get_field_text,
)

# Nesting depth of the coordinates array for each GeoJSON type.
_NESTING_DEPTHS = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
_MAX_NESTING_DEPTH = 4

BBOX_COLUMNS = ("min_lon", "max_lon", "min_lat", "max_lat")
WORLD_BBOX = dict(zip(BBOX_COLUMNS, (-180.0, 180.0, -90.0, 90.0)))


def _shape(geometry_type: Column, parse_coordinates: Callable[[str], Column]) -> Column:
    coords = lit(None)
    for depth in range(_MAX_NESTING_DEPTH, 0, -1):
        nested_coords = parse_coordinates("array<" * depth + "double" + ">" * depth)
        for _ in range(_MAX_NESTING_DEPTH - depth):
            nested_coords = array(nested_coords)
        types_at_depth = [
            name for name, type_depth in _NESTING_DEPTHS.items() if type_depth == depth
        ]
        coords = when(geometry_type.isin(types_at_depth), nested_coords).otherwise(
            coords
        )
    return struct(geometry_type.alias("type"), coords.alias("coords"))


def _evaluate_once(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Return `build_expr(value)`, evaluating `value` once however often it is referenced."""
    return transform(array(value), build_expr)[0]


def shape_from_variant(geojson: Column) -> Column:
    """Convert a GeoJSON geometry variant to a shape struct."""
    geometry_type = get_field_text(geojson, "type")
    return _shape(
        geometry_type, lambda sql_type: get_field(geojson, "coordinates", sql_type)
    )


def geojson_type(geojson: Column) -> Column:
    """Extract the `type` field from a GeoJSON string."""
    return get_json_object(geojson, "$.type")


def shape_from_text(geojson: Column, geometry_type: Column) -> Column:
    """Parse a GeoJSON string of a known geometry type into a shape struct.

    Coordinates are preserved bit for bit, including signed zeros.
    """

    def parse_coordinates(sql_type: str) -> Column:
        return from_json(geojson, f"coordinates {sql_type}", STRICT_JSON_OPTIONS)[
            "coordinates"
        ]

    return _shape(geometry_type, parse_coordinates)


def point(longitude: Column, latitude: Column) -> Column:
    """Return a Point shape, or null if either coordinate is null."""
    coords = array(array(array(array(longitude, latitude))))
    shape = struct(lit("Point").alias("type"), coords.alias("coords"))
    return when(longitude.isNotNull() & latitude.isNotNull(), shape)


def geojson_or_point(geojson: Column, longitude: Column, latitude: Column) -> Column:
    """Serialize a GeoJSON variant, falling back to a Point at the coordinates, then to null."""

    def format_geojson(geometry_type: Column, coordinates: Column) -> Column:
        return concat(
            lit('{"type":'),
            geometry_type,
            lit(',"coordinates":'),
            coordinates,
            lit("}"),
        )

    geometry_json = format_geojson(
        to_json(get_field(geojson, "type")), to_json(get_field(geojson, "coordinates"))
    )
    position = concat(
        lit("["), longitude.cast("string"), lit(","), latitude.cast("string"), lit("]")
    )
    return when(
        is_present(geojson), coalesce(geometry_json, to_json(geojson))
    ).otherwise(format_geojson(lit('"Point"'), position))


def _is_position(position: Column) -> Column:
    return get(position, 0).isNotNull() & get(position, 1).isNotNull()


def is_well_formed(shape: Column) -> Column:
    """Check whether a shape is non-empty and has no null arrays or incomplete positions."""
    well_formed = _evaluate_once(
        flatten(flatten(shape["coords"])),
        lambda positions: (size(positions) > 0) & forall(positions, _is_position),
    )
    return coalesce(well_formed, lit(False))


def extent(shape: Column) -> Column:
    """Return a struct with the number of valid positions (`points`) and their bounding box.

    The bounds are null if there are no valid positions.
    """
    rings = flatten(array_compact(shape["coords"]))
    positions = F.filter(flatten(array_compact(rings)), _is_position)

    def compute_extent(valid_positions: Column) -> Column:
        longitudes = transform(valid_positions, lambda position: position[0])
        latitudes = transform(valid_positions, lambda position: position[1])
        return struct(
            coalesce(array_size(valid_positions), lit(0)).alias("points"),
            array_min(longitudes).alias("min_lon"),
            array_max(longitudes).alias("max_lon"),
            array_min(latitudes).alias("min_lat"),
            array_max(latitudes).alias("max_lat"),
        )

    return _evaluate_once(positions, compute_extent)


def in_bbox(longitude: Column, latitude: Column) -> Column:
    """Check whether a position is within the row's `BBOX_COLUMNS` bounds, inclusive."""
    return longitude.between(col("min_lon"), col("max_lon")) & latitude.between(
        col("min_lat"), col("max_lat")
    )


def bbox_union_aggregates() -> list[Column]:
    """Return aggregate expressions for the bounding box that encloses all boxes in a group."""
    return [
        (F.min if bound.startswith("min") else F.max)(bound).alias(bound)
        for bound in BBOX_COLUMNS
    ]
