"""Parse a crawl's tile responses into typed listings."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    inline,
    isnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from gleanery.functions.documents import is_present, record_type
from gleanery.functions.geometry import (
    WORLD_BBOX,
    geojson_or_point,
    is_well_formed,
    shape_from_variant,
)
from gleanery.functions.numbers import finite_number, whole_number
from gleanery.operators.answers import (
    explode_response_elements,
    rejection_reason,
    parse_response_array,
)
from gleanery.operators.dedupe import deduplicate_by_key
from gleanery.operators.runs import with_run_metadata
from gleanery.plans.dataset import Manifest
from gleanery.sources.parquet import Layout
from gleanery.sources.tables import SCHEMAS

LISTINGS = Manifest(
    dataset_id="listings",
    name="Property listings",
    fields=SCHEMAS["listing_history"],
    keys=("id",),
    layout=Layout(folders=("country", "year", "month")),
    coverage=WORLD_BBOX,
    description="Residential developments with their place, developer, prices and status.",
    category="real-estate",
    tags=("geospatial", "monthly"),
)

# Map each output column to its field path in the listing JSON.
TEXT_FIELD_PATHS = {
    "name": "name",
    "name_ar": "nameAr",
    "developer_name": "developer.name",
    "currency": "currency.code",
    "status": "status",
}
NUMERIC_FIELD_PATHS = {
    "id": "id",
    "latitude": "lat",
    "longitude": "long",
    "min_price": "min_price.value",
    "max_price": "max_price.value",
}
_FIELD_PATHS = {**TEXT_FIELD_PATHS, **NUMERIC_FIELD_PATHS, "geometry": "geometry"}

# Deduplication order: prefer the first area by name (nulls last), then the earliest hit.
HIT_PRECEDENCE = ("area_name IS NULL", "area_name", "response_id", "position")
UNREADABLE_VALUE = "unreadable_value"
UNREADABLE_GEOMETRY = "unreadable_geometry"


def parse_numeric_field(text: Column, path: str) -> Column:
    """Parse the text of the numeric field at `path`, returning null if it is invalid."""
    return whole_number(text) if path == "id" else finite_number(text)


def _listing_schema(columns: Collection[str]) -> str:
    paths = [path for column, path in _FIELD_PATHS.items() if column in columns]
    return record_type(
        {path: "variant" if path == "geometry" else "string" for path in paths}
    )


def _typed_columns(columns: Collection[str]) -> dict[str, Column]:
    values = {
        name: col(f"element.{path}")
        for name, path in _FIELD_PATHS.items()
        if name in columns
    }
    numeric_columns = [name for name in values if name in NUMERIC_FIELD_PATHS]
    return values | {
        name: parse_numeric_field(values[name], _FIELD_PATHS[name])
        for name in numeric_columns
    }


def extract_listing_hits(
    responses: DataFrame, columns: Collection[str] = tuple(_FIELD_PATHS)
) -> DataFrame:
    """Return one row per listing occurrence (hit) in valid responses, with the response columns.

    Args:
        columns: the output columns to extract from each listing. All are cast to their output
            types except `geometry`, which holds the raw GeoJSON as a variant.
    """
    elements = explode_response_elements(responses, _listing_schema(columns))
    return elements.withColumns(_typed_columns(columns)).drop("element")


def _error_struct(reason: Column, field: str | None, content: Column) -> Column:
    field_name = lit(field).cast("string")
    error = struct(
        reason.alias("reason"), field_name.alias("field"), content.alias("content")
    )
    return when(reason.isNotNull(), error)


def _unreadable_value_error(column: str) -> Column:
    path = _FIELD_PATHS[column]
    value = col(f"element.{path}")
    if column == "geometry":
        is_invalid = is_present(value) & ~is_well_formed(shape_from_variant(value))
        return _error_struct(
            when(is_invalid, UNREADABLE_GEOMETRY), path, to_json(value)
        )
    is_invalid = value.isNotNull() & parse_numeric_field(value, path).isNull()
    return _error_struct(when(is_invalid, UNREADABLE_VALUE), path, value)


def validate_hits(
    responses: DataFrame, columns: Collection[str] = tuple(_FIELD_PATHS)
) -> DataFrame:
    """Return the `extract_listing_hits` rows plus validation errors, parsing each body once.

    Each hit lists its field errors in `unreadable`. A response without hits yields one row with a
    null `position`; if the response is invalid, that row also has a `reason` and the `body`.
    All rows include `http_status`.
    """
    columns_to_validate = [
        name
        for name in _FIELD_PATHS
        if name in columns and name not in TEXT_FIELD_PATHS
    ]
    field_errors = array_compact(
        array(*map(_unreadable_value_error, columns_to_validate))
    )
    return (
        parse_response_array(responses, _listing_schema(columns))
        .withColumns(
            {
                "reason": rejection_reason(),
                "body": when(isnull("elements"), col("body")),
            }
        )
        .withColumnRenamed("status", "http_status")
        .select("*", posexplode_outer("elements").alias("position", "element"))
        .withColumns({**_typed_columns(columns), "unreadable": field_errors})
        .drop("elements", "element")
    )


def deduplicate_hits(
    hits: DataFrame, run_time: datetime, keys: Sequence[str] = LISTINGS.keys
) -> DataFrame:
    """Deduplicate hits by `keys` and add run metadata. Missing or invalid ids count as one id."""
    listings = deduplicate_by_key(
        hits.filter("position >= 0"), keys, [*map(expr, HIT_PRECEDENCE)]
    )
    geometry = geojson_or_point(col("geometry"), col("longitude"), col("latitude"))
    return with_run_metadata(listings.withColumn("geometry", geometry), run_time)


def extract_listings(
    responses: DataFrame, run_time: datetime, keys: Sequence[str] = LISTINGS.keys
) -> DataFrame:
    """Extract deduplicated listings from `responses`. See `deduplicate_hits`."""
    return deduplicate_hits(extract_listing_hits(responses), run_time, keys)


def extract_errors(validated_hits: DataFrame) -> DataFrame:
    """Return one row per error in the output of `validate_hits`, with its `reason` and `content`.

    An invalid response yields one row with its body. An unparseable number or geometry yields one
    row with its `position`, `field` and raw text.
    """
    response_errors = array_compact(
        array(_error_struct(col("reason"), None, col("body")))
    )
    response_columns = [
        "response_id",
        "country",
        "area_name",
        col("http_status").alias("status"),
    ]
    return validated_hits.select(
        *response_columns, "position", inline(concat(response_errors, "unreadable"))
    )


def extract_crawl_errors(
    area_responses: DataFrame, validated_tiles: DataFrame
) -> DataFrame:
    """Union the area and tile search errors. `search` identifies the source of `response_id`."""
    unnamed_areas = area_responses.withColumn("area_name", lit(None).cast("string"))
    area_errors = extract_errors(validate_hits(unnamed_areas, ["geometry"]))
    tile_errors = extract_errors(validated_tiles)
    return area_errors.selectExpr("'areas' AS search", "*").union(
        tile_errors.selectExpr("'tiles'", "*")
    )
