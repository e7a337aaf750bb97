"""Profiling and data quality reports for crawl responses: fields, errors and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    struct,
    to_json,
    when,
)

from gleanery.functions.documents import (
    is_object,
    is_present,
    json_type,
    record_type,
    get_field_text,
)
from gleanery.functions.geometry import extent, point, shape_from_variant
from gleanery.listings.records import (
    NUMERIC_FIELD_PATHS,
    TEXT_FIELD_PATHS,
    validate_hits,
    extract_crawl_errors,
    extract_listing_hits,
    parse_numeric_field,
)
from gleanery.operators.answers import (
    HTTP_OK,
    explode_response_elements,
    parse_response_array,
)
from gleanery.operators.columns import with_column_computed_once
from gleanery.operators.members import explode_object_fields
from gleanery.operators.tiling import BOUNDS_COLUMNS
from gleanery.sources.json_files import (
    infer_nested_schema,
    extract_path_as_string,
    read_json,
    write_documents,
)
from gleanery.sources.tables import load
from gleanery.workspace import new_scratch_dir

_LISTING_GEOMETRY_TYPES = ("Point", "Polygon", "MultiPolygon")


def json_files_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid responses as JSON files and read the listings back with schema inference."""
    elements = col("elements")
    objects = F.filter(elements, is_object)
    responses = load(spark, data_dir, "tile_responses")
    valid_responses = parse_response_array(responses, "variant").filter(
        elements.isNotNull()
    )
    # Spark reads an array as rows only if every element is an object, so filter out non-objects.
    document = when(size(objects) == size(elements), col("body"))
    json_dir = new_scratch_dir(spark, "answers")
    write_documents(valid_responses, document.otherwise(to_json(objects)), json_dir)

    paths = {
        name: path.split(".") for name, path in {"id": "id", **TEXT_FIELD_PATHS}.items()
    }
    paths |= {"featured": ["featured"], "first_amenity": ["amenities", 0]}
    path_segments = {segment for path in paths.values() for segment in path}
    records = read_json(
        spark, json_dir, infer_nested_schema(spark, json_dir, path_segments)
    )
    string_records = records.select(
        [extract_path_as_string(records, *paths[name]).alias(name) for name in paths]
    )
    featured = col("featured")
    return string_records.withColumn(
        "featured", when(featured.isin("true", "false"), featured == "true")
    )


def json_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile response field paths and JSON types to detect drift before declaring a schema."""
    listings = explode_response_elements(load(spark, data_dir, "tile_responses"))
    return (
        explode_object_fields(listings.select("response_id", "element"), "element")
        .groupBy("path", "json_type")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("response_id").alias("responses"),
        )
    )


def listing_geometry_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometry source, type, point count and bounding box of each listing hit."""
    raw_geometry = col("geometry")
    fallback_point = point(col("longitude"), col("latitude"))

    def select_by_origin(
        from_shape: Column | str, from_coordinates: Column | str
    ) -> Column:
        return when(is_present(raw_geometry), from_shape).when(
            fallback_point.isNotNull(), from_coordinates
        )

    responses = load(spark, data_dir, "tile_responses")
    hits = extract_listing_hits(responses, ["geometry", "longitude", "latitude"])
    geometry_extent = extent(
        select_by_origin(shape_from_variant(raw_geometry), fallback_point)
    )
    return with_column_computed_once(hits, "_extent", geometry_extent).select(
        "response_id",
        "position",
        select_by_origin("shape", "coordinates").otherwise("none").alias("origin"),
        select_by_origin(get_field_text(raw_geometry, "type"), "Point").alias(
            "geometry_type"
        ),
        "_extent.points",
        col("_extent.min_lon").alias("xmin"),
        col("_extent.min_lat").alias("ymin"),
        col("_extent.max_lon").alias("xmax"),
        col("_extent.max_lat").alias("ymax"),
    )


def listing_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and type mismatches in the crawl per country and declared field."""
    paths = [*NUMERIC_FIELD_PATHS.values(), *TEXT_FIELD_PATHS.values(), "geometry"]

    def has_expected_type(path: str, value: Column) -> Column:
        if path in NUMERIC_FIELD_PATHS.values():
            return parse_numeric_field(value.cast("string"), path).isNotNull()
        if path in TEXT_FIELD_PATHS.values():
            return json_type(value) == "string"
        return get_field_text(value, "type").isin(*_LISTING_GEOMETRY_TYPES)

    def build_field_stats(path: str) -> Column:
        value = col(f"element.{path}")
        present_count = count_if(is_present(value))
        return struct(
            lit(path).alias("field"),
            count("*").alias("elements"),
            (count("*") - present_count).alias("missing"),
            (present_count - count_if(has_expected_type(path, value))).alias("unfit"),
        )

    responses = load(spark, data_dir, "tile_responses")
    return (
        explode_response_elements(
            responses, record_type(dict.fromkeys(paths, "variant"))
        )
        .groupBy("country")
        .agg(array(*map(build_field_stats, paths)).alias("_fields"))
        .select("country", inline("_fields"))
    )


def crawl_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, malformed responses and tiles with no valid response per area."""
    http_ok_count = F.sum("answered")
    valid_count = F.sum("good")
    return (
        parse_response_array(load(spark, data_dir, "tile_responses"))
        .groupBy("country", "area_name", *BOUNDS_COLUMNS)
        .agg(
            count("*").alias("tries"),
            count_if(col("status") == HTTP_OK).alias("answered"),
            count("elements").alias("good"),
            F.sum(array_size("elements")).alias("found"),
        )
        .groupBy("country", "area_name")
        .agg(
            F.sum("tries").alias("requests"),
            (F.sum("tries") - http_ok_count).alias("failed"),
            (http_ok_count - valid_count).alias("malformed"),
            count("*").alias("tiles"),
            count_if(col("good") == 0).alias("lost_tiles"),
            coalesce(F.sum("found"), lit(0)).alias("elements"),
        )
    )


def crawl_quarantine_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the responses and values that extraction would skip, with the reason and raw content."""
    validated_tiles = validate_hits(load(spark, data_dir, "tile_responses"))
    return extract_crawl_errors(
        load(spark, data_dir, "area_responses"), validated_tiles
    )


def listing_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the areas and statuses of listings that appear more than once in the crawl."""
    hits = extract_listing_hits(
        load(spark, data_dir, "tile_responses"), ["id", "status"]
    )
    return (
        hits.groupBy("id", "area_name", "status")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("hits"),
            count_distinct("area_name").alias("areas"),
            F.min("area_name").alias("first_area"),
            F.max("area_name").alias("last_area"),
            count_distinct("status").alias("statuses"),
        )
        .filter(col("id").isNotNull() & (col("hits") > 1))
    )
