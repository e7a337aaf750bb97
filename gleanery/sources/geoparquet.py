"""Write GeoParquet 1.1 files that GIS tools can open directly.

Spark's Parquet writer cannot add the `geo` metadata to a file footer, so each task writes its
partition with Arrow. Spark parses the geometries and computes their bounds; Python only
serializes them.
"""

import itertools
import json
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import BinaryType

from gleanery.functions.geometry import (
    extent,
    geojson_type,
    is_well_formed,
    shape_from_text,
)
from gleanery.operators.columns import with_column_computed_once
from gleanery.sources.arrow_files import ArrowFiles
from gleanery.sources.exports import new_export
from gleanery.sources.files import Folder
from gleanery.sources.parquet import Layout

# Well-known binary (WKB) geometry type codes.
WKB_CODES = {"Point": 1, "Polygon": 3, "MultiPolygon": 6}
BBOX = "bbox"
_BBOX_SIDES = {
    "xmin": "min_lon",
    "ymin": "min_lat",
    "xmax": "max_lon",
    "ymax": "max_lat",
}
_ROW_GROUP_BYTES = 128 * 2**20


def _wkb_header(geom_type: str) -> bytes:
    return b"\x01" + WKB_CODES[geom_type].to_bytes(4, "little")


def wkb_type(geometry: Column) -> Column:
    """Return the GeoJSON type name of a WKB geometry, read from its header."""
    map_entries = [
        lit(part)
        for geom_type in WKB_CODES
        for part in (_wkb_header(geom_type), geom_type)
    ]
    return create_map(*map_entries)[substring(geometry, 1, 5)]


def _to_binary_array(values: np.ndarray, width: int) -> pa.Array:
    packed = pa.Array.from_buffers(
        pa.binary(width), len(values), [None, pa.py_buffer(values)]
    )
    return packed.cast(pa.binary())


def _concat_list_items(
    lists: pa.ListArray, items: pa.Array, *, counted: bool = True
) -> pa.Array:
    """Concatenate each list's binary items, prefixed with the item count if `counted` is set."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    payload = pc.binary_join(pa.ListArray.from_arrays(offsets, items), b"")
    return (
        _prepend_bytes(_to_binary_array(lengths.astype("<u4"), 4), payload)
        if counted
        else payload
    )


def _prepend_bytes(prefix: bytes | pa.Array, payload: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(prefix, payload, b"")


def _to_wkb(shapes: pa.Array) -> pa.Array:
    """Encode an array of shapes as little-endian 2D WKB."""
    geom_types, coords = shapes.flatten()
    polygons = coords.flatten()
    rings = polygons.flatten()
    positions = rings.flatten()
    axes = [pc.list_element(positions, axis).to_numpy() for axis in (0, 1)]
    xy_pairs = _to_binary_array(np.column_stack(axes).astype("<f8"), 16)
    parts_wkb = _prepend_bytes(
        _wkb_header("Polygon"),
        _concat_list_items(polygons, _concat_list_items(rings, xy_pairs)),
    )
    polygon_wkb = _concat_list_items(coords, parts_wkb, counted=False)
    # A point is stored as a single-position polygon, so its coordinates are the last 16 bytes.
    point_wkb = _prepend_bytes(_wkb_header("Point"), pc.binary_slice(polygon_wkb, -16))
    multipolygon_wkb = _prepend_bytes(
        _wkb_header("MultiPolygon"), _concat_list_items(coords, parts_wkb)
    )
    return pc.choose(
        pc.index_in(geom_types, pa.array(list(WKB_CODES))),
        point_wkb,
        polygon_wkb,
        multipolygon_wkb,
    )


def _build_geo_metadata(
    column: str, wkb_headers: Iterable[bytes], has_bbox: bool
) -> str:
    geom_types = [
        geom_type
        for geom_type in sorted(WKB_CODES)
        if _wkb_header(geom_type) in wkb_headers
    ]
    column_metadata = {"encoding": "WKB", "geometry_types": geom_types}
    if has_bbox:
        column_metadata["covering"] = {
            BBOX: {side: [BBOX, side] for side in _BBOX_SIDES}
        }
    return json.dumps(
        {
            "version": "1.1.0",
            "primary_column": column,
            "columns": {column: column_metadata},
        }
    )


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        num_rows = sum(map(len, buffer))
        num_bytes = sum(b.nbytes for b in buffer)
        if buffer and (
            num_rows + len(batch) > Layout().row_group_rows
            or num_bytes > _ROW_GROUP_BYTES
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.Table.from_batches(buffer)


def _write_file(
    stores: ArrowFiles, uri: str, column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's partition as a single file under `uri`, skipping empty partitions."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    wkb_headers = set()
    options = {"compression": "zstd", "store_schema": False}
    with (
        stores.task_file(uri, "parquet") as file,
        pq.ParquetWriter(file, first_batch.schema, **options) as writer,
    ):
        for row_group in _iter_row_groups(itertools.chain([first_batch], batches)):
            wkb_headers.update(
                pc.binary_slice(row_group[column], 0, 5).unique().to_pylist()
            )
            writer.write_table(row_group)
            yield pa.record_batch({"rows": [len(row_group)]})
        geo_metadata = _build_geo_metadata(
            column, wkb_headers, BBOX in first_batch.schema.names
        )
        writer.add_key_value_metadata({"geo": geo_metadata})


def with_wkb_geometry(df: DataFrame, column: str = "geometry") -> DataFrame:
    """Convert the GeoJSON strings in `column` to WKB and add a `bbox` column.

    Both are null if the geometry is malformed, empty or of a type not in `WKB_CODES`.
    """
    typed_df = with_column_computed_once(df, "_type", geojson_type(col(column)))
    parsed_df = with_column_computed_once(
        typed_df, "_shape", shape_from_text(col(column), col("_type"))
    )
    shape, bounds = col("_shape"), col("_extent")
    is_valid = shape["type"].isin(list(WKB_CODES)) & is_well_formed(shape)
    bbox = struct(*[bounds[side].alias(name) for name, side in _BBOX_SIDES.items()])
    return (
        with_column_computed_once(parsed_df, "_extent", when(is_valid, extent(shape)))
        .withColumn(
            column, arrow_udf(_to_wkb, "binary")(when(bounds.isNotNull(), shape))
        )
        .withColumn(BBOX, when(bounds.isNotNull(), bbox))
        .drop("_type", "_shape", "_extent")
    )


def write_geoparquet(
    df: DataFrame, location: str, column: str = "geometry"
) -> DataFrame:
    """Export `df` as GeoParquet, replacing any previous export, and read the result back.

    `column` holds WKB or GeoJSON strings. GeoJSON is converted by `with_wkb_geometry`,
    which adds a `bbox` column so readers can filter without decoding geometries.
    """
    spark = df.sparkSession
    if df.schema[column].dataType != BinaryType():
        df = with_wkb_geometry(df, column)
    with new_export(spark, location) as staging_path:
        staging_dir = Folder(spark, staging_path)
        write_file = partial(
            _write_file, ArrowFiles.of(spark), staging_dir.uri(), column
        )
        df.mapInArrow(write_file, "rows bigint").write.format("noop").mode(
            "append"
        ).save()
        staging_dir.create("_SUCCESS")
    return spark.read.schema(df.schema).parquet(str(location))
