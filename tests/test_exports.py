"""Test the format and contents of published files as seen by external readers."""

import json
import struct
from collections import defaultdict

import pyarrow.dataset
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from gleanery.catalog.index import registry_index_publish
from gleanery.countries.extract import countries_extract_publish
from gleanery.listings.exports import (
    listings_geoparquet_export,
    listings_partitioned_write,
    listings_spatial_publish,
)
from gleanery.listings.sql import HITS
from gleanery.plans.reader import export_geoparquet, open_dataset
from gleanery.sources.arrow_files import ArrowFiles
from gleanery.sources.exports import new_export
from gleanery.sources.geoparquet import write_geoparquet
from gleanery.sources.parquet import write_parquet
from tests.support import data_files, make_df, sort_rows, collect_sorted_rows, run_sql


def packed(geojson: str | None) -> tuple:
    """Compute a GeoJSON geometry's expected type, hex WKB and bounding box in plain Python."""
    positions = []

    def pack_position(values):
        positions.append(values[:2])
        return struct.pack("<dd", *values[:2])

    def make_list_packer(pack):
        return lambda parts: struct.pack("<I", len(parts)) + b"".join(map(pack, parts))

    def with_header(type_code, pack):
        return lambda coordinates: struct.pack("<BI", 1, type_code) + pack(coordinates)

    pack_polygon = with_header(3, make_list_packer(make_list_packer(pack_position)))
    packers = {
        "Point": with_header(1, pack_position),
        "Polygon": pack_polygon,
        "MultiPolygon": with_header(6, make_list_packer(pack_polygon)),
    }
    try:
        geometry = json.loads(geojson)
        wkb = packers[geometry["type"]](geometry["coordinates"])
        xs, ys = zip(*positions)
    except (TypeError, ValueError, KeyError, struct.error):
        return (None,) * 6
    return geometry["type"], wkb.hex().upper(), min(xs), min(ys), max(xs), max(ys)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/listing_history.parquet").to_pylist()


def test_geoparquet_export_preserves_geometries(spark, data_dir, history, tmp_path):
    exported_df = listings_geoparquet_export(spark, data_dir, str(tmp_path))
    expected = {
        (row["extracted_at"], row["id"], *packed(row["geometry"])) for row in history
    }
    assert collect_sorted_rows(exported_df) == sort_rows(expected)
    files = data_files(str(tmp_path))
    assert sum(pq.read_metadata(file).num_rows for file in files) == len(expected)
    for file in map(pq.ParquetFile, files):
        geo = json.loads(file.schema_arrow.metadata[b"geo"])
        column_metadata, table = geo["columns"][geo["primary_column"]], file.read()
        type_codes = {wkb[1] for wkb in table["geometry"].drop_null().to_pylist()}
        geometry_types = sorted(
            {1: "Point", 3: "Polygon", 6: "MultiPolygon"}[code] for code in type_codes
        )
        assert (column_metadata["encoding"], column_metadata["geometry_types"]) == (
            "WKB",
            geometry_types,
        )
        assert table.column_names == [*history[0], "bbox"]


def test_crawl_is_published_and_exported_with_wkb_geometries(spark, data_dir, tmp_path):
    deduplicate_sql = f"""
        SELECT id, country, area_name, coalesce(e->>'geometry',
            json_object('type', 'Point', 'coordinates', [longitude, latitude])::VARCHAR)
        FROM {HITS} QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY area_name NULLS LAST, response_id, position) = 1"""
    expected = [
        (*row[:3], *packed(row[3])[:2])
        for row in collect_sorted_rows(run_sql(deduplicate_sql, data_dir))
    ]
    location = str(tmp_path / "map")
    assert (
        collect_sorted_rows(
            listings_spatial_publish(spark, data_dir, tmp_path, location)
        )
        == expected
    )

    published_df = open_dataset(spark, tmp_path, "spatial_listings")
    assert (len(published_df.columns), dict(published_df.dtypes)["geometry"]) == (
        16,
        "binary",
    )
    export_geoparquet(spark, tmp_path, "spatial_listings@20251101", location)
    assert collect_sorted_rows(pq.read_table(location)) == collect_sorted_rows(
        published_df
    )


def test_arrow_s3_options_use_session_s3a_config(spark, settings):
    # Dummy credentials for this test.
    settings({"fs.s3a.endpoint": "store.invalid", "fs.s3a.path.style.access": "true"})
    settings({"fs.s3a.access.key": "general", "fs.s3a.bucket.maps.access.key": "own"})
    options = ArrowFiles.of(spark).s3_options("maps")
    assert (
        options.items()
        >= {"endpoint_override": "store.invalid", "access_key": "own"}.items()
    )
    assert not options["force_virtual_addressing"]


def test_malformed_geometries_are_exported_as_null(spark, tmp_path):
    # Intentionally malformed test data.
    coordinates = [
        "[1]",
        "[1,null]",
        '["1","2"]',
        "[[1,2]]",
        "[[[1,2],null]]",
        "[null]",
        "[1,2",
    ]
    geojson_strings = [
        f'{{"type":"{geometry_type}","coordinates":{text}}}'
        for geometry_type in ("Point", "Polygon", "point")
        for text in coordinates
    ]
    geojson_strings += [
        '{"type":"Point","coordinates":[1,2]',
        '[{"type":"Point","coordinates":[1,2]}]',
    ]
    df = make_df(spark, "geometry string", zip(geojson_strings)).withColumn(
        "text", col("geometry")
    )
    exported_df = write_geoparquet(df, tmp_path / "shapes")
    assert collect_sorted_rows(exported_df.select("text", "geometry")) == sort_rows(
        (text, None) for text in geojson_strings
    )


def test_export_rerun_overwrites_partitions(spark, data_dir, history, tmp_path):
    rows_by_partition = defaultdict(list)
    for row in history:
        rows_by_partition[row["country"], row["year"], row["month"]].append(row)
    listings_partitioned_write(spark, data_dir, str(tmp_path))
    partition_stats = listings_partitioned_write(
        spark, data_dir, str(tmp_path)
    ).collect()

    assert sorted(stats[:3] for stats in partition_stats) == sorted(rows_by_partition)
    for stats in partition_stats:
        rows = rows_by_partition[stats[:3]]
        prices = [row["min_price"] for row in rows if row["min_price"] is not None]
        assert (stats.row_count, stats.files) == (len(rows), 1)
        assert stats.listings == len({row["id"] for row in rows} - {None})
        assert stats.min_price_sum == (pytest.approx(sum(prices)) if prices else None)
    arrow_dataset = pyarrow.dataset.dataset(tmp_path, partitioning="hive")
    assert (arrow_dataset.count_rows(), set(arrow_dataset.schema.names)) == (
        len(history),
        set(history[0]),
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(history)
    assert len(data_files(str(tmp_path))) == len(rows_by_partition)


def test_files_are_zstd_with_bounded_row_groups(spark, tmp_path):
    assert write_parquet(spark.range(250_000, numPartitions=1), tmp_path) == 250_000
    (footer,) = map(pq.read_metadata, data_files(str(tmp_path)))
    row_groups = [footer.row_group(n) for n in range(footer.num_row_groups)]
    assert [group.num_rows for group in row_groups] == [100_000, 100_000, 50_000]
    assert row_groups[0].column(0).compression == "ZSTD"


def test_interrupted_export_preserves_previous_export(spark, tmp_path):
    with new_export(spark, tmp_path) as completed_path:
        write_parquet(spark.range(1), completed_path)
    with pytest.raises(InterruptedError), new_export(
        spark, tmp_path
    ) as interrupted_path:
        write_parquet(spark.range(5), interrupted_path)
        raise InterruptedError
    assert collect_sorted_rows(pq.read_table(tmp_path)) == [(0,)]


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError), new_export(spark, tmp_path):
        pass
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_countries_are_sorted_by_descending_population_across_files(
    spark, medium_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    first_result = collect_sorted_rows(
        countries_extract_publish(spark, medium_dir, tmp_path)
    )
    files = sorted(tmp_path.glob("countries/write_id=*/year=2025/month=11/*.parquet"))
    populations = [
        n
        for file in files
        for n in pq.ParquetFile(file).read()["population"].to_pylist()
    ]
    assert len(files) > 1
    assert populations == sorted(populations, reverse=True)
    assert (
        collect_sorted_rows(countries_extract_publish(spark, medium_dir, tmp_path))
        == first_result
    )


def test_registry_index_is_nested_json_with_totals(spark, small_dir, tmp_path):
    registry_index_publish(spark, small_dir, str(tmp_path))

    def read_records(name):
        files = (tmp_path / name).glob("*.json")
        return [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]

    datasets = read_records("datasets")
    (total,) = [row for row in read_records("totals") if row["is_total"]]
    assert total["datasets"] == len(datasets)
    assert total["total_records"] == sum(
        entry["metrics"]["records"] for entry in datasets
    )
    assert any(
        "frequency" in entry.get("schedule", {}) and entry.get("tags")
        for entry in datasets
    )
