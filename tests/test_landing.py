"""Test the JSON landing files written before a feed is published."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, timestamp_micros

from gleanery.climate.loads import climate_full_refresh
from gleanery.countries.extract import countries_extract_publish
from gleanery.sources.json_files import read_json, write_json
from gleanery.sources.tables import RUN_TIME
from gleanery.workspace import get_shared_dir
from tests.support import write_tables


# The stations and countries are synthetic test data.
def reading(number: int) -> tuple:
    return (
        number,
        RUN_TIME,
        f"s{number}",
        "Pier",
        "XAR",
        date(2025, 1, 1),
        "12.5",
        0.0,
        200,
    )


def country(number: int) -> dict:
    return {
        "cca3": f"X{number}",
        "name": {"common": "Isle"},
        "population": 5,
        "region": "North",
    }


@pytest.mark.parametrize(
    ("job", "table", "record"),
    [
        (climate_full_refresh, "station_readings", reading),
        (countries_extract_publish, "country_feed", country),
    ],
)
def test_landing_files_contain_full_feed_as_compressed_json(
    spark, tmp_path, job, table, record
):
    data_dir = write_tables(tmp_path, **{table: map(record, range(2000))})
    shared_dir = Path(get_shared_dir(spark))
    pattern = f"{table}-*/part-*"
    existing_files = set(shared_dir.glob(pattern))
    assert job(spark, data_dir, tmp_path / "lake").count() == 2000

    new_files = set(shared_dir.glob(pattern)) - existing_files
    assert {file.suffix for file in new_files} == {".gz"}
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in new_files)
    assert len(decompressed.splitlines()) == 2000
    assert sum(file.stat().st_size for file in new_files) < len(decompressed) / 5


def test_single_partition_round_trips_through_multiple_compressed_files(
    spark, tmp_path
):
    source_df = spark.range(250_000, numPartitions=1).withColumn(
        "at", timestamp_micros("id")
    )
    write_json(source_df, tmp_path / "feed", compressed=True)
    result_df = read_json(spark, tmp_path / "feed", source_df.schema)
    assert result_df.exceptAll(source_df).isEmpty()
    counts_per_file = result_df.groupBy(input_file_name()).count().collect()
    assert sorted(row["count"] for row in counts_per_file) == [50_000, 100_000, 100_000]
