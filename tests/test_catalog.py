"""Tests for dataset definition, discovery and auditing, using a fake API endpoint."""

import json
from dataclasses import dataclass, replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from gleanery.catalog.health import published_dataset_audit
from gleanery.catalog.registration import (
    datasets_publish_register,
    read_entry_dataset,
    register,
)
from gleanery.plans.dataset import Dataset, Manifest
from gleanery.plans.recipe import Recipe
from gleanery.sources.api import RequestConfig
from gleanery.sources.json_files import SourceUnavailable
from gleanery.sources.tables import RUN_TIME
from gleanery.sources.web import Response, Endpoint, Request
from tests.support import collect_sorted_rows, run_sql, utc, write_tables

TIDES = Recipe(
    Manifest("tides", "Tides", "id int"),
    "https://api.invalid/tides",
    lambda records, _run_time: records,
    requests=RequestConfig(
        {"client": "test"}, {"all": 1}, "page", pages=3, records_path="data.items"
    ),
)


@dataclass
class FakePaginatedApi(Endpoint):
    """Fake API that serves `pages` to requests with the expected header and query parameter."""

    pages: list

    def send(self, request: Request) -> Response:
        if (request.headers.get("client"), request.params.get("all")) != ("test", "1"):
            return Response(401, None)
        items = self.pages[int(request.params["page"]) - 1]
        return Response(200, json.dumps({"id": 0, "data": {"items": items}}))


def test_recipe_fetches_nested_records_within_rate_limit(spark, tmp_path):
    source = FakePaginatedApi([[{"id": 1}, {"id": 2}], {"a": {"id": 3}}, []])
    replace(TIDES, requests=replace(TIDES.requests, rate_limit=2)).publish(
        spark, tmp_path, RUN_TIME, source
    )
    dataset = Dataset(spark, TIDES.manifest, tmp_path)
    assert collect_sorted_rows(dataset.table.read()) == [(1,), (2,), (3,)]
    (first_fetched_at,), _, (last_fetched_at,) = collect_sorted_rows(
        dataset.side_table("responses").read().select("fetched_at")
    )
    assert (last_fetched_at - first_fetched_at).total_seconds() > 0.5

    unauthenticated_recipe = replace(
        TIDES, requests=replace(TIDES.requests, headers={})
    )
    with pytest.raises(SourceUnavailable, match="401"):
        unauthenticated_recipe.publish(spark, tmp_path, RUN_TIME, source)
    with pytest.raises(SourceUnavailable, match="1 answers hold no records; 3"):
        TIDES.publish(spark, tmp_path, RUN_TIME, FakePaginatedApi([[], [], "gone"]))
    assert dataset.table.last_id() == 1


def test_published_datasets_are_registered_from_version_history(
    spark, awkward_dir, tmp_path
):
    stats_sql = """
        SELECT (SELECT count(*) FROM (FROM climate_archive UNION ALL FROM climate_revisions)),
            (SELECT count(cca3) FROM country_feed), count(*), max_by(size, run),
            min(run)::DATE, max(run)::DATE
        FROM (SELECT extracted_at AS run, count(*) AS size FROM listing_history GROUP BY ALL)"""
    ((reading_count, country_count, *listing_stats),) = collect_sorted_rows(
        run_sql(stats_sql, awkward_dir)
    )
    run_date = date(2025, 11, 1)
    total = reading_count + country_count + listing_stats[1]
    expected = [
        (
            "climate",
            "climate",
            "weather,temperature",
            2,
            reading_count,
            run_date,
            run_date,
            1,
            total,
            True,
        ),
        (
            "countries",
            "demographics",
            "world,population",
            1,
            country_count,
            run_date,
            run_date,
            1,
            total,
            False,
        ),
        (
            "listings",
            "real-estate",
            "geospatial,monthly",
            *listing_stats,
            1,
            total,
            False,
        ),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                datasets_publish_register(spark, awkward_dir, str(tmp_path))
            )
            == expected
        )

    tides = Dataset(spark, TIDES.manifest, tmp_path)
    tides.publish(spark.range(2))
    entries = register([tides], str(tmp_path / "registry")).sort("id").collect()
    assert [read_entry_dataset(spark, e).count() for e in entries] == [
        reading_count,
        country_count,
        listing_stats[1],
        2,
    ]


def test_audit_fails_on_schema_mismatch_out_of_coverage_rows_and_row_count_drop(
    spark, tmp_path
):
    def make_listing(month: int, listing_id: int) -> dict:
        run_metadata = {
            "extracted_at": utc(2025, month, 15),
            "year": 2025,
            "month": month,
        }
        return {
            **run_metadata,
            "country": "XAR",
            "id": listing_id,
            "latitude": 5,
            "longitude": 50,
        }

    (folder := tmp_path / "input tables").mkdir()
    data_dir = write_tables(
        folder,
        coverage_boxes=[("XAR", 0, 10, 0, 10)],
        climate_archive=[(RUN_TIME, "s", "XAR", date(2025, 1, 1), 1.0, 2.0)],
        listing_history=[
            make_listing(9, 1),
            make_listing(9, 2),
            make_listing(9, 3),
            make_listing(10, 1),
        ],
    )
    archive_path = folder / "climate_archive.parquet"
    altered_table = pq.read_table(archive_path).drop(
        ["temperature_c", "precipitation_mm"]
    )
    pq.write_table(
        altered_table.append_column("precipitation_mm", [["2"]]), archive_path
    )
    failed_checks = (
        published_dataset_audit(spark, data_dir).filter("NOT passed").drop("passed")
    )
    assert collect_sorted_rows(failed_checks) == [
        ("climate", "absent_columns", 1, 0),
        ("climate", "mistyped_columns", 1, 0),
        ("listings", "outside_coverage", 1, 0),
        ("listings", "records", 1, 3),
    ]
