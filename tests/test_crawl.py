"""Tests for HTTP fetching and crawling, using fake endpoints and no external network access."""

import http.client
import io
import json
import time
import uuid
from dataclasses import dataclass, replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, repeat, spark_partition_id

from gleanery.cli import main
from gleanery.listings.crawl import Crawl, listings_crawl_publish, live_api_crawl
from gleanery.listings.records import LISTINGS
from gleanery.listings.requests import BBOX_PARAMETERS, tile_fetch_landing
from gleanery.operators.answers import explode_response_elements
from gleanery.plans.dataset import Dataset, TooFewRecords
from gleanery.sources.json_files import SourceUnavailable, read_json_response
from gleanery.sources.tables import RUN_TIME, SCHEMAS
from gleanery.sources.web import (
    Response,
    Endpoint,
    FetchPolicy,
    HttpSource,
    Request,
    Source,
    fetch,
)
from tests.support import make_df, sort_rows, collect_sorted_rows, write_tables


def area(name, west, east):
    coordinates = [[[west, 20], [east, 20], [east, 20.02], [west, 20]]]
    return {
        "id": name,
        "name": name,
        "geometry": {"type": "Polygon", "coordinates": coordinates},
    }


COVERAGE = [("XAR", 19, 21, 9, 11)]
AREAS = json.dumps(
    [area("Beta", 10, 10.07), area("Alpha", 10.05, 10.07), area(None, 10, 10.07)]
)
# Tile responses, keyed by the longitude of the tile's western edge.
TILES = {
    "10.0": Response(
        200, '[{"id":1,"name":"early"},{"id":2,"lat":"20.01","long":10.02},{},{}]'
    ),
    "10.03": Response(503, "<html>busy</html>"),
    "10.06": Response(200, '[{"id":3'),
    "10.05": Response(
        200, '[{"id":"1","name":"late","min_price":{"value":"on request"}}]'
    ),
}


@dataclass
class ScriptedTileApi(Endpoint):
    """Fake API keyed by western longitude. Logs each request to its own file in `journal`."""

    journal: Path
    answers: dict

    def send(self, request: Request) -> Response:
        self.journal.mkdir(exist_ok=True)
        (self.journal / uuid.uuid4().hex).write_text(
            json.dumps([time.time(), *request])
        )
        return self.answers.get(
            request.params.get("topLeft[long]"), Response(404, None)
        )

    def requests(self) -> list:
        entries = [json.loads(file.read_text()) for file in self.journal.glob("*")]
        return sorted(entries, key=lambda entry: entry[0])


def run_crawl(spark, tmp_path, area_response=Response(200, AREAS)):
    crawl = Crawl(Dataset(spark, LISTINGS, tmp_path))
    coverage = make_df(spark, SCHEMAS["coverage_boxes"], COVERAGE)
    areas = crawl.search_areas(
        coverage, ScriptedTileApi(tmp_path / "areas", {"9.0": area_response})
    )
    tile_api = ScriptedTileApi(tmp_path / "tiles", TILES)
    crawl.start(areas, tile_api)
    return crawl, tile_api, crawl.publish(RUN_TIME)


def test_crawl_deduplicates_listings_and_fetches_each_tile_once(spark, tmp_path):
    crawl, tile_api, summary = run_crawl(spark, tmp_path)
    dataset = crawl.dataset
    assert collect_sorted_rows(
        dataset.table.read().select("id", "area_name", "name", "geometry")
    ) == [
        (None, "Beta", None, None),
        (1, "Alpha", "late", None),
        (2, "Beta", None, '{"type":"Point","coordinates":[10.02,20.01]}'),
    ]
    assert collect_sorted_rows(crawl.quarantine.read().select("reason", "content")) == [
        ("failed_status", "<html>busy</html>"),
        ("malformed_body", '[{"id":3'),
        ("unreadable_value", "on request"),
    ]
    metadata = dataset.metadata().select("dataset_id", "total_records", "last_updated")
    assert collect_sorted_rows(metadata) == [
        ("listings", summary.total_records, RUN_TIME)
    ]
    assert list(
        tmp_path.glob(
            "listings/write_id=*/country=XAR/year=2025/month=11/*.zstd.parquet"
        )
    )
    assert len(tile_api.requests()) == len(TILES)


def test_api_outage_preserves_published_data(spark, tmp_path):
    crawl, _, _ = run_crawl(spark, tmp_path)
    with pytest.raises(TooFewRecords):
        run_crawl(spark, tmp_path, Response(500, None))
    assert (crawl.dataset.table.last_id(), crawl.dataset.table.read().count()) == (1, 3)
    assert collect_sorted_rows(crawl.quarantine.read().select("search", "status")) == [
        ("areas", 500)
    ]


def test_live_crawl_sends_one_seed_request_per_coverage_box(
    spark, tmp_path, monkeypatch
):
    bad_geometry_record = {
        "id": 9,
        "geometry": {"type": "Point", "coordinates": ["east", 1]},
    }
    areas_body = json.dumps([bad_geometry_record, *json.loads(AREAS)])
    area_api = ScriptedTileApi(tmp_path / "areas", {"9.0": Response(200, areas_body)})
    tile_api = ScriptedTileApi(
        tmp_path / "tiles",
        dict.fromkeys(TILES, Response(200, json.dumps([bad_geometry_record]))),
    )
    monkeypatch.setattr(
        "gleanery.listings.crawl.HttpSource", {"areas": area_api, "tiles": tile_api}.get
    )
    data_dir = write_tables(tmp_path, coverage_boxes=[*COVERAGE, ("XBE", 0, 60, 0, 60)])
    urls = {"areas_url": "areas", "tiles_url": "tiles"}
    counts = live_api_crawl(spark, data_dir, tmp_path, **urls, headers=["client: test"])
    assert collect_sorted_rows(counts) == [
        ("XAR", 1, 1, 4, 4, 1),
        ("XBE", 1, 0, 0, 0, 0),
    ]
    assert [headers["client"] for _, headers, _ in area_api.requests()] == ["test"] * 2
    quarantined = Crawl(Dataset(spark, LISTINGS, tmp_path)).quarantine.read()
    assert collect_sorted_rows(quarantined.groupBy("search", "reason").count()) == [
        ("areas", "failed_status", 1),
        ("areas", "unreadable_geometry", 1),
        ("tiles", "unreadable_geometry", 4),
    ]


def test_retention_deletes_responses_from_old_crawls(spark, tmp_path):
    for _ in range(2):
        run_crawl(spark, tmp_path)
    dataset = Dataset(spark, replace(LISTINGS, retention_snapshots=1), tmp_path)
    pruned_tables = sorted(
        Path(path).parent.name for path in dataset.expire_old_versions()
    )
    assert pruned_tables == ["area_responses", "listings", "quarantine", "responses"]


def test_interrupted_crawl_keeps_responses_from_completed_batches(
    spark, tmp_path, monkeypatch
):
    ok_responses = {
        west: Response(200, f'[{{"id":{listing_id}}}]')
        for listing_id, west in enumerate(TILES)
    }
    endpoints = {
        "areas": ScriptedTileApi(tmp_path / "areas", {"9.0": Response(200, AREAS)}),
        "tiles": ScriptedTileApi(tmp_path / "tiles", ok_responses),
    }

    class InterruptingSource(Source):
        def answer(self, requests, policy):
            if endpoints["tiles"].requests():
                raise InterruptedError
            return endpoints["tiles"].answer(requests, policy)

    monkeypatch.setattr(
        "gleanery.cli.HttpSource", {**endpoints, "dying": InterruptingSource()}.get
    )
    coverage_path = (
        f"{write_tables(tmp_path, coverage_boxes=COVERAGE)}/coverage_boxes.parquet"
    )
    command = [
        "crawl",
        coverage_path,
        str(tmp_path),
        "--areas-url",
        "areas",
        "--tiles-url",
    ]
    with pytest.raises(InterruptedError):
        main([*command, "dying", "--waves", "4"], spark)
    assert 0 < len(endpoints["tiles"].requests()) < len(TILES)
    main([*command, "tiles", "--resume"], spark)
    assert len(endpoints["tiles"].requests()) == len(TILES)
    assert Dataset(spark, LISTINGS, tmp_path).table.read().count() == len(TILES)


def test_resumed_crawl_retries_failed_requests(spark, tmp_path):
    crawl, _, _ = run_crawl(spark, tmp_path)
    recovered_api = ScriptedTileApi(
        tmp_path / "again", dict.fromkeys(TILES, Response(200, "[]"))
    )
    assert [
        crawl.resume(crawl.areas.read(), recovered_api).count() for _ in range(2)
    ] == [2, 0]
    retried_tiles = sorted(
        params["topLeft[long]"] for _, _, params in recovered_api.requests()
    )
    assert retried_tiles == ["10.03", "10.06"]
    assert (
        crawl.responses.read().select("response_id").distinct().count()
        == len(TILES) + 2
    )


def test_tasks_share_rate_limit_and_retry_transient_failures(spark, tmp_path):
    endpoint = ScriptedTileApi(
        tmp_path, {"0": Response(429, None), "1": Response(200, "é")}
    )
    policy = FetchPolicy(
        {"client": "test"}, rate_limit=20, tasks=4, tries=3, backoff_seconds=0.01
    )
    responses = fetch(spark.range(19), endpoint, {"topLeft[long]": col("id")}, policy)
    actual = collect_sorted_rows(responses.select("id", "status", "body"))
    assert actual == [
        (0, 429, None),
        (1, 200, "é"),
        *[(n, 404, None) for n in range(2, 19)],
    ]
    timestamps, headers, _ = zip(*endpoint.requests())
    assert headers == ({"client": "test"},) * 21
    assert timestamps[-1] - timestamps[0] >= (21 - 4) / 20


def test_http_source_reuses_connection_and_parses_responses(monkeypatch):
    sent_requests, connections = [], []
    raw_responses = [
        b'200 OK\r\nContent-Type: application/json; charset=latin-1\r\n\r\n["\xe9"]',
        b"503 Busy\r\nRetry-After: 7\r\n\r\nbusy",
        http.client.RemoteDisconnected(),
        TimeoutError(),
    ]

    class FakeConnection(http.client.HTTPSConnection):
        def __init__(self, host, timeout):
            connections.append((host, timeout))

        def request(self, method, url, headers):
            sent_requests.append((method, url, headers["Accept"]))

        def getresponse(self):
            if isinstance(content := raw_responses.pop(0), Exception):
                raise content
            fake_socket = SimpleNamespace(
                makefile=lambda _: io.BytesIO(b"HTTP/1.1 " + content)
            )
            response = http.client.HTTPResponse(fake_socket)
            response.begin()
            return response

        def close(self):
            pass

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    monkeypatch.setenv("no_proxy", "*")
    source = HttpSource("https://api.invalid/search?v=1", 5)
    request = Request(
        {"Accept": "application/json"}, {"topLeft[lat]": "0.5", "absent": None}
    )
    responses = [source.send(request) for _ in range(3)]
    assert responses == [
        Response(200, '["é"]'),
        Response(503, "busy", 7),
        Response(None, None),
    ]
    assert (
        sent_requests
        == [("GET", "/search?v=1&topLeft%5Blat%5D=0.5", "application/json")] * 4
    )
    assert connections == [("api.invalid", 5)] * 2


def test_fetch_limits_requests_per_task_and_honors_retry_after(spark, tmp_path):
    endpoint = ScriptedTileApi(
        tmp_path, {"0": Response(429, None, retry_after_seconds=0.5)}
    )
    policy = FetchPolicy(tasks=1, task_requests=3, tries=2, backoff_seconds=0)
    df = spark.range(12, numPartitions=1)
    responses = fetch(df, endpoint, {"topLeft[long]": col("id")}, policy)
    assert (
        collect_sorted_rows(
            responses.groupBy(spark_partition_id()).count().select("count")
        )
        == [(3,)] * 4
    )
    first_sent_at, retried_at = (
        sent_at
        for sent_at, _, params in endpoint.requests()
        if params["topLeft[long]"] == "0"
    )
    assert retried_at - first_sent_at >= 0.5


def test_parses_duplicate_json_keys_in_new_session(spark):
    body = '[{"id":1},{"id":2,"name":"a","name":"b"}]'
    responses = make_df(spark.newSession(), "status int, body string", [(200, body)])
    elements = explode_response_elements(responses, "struct<id: int, name: string>")
    assert collect_sorted_rows(elements.select("element.*")) == [(1, None), (2, "b")]


def test_valid_json_exceeding_parser_limit_raises_with_response_id(spark):
    body = concat(lit('[1,"'), repeat(lit("x"), col("id").cast("int")), lit('"]'))
    columns = {"response_id": lit(77), "status": lit(200), "body": body}
    with pytest.raises(Exception, match="response 77 is valid JSON"):
        explode_response_elements(
            spark.range(21_000_000, 21_000_001).withColumns(columns)
        ).count()


def test_reads_records_from_single_request(spark, tmp_path):
    endpoint = ScriptedTileApi(
        tmp_path, {None: Response(200, '[{"a":{"b":1}},\n{"c":[2.5]}]')}
    )
    records = read_json_response(spark, endpoint)
    assert collect_sorted_rows(records.select("a.b", "c")) == [(None, [2.5]), (1, None)]
    assert (records.count(), len(endpoint.requests())) == (2, 1)
    with pytest.raises(SourceUnavailable, match="404"):
        read_json_response(spark, ScriptedTileApi(tmp_path, {}))


@pytest.mark.parametrize("rate_limit", [None, 1000])
def test_landing_table_uses_latest_recorded_responses(
    spark, awkward_rows, awkward_dir, rate_limit
):
    def get_bbox(response):
        return tuple(
            response[name] for name in ("tl_long", "tl_lat", "br_long", "br_lat")
        )

    recorded = sorted(awkward_rows["tile_responses"], key=lambda r: r["response_id"])
    latest_by_bbox = {
        get_bbox(r): (
            r["status"],
            None if r["body"] is None else len(r["body"].encode()),
        )
        for r in recorded
    }
    landed = tile_fetch_landing(spark, awkward_dir, rate_limit=rate_limit)
    expected = {
        (r["area_name"], *get_bbox(r), *latest_by_bbox[get_bbox(r)]) for r in recorded
    }
    assert collect_sorted_rows(landed.drop("params")) == sort_rows(expected)
    for row in landed.collect():
        assert "e" not in row.params.lower()
        assert [*map(float, row.params.split(","))] == [
            row[e] for e in BBOX_PARAMETERS.values()
        ]
    assert spark.table("tile_answers").count() == len(expected)


def test_replayed_crawl_counts_requests_and_listings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        coverage_boxes=[("XAR", 19.8, 20.05, 9.9, 10.4), ("XBE", 0, 0.1, 0, 0.1)],
        area_responses=[(1, "XAR", 9.9, 20.05, 10.2, 19.8, RUN_TIME, 200, AREAS)],
        tile_responses=[
            (1, "XAR", "Beta", 10, 20.02, 10.03, 20, RUN_TIME, *TILES["10.0"])
        ],
    )
    counts = collect_sorted_rows(live_api_crawl(spark, data_dir))
    assert counts == [("XAR", 1, 1, 4, 1, 3), ("XBE", 1, 0, 0, 0, 0)]


def test_crawl_from_coverage_boxes_finds_all_recorded_listings(spark, medium_dir):
    counts = live_api_crawl(spark, medium_dir).agg(
        F.max("area_requests"), F.sum("listings")
    )
    assert collect_sorted_rows(counts) == [
        (1, listings_crawl_publish(spark, medium_dir).count())
    ]
