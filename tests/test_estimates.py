"""Test approximate aggregations against exact results, and models against held-out data."""

import bisect
import itertools
import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from gleanery.catalog.categories import dataset_category_suggest
from gleanery.catalog.requests import approx_popular_datasets
from gleanery.climate.gap_fill import temperature_gap_fill
from gleanery.climate.reports import approx_reporting_stations
from gleanery.listings.pricing import listing_price_estimate
from gleanery.listings.reports import approx_price_quantiles, listings_preview
from gleanery.sources.tables import RUN_TIME
from tests.support import sort_rows, collect_sorted_rows, write_tables


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, samples) -> str:
    return str(samples / request.param)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_current_listings(data_dir: str) -> list[dict]:
    history = table(data_dir, "listing_history")
    latest_extracted_at = max(row["extracted_at"] for row in history)
    return [row for row in history if row["extracted_at"] == latest_extracted_at]


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def error_ratio(train_rows: list[tuple], test_rows: list[tuple]) -> float:
    """Return the model's RMSE divided by that of predicting each group's training mean."""
    means = {
        group: statistics.fmean(values)
        for group, values in group_by_key(train_rows).items()
    }
    global_mean = statistics.fmean(value for _, value in train_rows)
    groups, actuals, estimates = zip(*test_rows)
    return math.dist(actuals, estimates) / math.dist(
        actuals, [means.get(g, global_mean) for g in groups]
    )


def test_station_counts_are_within_five_percent(spark, data_dir):
    groups = group_by_key(
        ((row["country"], month), (row["station_id"], row["date"]))
        for row in table(data_dir, "station_readings")
        if row["status_code"] == 200 and None not in (row["station_id"], row["date"])
        for month in (None, row["date"].replace(day=1))
    )
    actual = approx_reporting_stations(spark, data_dir).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(groups)
    for row in actual:
        station_days = groups[row[:2]]
        assert row.readings == len(station_days)
        assert row.stations == pytest.approx(len(dict(station_days)), rel=0.05, abs=2)
        assert row.station_days == pytest.approx(
            len(set(station_days)), rel=0.05, abs=2
        )


def test_station_counts_ignore_duplicates_and_row_order(spark, tmp_path_factory):
    readings = [
        (n, RUN_TIME, f"s{n}", None, "XAR", date(2025, 1 + n % 2, 1), None, None, 200)
        for n in range(40_000)
    ]
    unique_dir, duplicated_dir = (
        write_tables(tmp_path_factory.mktemp("feed"), station_readings=rows)
        for rows in (readings, readings[::-1] + readings)
    )
    estimates = [
        collect_sorted_rows(approx_reporting_stations(spark, input_dir))
        for input_dir in (unique_dir, duplicated_dir)
    ]
    assert [row[3:] for row in estimates[0]] == [row[3:] for row in estimates[1]]
    assert all(
        stations == pytest.approx(row_count, rel=0.05)
        for *_, row_count, stations, _ in estimates[0]
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = group_by_key(
        ((row["extracted_at"], row["country"], row["currency"]), row["min_price"])
        for row in table(data_dir, "listing_history")
        if (row["min_price"] or 0) > 0
    )
    actual = collect_sorted_rows(approx_price_quantiles(spark, data_dir))
    assert [row[:4] for row in actual] == sort_rows(
        (*key, len(groups[key])) for key in groups
    )
    for row in actual:
        prices = sorted(groups[row[:3]])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert estimate in prices
            assert bisect.bisect_right(prices, estimate) >= math.floor(
                (quantile - 0.01) * len(prices)
            )
            assert bisect.bisect_left(prices, estimate) < math.ceil(
                (quantile + 0.01) * len(prices)
            )


def assert_popular_datasets_found(spark, data_dir):
    refs = [row["dataset_ref"] for row in table(data_dir, "version_requests")]
    counts = Counter(ref.partition("@")[0] for ref in refs if ref is not None)
    one_percent = counts.total() / 100
    estimates = dict(approx_popular_datasets(spark, data_dir).collect())
    assert set(estimates) >= {
        name for name, count in counts.items() if count >= one_percent
    }
    for name, estimate in estimates.items():
        assert counts[name] >= one_percent / 2
        assert abs(estimate - counts[name]) <= one_percent / 2


def test_popular_datasets(spark, data_dir):
    assert_popular_datasets_found(spark, data_dir)


def test_popular_datasets_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    refs = [f"big{n % 20}@x" if n % 100 < 20 else f"rare{n}" for n in range(50_000)]
    requests = [(n, RUN_TIME, ref) for n, ref in enumerate(refs)]
    assert_popular_datasets_found(
        spark, write_tables(tmp_path, version_requests=requests)
    )


def test_preview_returns_subset_of_current_listings(spark, data_dir):
    preview_df = listings_preview(spark, data_dir)
    stored_counts = Counter(
        tuple(map(row.get, preview_df.columns))
        for row in get_current_listings(data_dir)
    )
    preview_counts = Counter(collect_sorted_rows(preview_df))
    assert preview_counts.total() == 10
    assert preview_counts <= stored_counts


def test_price_estimates_beat_currency_mean_baseline(spark, sample_dir):
    currencies = {
        row["id"]: row["currency"] for row in get_current_listings(sample_dir)
    }
    splits = group_by_key(
        (
            row.role,
            (
                currencies[row.id],
                math.log(row.min_price),
                math.log(row.estimated_price),
            ),
        )
        for row in listing_price_estimate(spark, sample_dir)
        .filter("role != 'unpriced'")
        .collect()
    )
    assert len(splits["test"]) >= 100
    assert error_ratio([row[:2] for row in splits["train"]], splits["test"]) <= 0.8


def test_held_out_prices_do_not_leak_into_estimates(spark, awkward_dir, tmp_path):
    listings = [
        row for row in get_current_listings(awkward_dir) if row["id"] is not None
    ]
    for row in listings:
        if row["id"] % 5 == 0 and row["min_price"]:
            row["min_price"] *= 1000
    before, after = (
        collect_sorted_rows(
            listing_price_estimate(spark, input_dir).select("id", "estimated_price")
        )
        for input_dir in (awkward_dir, write_tables(tmp_path, listing_history=listings))
    )
    assert before == after
    assert [listing_id for listing_id, _ in before] == sorted(
        {row["id"] for row in listings}
    )
    assert all(0 < estimate < math.inf for _, estimate in before)


def test_imputed_temperatures_beat_station_mean_baseline(spark, sample_dir):
    daily_temps = group_by_key(
        ((row["station_id"], row["date"]), row["temperature_c"])
        for row in table(sample_dir, "climate_archive")
        if None not in (row["station_id"], row["date"], row["temperature_c"])
    )
    train_rows = [
        (s, statistics.fmean(daily_temps[s, day]))
        for s, day in daily_temps
        if day.day % 10 != 5
    ]
    imputed_df = temperature_gap_fill(spark, sample_dir).filter("role = 'test'")
    test_rows = collect_sorted_rows(
        imputed_df.select("station_id", "observed_c", "estimated_c")
    )
    assert len(test_rows) == len(daily_temps) - len(train_rows)
    assert error_ratio(train_rows, test_rows) <= 0.75


def test_held_out_temperatures_do_not_leak_into_estimates(
    spark, awkward_dir, tmp_path_factory
):
    def estimate_with_offset(offset):
        rows = table(awkward_dir, "climate_archive")
        rows += [
            {
                **rows[0],
                "station_id": "lone",
                "date": date(2024, 7, 15),
                "temperature_c": 1.0,
            }
        ]
        for row in rows:
            if (
                row["date"]
                and row["date"].day % 10 == 5
                and row["temperature_c"] is not None
            ):
                row["temperature_c"] += offset
        data_dir = write_tables(
            tmp_path_factory.mktemp("shifted"), climate_archive=rows
        )
        return collect_sorted_rows(
            temperature_gap_fill(spark, data_dir).drop("observed_c")
        )

    imputed_rows = estimate_with_offset(0)
    assert imputed_rows == estimate_with_offset(50)
    assert {role for _, _, role, _ in imputed_rows} == {"missing", "test"}
    assert all(math.isfinite(estimate) for *_, estimate in imputed_rows)


def test_category_suggestions_meet_minimum_held_out_accuracy(spark, sample_dir):
    test_rows = (
        dataset_category_suggest(spark, sample_dir).filter("role = 'test'").collect()
    )
    assert len(test_rows) >= 50
    assert (
        statistics.fmean(row.label == row.suggested_category for row in test_rows)
        >= 0.6
    )


def test_category_suggestions_ignore_case_and_held_out_labels(
    spark, awkward_dir, tmp_path
):
    entries = table(awkward_dir, "dataset_registry")
    for entry in entries:
        entry["name"] = entry["name"] and entry["name"].upper()
        if entry["id"].endswith(("0", "5")):
            entry["category"] = "secret"
    before, after = (
        collect_sorted_rows(
            dataset_category_suggest(spark, input_dir).select(
                "id", "suggested_category"
            )
        )
        for input_dir in (awkward_dir, write_tables(tmp_path, dataset_registry=entries))
    )
    assert before == after
    assert len(before) == len(entries)
    assert {category for _, category in before} <= {"climate", "transit", ""}


def test_suggests_category_from_single_training_row_without_tokens(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, dataset_registry=[("a1", None, " Transit"), ("a2",)]
    )
    assert collect_sorted_rows(dataset_category_suggest(spark, data_dir)) == [
        ("a1", "train", "transit", "transit"),
        ("a2", "unfiled", None, "transit"),
    ]


def test_rare_token_in_large_vocabulary_determines_category(spark, tmp_path):
    filler_text = " ".join(
        map("".join, itertools.product("abcdefghijklmnopq", repeat=4))
    )
    labels = ("climate", "transit")
    entries = [
        (f"{label}{n}", None, label, filler_text) for label in labels for n in (1, 2)
    ]
    entries += [
        ("c3", "thaw", "climate"),
        ("t3", "funicular", "transit"),
        ("new", "Funicular"),
    ]
    suggestions_df = dataset_category_suggest(
        spark, write_tables(tmp_path, dataset_registry=entries)
    )
    assert suggestions_df.filter("id = 'new'").first().suggested_category == "transit"
