"""End-to-end CLI tests for recipe-defined datasets, from publishing to auditing."""

import json
from pathlib import Path

import pytest

from gleanery.cli import main
from gleanery.plans.recipe import Recipe
from tests.support import collect_sorted_rows

RECIPE = """
[manifest]
dataset_id = "buoys"
name = "Buoys"
fields = "extracted_at timestamp, id int, day date, latitude double, longitude double"
keys = ["id"]
tags = ["Sea", "drift"]
retention_snapshots = 1
freshness_hours = 24
expected_records = 100
expected_file_size_mb = 1
coverage = {{ min_lon = 0, max_lon = 10, min_lat = 0, max_lat = 10 }}

[run]
source = "https://api.invalid/buoys"
strategy = "{strategy}"
cursor = "day"
first_mark = 2020-01-01
sql = '''
    SELECT :run_time AS extracted_at, id, date(day) AS day, at[0] AS latitude, at[1] AS longitude
    FROM source'''
"""
DELIVERIES = {
    "2025-01-01T02:00": [(1, "2019-01-01", [1, 1]), (2, "2024-12-31", [2, 2])],
    "2025-02-01T02:00": [(2, "2024-12-31", [2, 50]), (3, "2025-01-31", None)],
}


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output as a DataFrame."""

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("command") / "result"
        main([*map(str, args), "--save", str(output_path)], spark)
        return spark.read.parquet(str(output_path))

    return run_command


@pytest.fixture
def publish_buoys(spark, tmp_path):
    """Provide a function that publishes both batches under `tmp_path`.

    The function takes a refresh strategy and returns the recipe path.
    """

    def publish(strategy: str) -> str:
        recipe_path = tmp_path / "buoys.toml"
        source_path = tmp_path / "delivery.json"
        recipe_path.write_text(RECIPE.format(strategy=strategy))
        for run_time, buoys in DELIVERIES.items():
            records = [dict(zip(("id", "day", "at"), buoy)) for buoy in buoys]
            source_path.write_text(json.dumps(records, indent=1))
            options = ["--source", str(source_path), "--time", run_time]
            main(["publish", str(recipe_path), str(tmp_path), *options], spark)
        return str(recipe_path)

    return publish


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        ("replace", [(2, 50), (3, None)]),
        ("append", [(1, 1), (2, 2), (2, 50), (3, None)]),
        ("incremental", [(2, 2), (3, None)]),
        ("upsert", [(1, 1), (2, 50), (3, None)]),
    ],
)
def test_refresh_strategies(publish_buoys, result_of, tmp_path, strategy, expected):
    publish_buoys(strategy)
    published = result_of("query", tmp_path, "buoys", "SELECT id, longitude FROM data")
    assert collect_sorted_rows(published) == expected


def test_time_travel_diff_restore_and_expire(
    spark, publish_buoys, result_of, tmp_path, capsys
):
    recipe_path = publish_buoys("replace")
    ids_sql = "SELECT id FROM data"
    assert collect_sorted_rows(
        result_of("query", tmp_path, "buoys@20250101", ids_sql)
    ) == [(1,), (2,)]
    diff_args = "diff", tmp_path, "buoys@v1", "buoys", "--counts"
    keyed_diff = collect_sorted_rows(result_of(*diff_args, "--keys", "id"))
    assert keyed_diff == [("DELETE", 1), ("INSERT", 1), ("UPDATE", 1)]
    assert collect_sorted_rows(result_of(*diff_args)) == [("DELETE", 2), ("INSERT", 2)]

    main(["restore", recipe_path, str(tmp_path), "1"], spark)
    assert "version 3, with 2 records (0 written)" in capsys.readouterr().out
    main(["expire", recipe_path, str(tmp_path)], spark)
    assert "write_id=000002" in capsys.readouterr().out
    assert collect_sorted_rows(
        result_of("history", tmp_path, "buoys").select("operation")
    ) == [("restore",)]
    assert collect_sorted_rows(result_of("query", tmp_path, "buoys", ids_sql)) == [
        (1,),
        (2,),
    ]
    with pytest.raises(SystemExit, match="no version 1"):
        result_of("query", tmp_path, "buoys@v1", ids_sql)


def test_rejects_replacement_below_min_records(publish_buoys, result_of, tmp_path):
    recipe_path = Path(publish_buoys("replace"))
    recipe_path.write_text(f"{recipe_path.read_text()}min_records = 3")
    with pytest.raises(SystemExit, match="only 2 records"):
        result_of(
            "publish", recipe_path, tmp_path, "--source", tmp_path / "delivery.json"
        )
    assert result_of("history", tmp_path, "buoys").count() == 2


def test_audit_reports_manifest_violations(publish_buoys, result_of, tmp_path):
    publish_buoys("append")
    strict_recipe_path = tmp_path / "stricter.toml"
    strict_template = RECIPE.replace(
        "longitude double", "longitude decimal(1), depth int"
    )
    strict_recipe_path.write_text(strict_template.format(strategy="append"))
    report = result_of(
        "audit", strict_recipe_path, tmp_path, "--time", "2025-02-01T14:00"
    )
    assert collect_sorted_rows(report.drop("dataset_id")) == [
        ("absent_columns", 1, 0, False),
        ("age_hours", 12, 24, True),
        ("mistyped_columns", 0, 0, True),
        ("null_keys", 0, 0, True),
        ("outside_coverage", 1, 0, False),
        ("records", 4, 100, False),
        ("repeated_keys", 1, 0, False),
        ("size_mb", 1, 1, True),
        ("unfit_values", 1, 0, False),
    ]


@pytest.mark.parametrize(
    ("correct", "mistaken"),
    [('"buoys"', '"../elsewhere"'), ('"upsert"', '"merge"'), ('["id"]', "[]")],
)
def test_rejects_invalid_recipes(correct, mistaken):
    with pytest.raises(ValueError):
        Recipe.from_toml(RECIPE.format(strategy="upsert").replace(correct, mistaken))


def test_job_accepts_options_as_cli_flags(result_of, small_dir, tmp_path):
    options = "--output-root", tmp_path, "--run-time", "2026-03-01T00:30+02:00"
    result_of("job", "countries_extract_publish", small_dir, *options)
    year_months = result_of(
        "query", tmp_path, "countries", "SELECT DISTINCT year, month FROM data"
    )
    assert collect_sorted_rows(year_months) == [(2026, 2)]


def test_search_matches_builtin_jobs(result_of, medium_dir):
    registry_path = f"{medium_dir}/dataset_registry.parquet"
    keyword_matches = result_of(
        "job", "registry_keyword_search", medium_dir, "--terms", "temperature"
    )
    assert (
        collect_sorted_rows(result_of("search", registry_path, "temperature"))
        == collect_sorted_rows(keyword_matches)
        != []
    )
    facet_matches = result_of("job", "registry_facet_filter", medium_dir).filter(
        "facet = 'category'"
    )
    search_results = result_of("search", registry_path, "--category", "climate")
    assert (
        collect_sorted_rows(search_results)
        == collect_sorted_rows(facet_matches.drop("facet"))
        != []
    )


def test_search_finds_registered_dataset_by_tag(publish_buoys, result_of, tmp_path):
    recipe_path = publish_buoys("append")
    registry_path = tmp_path / "index"
    registrations = [
        collect_sorted_rows(result_of("register", recipe_path, tmp_path, registry_path))
        for _ in range(2)
    ]
    assert registrations[0] == registrations[1]
    assert collect_sorted_rows(
        result_of("search", registry_path, "sea").select("id", "in_tags")
    ) == [("buoys", True)]


def test_search_reads_nested_registry_entries(result_of, tmp_path):
    entry = {"id": "a1", "name": "Tides", "description": None, "tags": ["sea"]}
    registry_path = tmp_path / "registry.json"
    registry_path.write_text(json.dumps({"version": 1, "entries": [entry]}, indent=1))
    search_results = result_of(
        "search", registry_path, "tide", "--records-path", "entries"
    )
    assert collect_sorted_rows(search_results.select("id")) == [("a1",)]
