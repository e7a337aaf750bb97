"""Test that every query expressible in plain SQL returns the same rows as its reference SQL."""

import pytest

from gleanery.jobs import discover_jobs
from gleanery.sources.versioned import VersionNotFound
from tests.support import assert_same_table, get_queries_with_reference_sql, run_sql

QUERIES = get_queries_with_reference_sql()
# Sums of doubles, whose last digits depend on the order of addition.
SUMMED_COLUMNS = (
    "temperature_sum",
    "mean_temperature_c",
    "total_precipitation_mm",
    "mean_ratio",
)
QUERIES_REQUIRING_VERSION = (
    "listings_read_version",
    "listings_read_as_of",
    "listings_snapshot_diff",
    "listings_retain_versions",
)


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    query, sql = QUERIES[name]
    assert_same_table(
        query(spark, data_dir), run_sql(sql, data_dir), summed=SUMMED_COLUMNS
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(spark, samples, name, tables):
    if tables == "odd" and not (samples / tables).exists():
        pytest.skip("the samples come without their optional odd copy")
    assert_matches_sql(spark, name, str(samples / tables))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", discover_jobs())
def test_handles_empty_tables(spark, empty_dir, name):
    job = discover_jobs()[name]
    if name in QUERIES_REQUIRING_VERSION:
        with pytest.raises(VersionNotFound):
            job(spark, empty_dir)
    elif name in QUERIES:
        assert_matches_sql(spark, name, empty_dir)
    elif name == "datasets_publish_register":
        assert [entry.records for entry in job(spark, empty_dir).collect()] == [0, 0, 0]
    else:
        assert job(spark, empty_dir).isEmpty()
