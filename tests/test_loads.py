"""Test the tables written by publishing jobs, and how the jobs behave on rerun."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from gleanery.catalog.extractions import datasets_run_summary
from gleanery.climate.feed import CLIMATE
from gleanery.climate.loads import (
    climate_checked_publish,
    climate_full_refresh,
    climate_incremental_load,
    climate_late_backfill,
    climate_load_restart,
    climate_station_cursor_load,
)
from gleanery.listings.records import LISTINGS
from gleanery.listings.refresh import listings_monthly_refresh, refresh_strictly
from gleanery.operators.runs import build_change_feed
from gleanery.plans.bulk import TableFamily, publish_runs
from gleanery.plans.dataset import Dataset, TooFewRecords
from gleanery.plans.refresh import delete_where
from gleanery.plans.replica import apply_changes, open_replica_table, sync_replica
from gleanery.sources.tables import RUN_TIME, SCHEMAS, load
from gleanery.sources.versioned import VersionedTable
from tests.support import data_files, make_df, collect_sorted_rows, utc, write_tables


@pytest.mark.parametrize(
    "job",
    [climate_incremental_load, climate_late_backfill, climate_station_cursor_load],
)
def test_load_rerun_writes_no_rows(spark, awkward_dir, tmp_path, job):
    table = Dataset(spark, CLIMATE, tmp_path).table
    job(spark, awkward_dir, tmp_path)
    files_before = data_files(table.location)
    job(spark, awkward_dir, tmp_path)
    assert [s.rows_written > 0 for s in table.snapshots()] == [False, True, False]
    assert data_files(table.location) == files_before
    assert collect_sorted_rows(table.read(1)) == collect_sorted_rows(
        load(spark, awkward_dir, "climate_archive")
    )


def test_full_refresh_preserves_previous_version_schema(spark, awkward_dir, tmp_path):
    current_df = climate_full_refresh(spark, awkward_dir, tmp_path)
    previous_df = Dataset(spark, CLIMATE, tmp_path).table.read(1)
    assert current_df.columns == [*previous_df.columns, "station_name"]
    assert collect_sorted_rows(previous_df) == collect_sorted_rows(
        load(spark, awkward_dir, "climate_archive")
    )


def test_restarted_load_matches_uninterrupted_load(spark, awkward_dir):
    uninterrupted, first_run_restarted, last_run_restarted = (
        collect_sorted_rows(climate_load_restart(spark, awkward_dir, stopped_run=run))
        for run in (0, 1, 4)
    )
    assert len(uninterrupted) == 4
    assert uninterrupted == first_run_restarted == last_run_restarted


def test_feed_without_valid_readings_publishes_nothing(spark, tmp_path):
    reading = (1, RUN_TIME, "s", None, "XAR", date(2025, 1, 1), "54.5F", None, 200)
    data_dir = write_tables(tmp_path, station_readings=[reading, reading])
    climate_checked_publish(spark, data_dir, tmp_path)
    dataset = Dataset(spark, CLIMATE, tmp_path)
    assert dataset.table.last_id() == 0
    assert collect_sorted_rows(dataset.side_table("quarantine").read()) == [
        (*reading, 2, "bad_temperature")
    ]


def test_previous_month_stays_readable_after_refresh(spark, awkward_dir, tmp_path):
    listings_monthly_refresh(spark, awkward_dir, tmp_path)
    table = Dataset(spark, LISTINGS, tmp_path).table
    timestamps_df = (
        table.read_every_version().select("snapshot_id", "extracted_at").distinct()
    )
    assert collect_sorted_rows(timestamps_df) == [(1, utc(2025, 10, 1)), (2, RUN_TIME)]
    assert listings_monthly_refresh(spark, awkward_dir, tmp_path).isEmpty()


def test_source_outage_keeps_previous_snapshot_current(spark, awkward_rows, tmp_path):
    data_dir = write_tables(tmp_path, listing_history=awkward_rows["listing_history"])
    with pytest.raises(TooFewRecords):
        listings_monthly_refresh(spark, data_dir, tmp_path)
    assert Dataset(spark, LISTINGS, tmp_path).table.last_id() == 1


def test_only_new_runs_are_published(spark, awkward_dir, tmp_path):
    history_df = load(spark, awkward_dir, "listing_history")
    table = VersionedTable(spark, tmp_path)
    batches = history_df.filter("year = 2024"), history_df, history_df
    assert [len(publish_runs(table, batch_df)) for batch_df in batches] == [7, 7, 0]
    assert collect_sorted_rows(table.read_all_files()) == collect_sorted_rows(
        history_df
    )


def test_strict_refresh_isolates_failures_by_country(spark, tmp_path, caplog):
    bodies = {
        "bad": '[{"id":1,"lat":""}]',
        "empty": "[]",
        "good": '[{"id":1},{"id":"2"}]',
    }
    response_rows = [
        {"response_id": response_id, "country": country, "status": 200, "body": body}
        for response_id, (country, body) in enumerate(bodies.items(), start=41)
    ]
    responses_df = make_df(spark, SCHEMAS["tile_responses"], response_rows)
    table_family = TableFamily(str(tmp_path), LISTINGS, responses_df, "country")
    table_family.replace(
        make_df(spark, LISTINGS.fields, [{"country": c} for c in bodies]), bodies
    )

    assert collect_sorted_rows(
        refresh_strictly(table_family, responses_df, RUN_TIME)
    ) == [
        ("bad", "failed", 1, 41, 1),
        ("empty", "published", 0, None, 0),
        ("good", "published", 0, None, 2),
    ]
    assert [table.last_id() for table in table_family.tables.values()] == [1, 2, 2]
    assert collect_sorted_rows(table_family.tables["good"].read().select("id")) == [
        (1,),
        (2,),
    ]
    assert "response 41" in caplog.text


def test_table_family_read_excludes_deleted_rows(spark, tmp_path):
    df = make_df(
        spark,
        LISTINGS.fields,
        [{"country": "a", "year": year} for year in (2024, 2025)],
    )
    table_family = TableFamily(str(tmp_path), LISTINGS, df, "country")
    table_family.replace(df, ["a"])
    delete_where(table_family.tables["a"], col("year") == 2024)
    assert collect_sorted_rows(table_family.read().select("year")) == [(2025,)]


def test_incremental_replica_sync_matches_single_catch_up(spark, awkward_dir, tmp_path):
    schema = "id bigint, status string"
    changes_df = build_change_feed(
        load(spark, awkward_dir, "listing_history"), ["id"], ["status"]
    )
    incremental_replica, catch_up_replica = (
        open_replica_table(spark, tmp_path / name, schema, ["id"]) for name in "ab"
    )
    for run in (1, 2, 3, 3):
        sync_replica(incremental_replica, changes_df, run)
    expected = collect_sorted_rows(
        catch_up_replica.read(sync_replica(catch_up_replica, changes_df, 3))
    )
    assert (
        incremental_replica.last_id(),
        collect_sorted_rows(incremental_replica.read()),
    ) == (3, expected)
    apply_changes(incremental_replica, changes_df.filter("run = 3"))
    assert collect_sorted_rows(incremental_replica.read()) == expected


def test_each_dataset_is_written_to_its_own_directory(spark, small_dir, tmp_path):
    summary_df = datasets_run_summary(spark, small_dir, str(tmp_path))
    assert collect_sorted_rows(summary_df.select("location")) == sorted(
        (f.name,) for f in tmp_path.iterdir()
    )
