"""Test that key matching and output partitioning share a single shuffle."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    regexp_extract,
    spark_partition_id,
    when,
)

from gleanery.catalog.extractions import RECIPES, run_dataset
from gleanery.climate.feed import (
    NAMED_CLIMATE,
    STATION_DAY_KEY,
    clean_readings,
    get_or_create_climate_dataset,
)
from gleanery.climate.revisions import climate_day_upsert
from gleanery.climate.sql import CLIMATE_DAY_UPSERT_SQL
from gleanery.operators.dedupe import deduplicate_by_key
from gleanery.operators.joins import BROADCAST_THRESHOLD_CONF
from gleanery.plans.dataset import Dataset
from gleanery.plans.refresh import upsert
from gleanery.sources.parquet import Layout
from gleanery.sources.placement import deduplicate_and_partition
from gleanery.sources.tables import RUN_TIME, SCHEMAS, load
from gleanery.sources.versioned import VersionedTable
from tests.support import (
    data_files,
    get_executed_plan,
    make_df,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
    utc,
)

BY_PARITY = Layout(["odd"], {"odd": "key % 2"}, row_group_rows=1000)
XFAIL_SALT_MISMATCH = pytest.mark.xfail(
    reason="salted_lookup hashes int and bigint keys differently"
)


def get_write_plans(plans: list[str]) -> str:
    """Concatenate the executed plans that wrote a table version's rows."""
    write_plans = [
        plan for plan in plans if re.search(r"InsertInto\w+ \S+write_id=", plan)
    ]
    return "".join(plan.split("== Initial Plan ==")[0] for plan in write_plans)


def collect_rows_with_partition(dataset: Dataset) -> list[tuple]:
    partition_path = regexp_extract(input_file_name(), "/(year=.*)/", 1)
    return collect_sorted_rows(dataset.table.read().select("*", partition_path))


def test_climate_feed_is_shuffled_and_sorted_once(spark, small_dir, tmp_path):
    with recorded_plans(spark) as plans:
        run_dataset(spark, "climate", small_dir, str(tmp_path), RUN_TIME)
    plan = get_write_plans(plans)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "Broadcast" not in "".join(plans)
    files = data_files(str(tmp_path))
    assert len(files) == len({file.parent for file in files})


@pytest.mark.parametrize(
    "kind", ["awkward", "null keys", "copies", "all failed", "empty"]
)
def test_single_shuffle_write_matches_baseline_rows_and_partitions(
    spark, awkward_dir, empty_dir, kind
):
    keys = [
        (station, day)
        for station in ("a", "A", "", None)
        for day in (date(2024, 1, 1), None)
    ]
    readings = [
        (n, utc(2025, 1, 1), station, None, "XAR", day, str(n), None, 200)
        for n, (station, day) in enumerate(keys * 2)
    ]
    feed_df = {
        "awkward": load(spark, awkward_dir, "station_readings"),
        "null keys": make_df(spark, SCHEMAS["station_readings"], readings),
        "copies": make_df(spark, SCHEMAS["station_readings"], readings * 3),
        "all failed": load(spark, awkward_dir, "station_readings").filter(
            "abs(status_code) > 200"
        ),
        "empty": load(spark, empty_dir, "station_readings"),
    }[kind]
    optimized = Dataset(spark, NAMED_CLIMATE)
    baseline = Dataset(spark, NAMED_CLIMATE)
    summary = RECIPES["climate"].run(optimized, feed_df, RUN_TIME)
    assert (
        summary.rows_written == baseline.publish(clean_readings(feed_df)).rows_written
    )
    assert collect_rows_with_partition(optimized) == collect_rows_with_partition(
        baseline
    )


def test_hot_key_and_hot_partition_do_not_cause_task_skew(spark):
    key = when(col("id") % 5 > 0, col("id") * 2)
    df = spark.range(50_000, numPartitions=4).withColumn("key", key)
    partitioned_df = deduplicate_and_partition(df, ["key"], ["id"], BY_PARITY)
    assert collect_sorted_rows(
        partitioned_df.select("id", "key")
    ) == collect_sorted_rows(df.filter("id = 0 OR id % 5 > 0"))
    assert re.search(
        r"(?s)rangepartitioning.*Exchange.*Limit.*Partial",
        get_executed_plan(partitioned_df),
    )
    assert (
        partitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 5000
    )


@pytest.mark.parametrize(
    ("key", "layout"),
    [
        ("id % 100", BY_PARITY),
        ("id div 2", Layout(["odd"], {"odd": "id % 2"})),
        ("id div 2", Layout(["odd"], {"odd": "key % 2"}, descending="id")),
    ],
)
def test_deduplicates_before_shuffle_when_range_partitioning_is_unsuitable(
    spark, key, layout
):
    df = spark.range(2000, numPartitions=4).withColumn("key", expr(key))
    partitioned_df = deduplicate_and_partition(df, ["key"], ["id"], layout)
    assert collect_sorted_rows(
        partitioned_df.select("id", "key")
    ) == collect_sorted_rows(deduplicate_by_key(df, ["key"], ["id"]))
    assert (
        "WindowGroupLimit"
        in get_executed_plan(partitioned_df).rpartition("Exchange")[2]
    )


def test_large_upsert_shuffles_existing_rows_once(spark, medium_dir, settings):
    settings({BROADCAST_THRESHOLD_CONF: "100000"})
    with recorded_plans(spark) as plans:
        result_df = climate_day_upsert(spark, medium_dir)
    (plan,) = [
        p
        for recorded_plan in plans
        if "climate_archive" in (p := get_write_plans([recorded_plan]))
    ]
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        run_sql(CLIMATE_DAY_UPSERT_SQL, medium_dir)
    )


def test_edge_case_upsert_matches_with_and_without_broadcast(
    spark, awkward_dir, settings
):
    batch_df = load(spark, awkward_dir, "climate_revisions")
    results = []
    for threshold in (2**20, 0):
        settings({BROADCAST_THRESHOLD_CONF: str(threshold)})
        dataset = get_or_create_climate_dataset(spark, awkward_dir)
        rows_written = upsert(dataset.table, batch_df, STATION_DAY_KEY).rows_written
        results.append((rows_written, collect_rows_with_partition(dataset)))
    assert results[0] == results[1]


@pytest.mark.parametrize(
    "key_type", ["bigint", pytest.param("int", marks=XFAIL_SALT_MISMATCH)]
)
def test_large_upsert_handles_hot_null_and_duplicate_keys(
    spark, tmp_path, settings, key_type
):
    settings({BROADCAST_THRESHOLD_CONF: "0"})
    existing_keys = [*range(2000), 5, 1999, None, *[7] * 500, *[1998] * 500]
    batch_keys = [*range(0, 1000), 6, 3000, None, *[8] * 500]
    table = VersionedTable(spark, tmp_path, "key bigint, is_new boolean", BY_PARITY)
    table.replace(
        make_df(
            spark, "key bigint, is_new boolean", [(key, False) for key in existing_keys]
        )
    )
    batch_rows = [(key, True) for key in batch_keys]
    version = upsert(
        table, make_df(spark, f"key {key_type}, is_new boolean", batch_rows), ["key"]
    )
    unmatched_rows = [
        (key, False) for key in existing_keys if key is None or key >= 1000
    ]
    assert Counter(collect_sorted_rows(table.read())) == Counter(
        unmatched_rows + batch_rows
    )
    # The existing null-key row is in its own partition, which has no match and is not rewritten.
    assert version.rows_written == len(unmatched_rows + batch_rows) - 1
