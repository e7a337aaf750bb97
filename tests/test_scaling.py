"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from gleanery.jobs import discover_jobs
from gleanery.operators.dedupe import deduplicate_by_key
from gleanery.operators.joins import lookup, salted_lookup
from gleanery.sources.parquet import Layout, write_parquet
from gleanery.workspace import checkpointed, get_shared_dir, temporary_table
from tests.support import get_executed_plan, recorded_plans

JOBS = discover_jobs()
JOBS_REQUIRING_PYTHON = (
    "listings_geoparquet_export",
    "listings_spatial_publish",
    "overlapping_area_groups",
    "published_dataset_audit",
)
SMALL_PARTITIONS_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key -1."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), F.hash("id").alias("id")
    )


@pytest.mark.parametrize("name", JOBS)
def test_jobs_avoid_cross_joins_and_single_partition_sorts(spark, small_dir, name):
    with recorded_plans(spark) as plans:
        JOBS[name](spark, small_dir).write.format("noop").mode("append").save()
    plan_text = "\n".join(plans)
    assert "Scan" in plan_text
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan_text)
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan_text)
    assert bool(re.search("Python|InArrow|InPandas", plan_text)) == (
        name in JOBS_REQUIRING_PYTHON
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "climate_hot_days",
            r"PushedFilters: .*GreaterThan\(temperature_c,30.0\).*OrEqual\(date",
        ),
        (
            "listings_partition_scan",
            r"PartitionFilters: .*XAR.*2025.* struct<area_name:string>",
        ),
        ("listings_read_version", r"\(1 paths\)\[[^]]*write_id=000005-"),
        (
            "population_by_region",
            "ReadSchema: struct<cca3:string,population:bigint,region:string>",
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_pruning(spark, small_dir, name, expected):
    assert re.search(expected, get_executed_plan(JOBS[name](spark, small_dir)))


def test_incremental_load_pushes_down_date_filter(spark, small_dir):
    with recorded_plans(spark) as plans:
        JOBS["climate_incremental_load"](spark, small_dir)
    assert re.search(
        r"PushedFilters: .*status_code,200.*GreaterThan\(date,2025-", "".join(plans)
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("listings_per_area_developer", "listings"),
        ("listings_partition_scan", "listings"),
        ("population_by_region", "total_pop"),
        ("countries_population_order", "population"),
    ],
)
def test_reports_are_sorted_descending_across_partitions(
    spark, medium_dir, settings, name, column
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [row[column] for row in JOBS[name](spark, medium_dir).collect()]
    assert values == sorted(values, reverse=True)


@pytest.mark.parametrize(
    "name", ["area_bounds", "crawl_loss_report", "listing_schema_check"]
)
def test_response_body_is_parsed_once(spark, small_dir, name):
    assert get_executed_plan(JOBS[name](spark, small_dir)).count("parseJson") == 1


@pytest.mark.parametrize("name", ["listings_crawl_publish", "crawl_quarantine_list"])
def test_listings_and_validation_errors_share_one_json_parse(spark, small_dir, name):
    with recorded_plans(spark) as plans:
        JOBS[name](spark, small_dir).collect()
    plan_text = "".join(plan.split("== Initial Plan ==")[0] for plan in plans)
    assert len(re.findall("parseJson.*min_price", plan_text)) == 1


def test_listings_with_null_coordinates_bypass_join(spark, small_dir):
    plan = get_executed_plan(JOBS["listings_area_reassign"](spark, small_dir))
    join_plan, bypass_plan = plan.rsplit("Filter", 1)
    assert "Join" in join_plan and re.match(
        r" \(isnull\(longitude\S* OR isnull\(latitude", bypass_plan
    )


def test_duplicates_are_dropped_before_shuffle(skewed):
    post_shuffle, pre_shuffle = get_executed_plan(
        deduplicate_by_key(skewed, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle and "WindowGroupLimit" in post_shuffle


def test_lookup_uses_skew_join_for_hot_key(skewed, settings):
    settings({**SMALL_PARTITIONS_CONFIG, "spark.sql.shuffle.partitions": "32"})
    assert "skew=true" in get_executed_plan(
        lookup(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_salted_lookup_spreads_duplicate_rows_across_partitions(
    spark, skewed, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    joined = salted_lookup(
        skewed.drop("id"), spark.range(-1, 500).toDF("key"), ["key"], "inner"
    )
    assert joined.count() == skewed.where("key < 500").count()
    partition_counts = joined.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 15_000


def test_skewed_partition_is_written_by_multiple_tasks(skewed, settings, tmp_path):
    settings({**SMALL_PARTITIONS_CONFIG, "spark.sql.shuffle.partitions": "32"})
    write_parquet(skewed.where("key < 3"), tmp_path, Layout(["key"]))
    assert len(list(tmp_path.glob("key=-1/*.parquet"))) > 2
    assert len(list(tmp_path.glob("key=1/*.parquet"))) == 1


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = checkpointed(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    with temporary_table(spark, checkpointed_df) as temp_df:
        assert temp_df.count() == 3
        assert list(shared_dir.glob("temporary-*"))
    assert not list(shared_dir.glob("temporary-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
