"""Tests for versioned tables and their refresh operations."""

import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from gleanery.operators.joins import BROADCAST_THRESHOLD_CONF, BatchKeys
from gleanery.operators.reduction import MergeableAggregation
from gleanery.plans.reader import open_dataset, query_dataset
from gleanery.plans.refresh import (
    append_incremental,
    delete_where,
    insert_missing,
    merge,
    replace_where,
    upsert,
)
from gleanery.sources.parquet import Layout, hash_bucket_sql
from gleanery.sources.versioned import (
    ConcurrentWrite,
    TableReader,
    VersionedTable,
    VersionNotFound,
)
from tests.odd_tables import COUNTRIES
from tests.support import (
    data_files,
    get_executed_plan,
    make_df,
    sort_rows,
    recorded_plans,
    collect_sorted_rows,
    utc,
)

FIELDS = "station string, day int, degrees double"
INITIAL_ROWS = [("a", 1, 10.0), ("b", 1, 20.0), ("c", 1, None)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, FIELDS, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    """Return a table partitioned by day whose first version contains `INITIAL_ROWS`."""
    table = VersionedTable(spark, tmp_path / "weather", FIELDS, Layout(["day"]))
    table.replace(rows(*INITIAL_ROWS), at=utc(2025, 1, 1, 2))
    return table


@pytest.fixture(params=["few keys", "many keys"])
def either_join(request, settings):
    if request.param == "many keys":
        settings({BROADCAST_THRESHOLD_CONF: "0"})


def test_earlier_versions_are_immutable(spark, table, rows, either_join):
    append_incremental(
        table, rows(("d", 1, 5.0), ("a", 2, 11.0), ("z", None, 0.0)), "day"
    )
    upsert(table, rows(("a", 2, 12.0), ("e", 2, 30.0)), ["station"])
    delete_where(table, col("degrees") > 15)
    replace_where(table, col("day") == 2, rows(("f", 2, 7.0), ("g", 3, 7.0)))
    table.restore(3)

    reader = TableReader(spark, table.location)
    v3_rows = [("a", 2, 12.0), ("b", 1, 20.0), ("c", 1, None), ("e", 2, 30.0)]
    assert [
        collect_sorted_rows(reader.read(version)) for version in reader.kept_ids()
    ] == [
        INITIAL_ROWS,
        sort_rows([*INITIAL_ROWS, ("a", 2, 11.0)]),
        v3_rows,
        [("a", 2, 12.0), ("c", 1, None)],
        [("c", 1, None), ("f", 2, 7.0)],
        v3_rows,
    ]
    assert collect_sorted_rows(
        reader.history().select("snapshot_id", "parent_snapshot_id", "operation")
    ) == [
        *[(1, None, "replace"), (2, 1, "append"), (3, 2, "upsert")],
        *[(4, 3, "delete"), (5, 4, "upsert"), (6, 3, "restore")],
    ]


def test_versions_share_unchanged_files(table, rows):
    table.append(rows(("a", 2, 1.0), ("b", 2, 2.0), ("a", 3, 3.0)))
    files_before = data_files(table.location)
    assert delete_where(table, col("day") == 3).rows_written == 0
    table.restore(2)
    assert data_files(table.location) == files_before
    assert upsert(table, rows(("a", 2, 9.0)), ["station", "day"]).rows_written == 2
    assert {file.parent.name for file in data_files(table.location) - files_before} == {
        "day=2"
    }


def test_single_key_upsert_rewrites_only_its_bucket(spark, tmp_path, either_join):
    layout = Layout(["bucket"], {"bucket": hash_bucket_sql("id", 8)})
    table = VersionedTable(spark, tmp_path, layout=layout)
    table.replace(spark.range(1000))
    files_before = data_files(table.location)
    with recorded_plans(spark) as plans:
        versions = [
            upsert(table, make_df(spark, "id int", [(7,)]), ["id"]) for _ in range(3)
        ]
    (bucket,) = {file.parent.name for file in data_files(table.location) - files_before}
    assert re.search(f"PartitionFilters: .*{bucket}", "".join(plans))
    assert [(len(s.paths), len(s.excluded)) for s in versions] == [(2, 1)] * 3

    for path in table.retain(1):
        for file in data_files(path):
            file.write_bytes(b"")
    assert collect_sorted_rows(table.read()) == [(row_id,) for row_id in range(1000)]


def test_snapshot_metadata_does_not_grow_with_file_count(spark, tmp_path, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "5"})
    table = VersionedTable(spark, tmp_path, layout=Layout(["odd"], {"odd": "id % 2"}))
    table.replace(spark.range(100))
    assert ".parquet" not in delete_where(table, col("id") == 7).to_json()
    assert (table.files(table.head()).count(), table.read().count()) == (20, 99)


def test_compaction_skips_earlier_writes(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(500, numPartitions=1))
    table.append(spark.range(500, 540, numPartitions=8))
    compacted = table.compact(after=1)
    assert (compacted.rows_written, table.files(compacted).count()) == (40, 2)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(table.read(2))


def test_partition_shared_across_versions_is_counted_once(table, rows):
    for day in (2, 3):
        table.append(rows(("a", day, 0.0), ("a", 1, 0.0)))
    delete_where(table, col("day") == 2)
    assert collect_sorted_rows(table.version_sizes()) == [
        (1, 3),
        (2, 5),
        (3, 7),
        (4, 6),
    ]
    assert get_executed_plan(table.version_sizes()).count("FileScan") == 1
    assert table.read_all_files().count() == 7


def test_adopted_files_are_copy_on_write(spark, tmp_path, rows, either_join):
    external_dir = str(tmp_path / "plain files")
    rows(*INITIAL_ROWS).write.parquet(external_dir)
    external_files = data_files(external_dir)
    table = VersionedTable(spark, tmp_path / "weather", layout=Layout(["day"]))
    table.adopt(external_dir)
    table.append(rows(("a", 2, 1.0)))
    assert upsert(table, rows(("a", 2, 2.0)), ["station", "day"]).rows_written == 1
    assert table.files(table.head()).count() == len(external_files) + 1

    keys = ["station", "day"]
    assert (
        insert_missing(
            table, rows(*INITIAL_ROWS), keys, keys_decide_folder=True
        ).rows_written
        == 0
    )
    assert upsert(table, rows(("b", 1, 0.0)), keys).rows_written == 3
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 10.0),
        ("a", 2, 2.0),
        ("b", 1, 0.0),
        ("c", 1, None),
    ]
    assert collect_sorted_rows(table.read(1)) == INITIAL_ROWS
    assert all(path.startswith(table.location) for path in table.retain(1))
    assert data_files(external_dir) == external_files


def test_large_upsert_joins_adopted_table_once(spark, tmp_path, settings):
    settings({BROADCAST_THRESHOLD_CONF: "50000"})
    spark.range(5000).write.parquet(str(tmp_path / "plain"))
    table = VersionedTable(spark, tmp_path / "table")
    table.adopt(str(tmp_path / "plain"))
    with recorded_plans(spark) as plans:
        assert upsert(table, spark.range(3000), ["id"]).rows_written == 5000
    assert sum("SortMergeJoin" in plan for plan in plans) == 1


@pytest.mark.parametrize("early_day", [1, 9, None])
def test_upsert_rewrites_partitions_matched_only_at_batch_end(
    table, rows, either_join, early_day
):
    table.append(rows(("a", 2, 1.0), ("a", 3, 1.0), (None, 3, 1.0)))
    batch = [("a", early_day, 0.0)] * 1500 + [
        ("a", 2, 0.0),
        ("new", 3, 0.0),
        (None, 3, 0.0),
    ]
    snapshot = upsert(table, rows(*batch).coalesce(1), ["station", "day"])
    assert collect_sorted_rows(table.read_written(snapshot)) == sort_rows(
        batch + INITIAL_ROWS[1:] * (early_day == 1)
    )
    unmatched_rows = [*INITIAL_ROWS[early_day == 1 :], ("a", 3, 1.0), (None, 3, 1.0)]
    assert collect_sorted_rows(table.read()) == sort_rows(batch + unmatched_rows)


def test_upsert_never_matches_null_keys(table, rows, either_join):
    batch = [("a", 1, None), ("a", 1, 0.0), (None, 1, 1.0), ("b", None, 2.0)]
    for _ in range(2):
        upsert(table, rows(*batch), ["station", "day"])
    assert collect_sorted_rows(table.read()) == sort_rows(
        [*INITIAL_ROWS[1:], *batch, *batch[2:]]
    )


@pytest.mark.parametrize("keys_decide_folder", [False, True])
def test_insert_missing_skips_existing_keys(
    table, rows, either_join, keys_decide_folder
):
    keys = ["station", "day"]
    batch = rows(("a", 1, 5.0), ("b", 1, 25.0), ("a", 2, 1.0))
    snapshot = insert_missing(table, batch, keys, keys_decide_folder=keys_decide_folder)
    assert collect_sorted_rows(table.read_written(snapshot)) == [("a", 2, 1.0)]


def test_merged_rows_are_aggregated_on_read_and_refresh(spark, tmp_path, rows):
    layout = Layout(
        reduction=MergeableAggregation(["station", "day"], greatest=["degrees"])
    )
    table = VersionedTable(spark, tmp_path, FIELDS, layout)
    merge(table, rows(*INITIAL_ROWS))
    merge(table, rows(("a", 1, 5.0), ("b", 1, 25.0), ("a", 2, 1.0)))
    merged = [("a", 1, 10.0), ("a", 2, 1.0), ("b", 1, 25.0), ("c", 1, None)]
    assert collect_sorted_rows(TableReader(spark, tmp_path).read()) == merged
    delete_where(table, col("degrees") == 25)
    assert collect_sorted_rows(table.read()) == [*merged[:2], merged[3]]


def test_keys_are_broadcast_only_below_threshold(spark, settings):
    settings({BROADCAST_THRESHOLD_CONF: "1000"})
    batch = spark.range(5000).withColumn("digit", col("id") % 10)
    assert BatchKeys(batch.limit(10), ["id"]).are_few
    assert BatchKeys(batch, ["digit"]).are_few
    with recorded_plans(spark) as plans:
        assert BatchKeys(batch, ["id"]).matched(spark.range(4990, 6000)).count() == 10
    assert "Broadcast" not in "".join(plans)


def test_watermark_reflects_loads_and_deletes(table, rows):
    source_df = rows(("a", 1, 0.0), ("a", 2, 0.0), ("a", 3, 0.0))
    assert [
        append_incremental(table, source_df, "day").rows_written for _ in range(3)
    ] == [2, 0, 0]
    delete_where(table, col("day") == 3)
    assert collect_sorted_rows(
        table.read_written(append_incremental(table, source_df, "day"))
    ) == [("a", 3, 0.0)]


def test_empty_table_uses_default_watermark(spark, tmp_path):
    days = make_df(
        spark, "day date", [(date(2020, 1, 1),), (date(2020, 1, 2),), (None,)]
    )
    with_default, no_default = (
        VersionedTable(spark, tmp_path / name, "day date") for name in "ab"
    )
    assert (
        append_incremental(with_default, days, "day", date(2020, 1, 1)).rows_written
        == 1
    )
    assert append_incremental(no_default, days, "day").rows_written == 2


def test_failed_and_uncommitted_writes_are_not_visible(table, rows):
    failing_df = rows(("a", 1, 0.0)).withColumn("degrees", raise_error(lit("lost")))
    with pytest.raises(PySparkException, match="lost"):
        replace_where(table, col("day") == 1, failing_df)
    uncommitted = table.stage(table.head().successor("append"), rows(("z", 9, 0.0)))
    assert (table.last_id(), collect_sorted_rows(table.read())) == (1, INITIAL_ROWS)
    assert f"{table.location}/{uncommitted.paths[-1]}" in table.unused_paths()


def test_conflicting_concurrent_write_is_rejected(table, rows):
    staged = table.stage(table.head().successor("append"), rows(("slow", 2, 0.0)))
    table.append(rows(("fast", 2, 0.0)))
    with pytest.raises(ConcurrentWrite):
        table.publish(staged)
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, ("fast", 2, 0.0)]


def test_retention_preserves_restored_version_data(table, rows):
    v2_snapshot = table.replace(rows(("x", 1, 0.0)))
    table.replace(rows(INITIAL_ROWS[0]))
    table.restore(1)
    files_before = data_files(table.location)
    assert (
        table.retain(2)
        == table.retain(2)
        == [f"{table.location}/{v2_snapshot.paths[0]}"]
    )
    assert [
        collect_sorted_rows(table.read(version)) for version in table.kept_ids()
    ] == [INITIAL_ROWS[:1], INITIAL_ROWS]
    assert data_files(table.location) == files_before
    for version in (0, 1, 2, 5):
        with pytest.raises(VersionNotFound):
            table.read(version)


def test_latest_version_is_found_for_any_history_length(table):
    for version in range(2, 20):
        table.publish(table.head().successor("append"))
        assert table.last_id() == version


def test_special_partition_values_round_trip(spark, tmp_path):
    partition_values = {None, "__HIVE_DEFAULT_PARTITION__", "..", "_x", "*", *COUNTRIES}
    input_rows = sort_rows((value, 1) for value in partition_values)
    table = VersionedTable(spark, tmp_path, layout=Layout(["country"]))
    table.replace(make_df(spark, "country string, size int", input_rows))
    assert collect_sorted_rows(table.read()) == input_rows
    delete_where(table, col("country").isNull() | (col("country") == ""))
    assert collect_sorted_rows(table.read()) == input_rows[2:]


def test_dataset_references_resolve_to_versions(spark, tmp_path, table, rows):
    table.replace(rows(), at=utc(2025, 2, 1, 23, 59, 59, 999999))
    table.replace(rows(INITIAL_ROWS[0]), at=utc(2025, 2, 2))

    def count_rows(ref, **selector):
        return open_dataset(spark, tmp_path, ref, **selector).count()

    assert [
        count_rows(ref) for ref in ("weather@v1", "weather@20250201", "weather")
    ] == [3, 0, 1]
    assert count_rows("weather@20250201", as_of=utc(2025, 1, 15, 10)) == 3
    assert count_rows("weather", snapshot_id=2, as_of=utc(2025, 1, 15, 10)) == 0
    for ref in (
        "weather@20241231",
        "weather@20250230",
        "weather@",
        "weather@v9",
        "../x",
        "x",
    ):
        with pytest.raises(VersionNotFound):
            count_rows(ref)


def test_readers_can_query_but_not_write(spark, tmp_path, table):
    sql = "WITH w AS (SELECT * FROM data) SELECT '{x}', (SELECT max(degrees) FROM w); "
    assert collect_sorted_rows(query_dataset(spark, tmp_path, "weather", sql)) == [
        ("{x}", 20.0)
    ]
    for statement in ("INSERT INTO data SELECT * FROM data", "DROP TABLE data"):
        with pytest.raises(PySparkException, match="PARSE_SYNTAX_ERROR"):
            query_dataset(spark, tmp_path, "weather", statement)
    assert not spark.catalog.tableExists("data")
