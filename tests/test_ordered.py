"""Test running totals, as-of lookups, ranks, ancestry and run histories against brute force."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from gleanery.operators.ancestry import trace_ancestry
from gleanery.operators.changes import diff_multisets, count_changes, diff_by_key
from gleanery.operators.running import (
    Ranges,
    rank_descending,
    with_running_totals,
    with_totals_as_of,
)
from gleanery.operators.runs import (
    build_change_feed,
    with_run_numbers,
    build_validity_periods,
)
from tests.support import make_df, sort_rows, collect_sorted_rows, utc

JANUARY, FEBRUARY, MARCH, APRIL = (utc(2025, month, 1) for month in range(1, 5))
HISTORY = [
    *[(JANUARY, 1, "a"), (JANUARY, 1, "a"), (JANUARY, 2, None), (JANUARY, None, "x")],
    *[(FEBRUARY, 1, "b"), (FEBRUARY, 2, None)],
    (MARCH, None, "y"),
    (APRIL, 1, "b"),
]


@pytest.fixture
def history(spark):
    return make_df(spark, "extracted_at timestamp, id int, value string", HISTORY)


@pytest.mark.parametrize("include_own", [True, False])
@pytest.mark.parametrize("cuts", [[0.0], [3.0, 4.0, 20.5, 1e9]])
def test_running_totals_are_independent_of_range_boundaries(spark, cuts, include_own):
    rows = [
        (key, n, n * n) for key in ("a", None) for n in range(0, 40, 1 if key else 7)
    ]

    def compute_total(key, position):
        amounts = [v for k, n, v in rows if k == key and n < position + include_own]
        return sum(amounts) if amounts else None

    df = make_df(spark, "key string, n bigint, v bigint", rows)
    ranges = Ranges("n", dict.fromkeys(cuts, 1))
    result_df = with_running_totals(
        df, ["key"], ranges, {"v": F.sum}, include_own=include_own
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (key, n, compute_total(key, n)) for key, n, _ in rows
    )


@pytest.mark.parametrize("offset", [0, 2**60, 2**63 - 51])
def test_totals_as_of_with_skewed_and_large_positions(spark, offset):
    rng = random.Random(0)
    positions = [offset + n for n in [*range(51), *[7] * 60]]
    events, probes = (
        [
            (rng.choice(["a", "a", "b", None]), rng.choice(positions), n)
            for n in range(400)
        ]
        for _ in range(2)
    )

    def compute_total(key, position):
        amounts = [v for k, p, v in events if k == key and p <= position]
        return sum(amounts) if amounts else None

    result_df = with_totals_as_of(
        make_df(
            spark, "key string, at bigint, probe int", [*probes, ("c", offset, -1)]
        ),
        make_df(spark, "key string, at bigint, v bigint", events),
        ["key"],
        "at",
        {"v": F.sum},
    )
    expected = [
        (*probe, compute_total(*probe[:2])) for probe in [*probes, ("c", offset, -1)]
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_totals_as_of_spread_hot_key_and_position_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(20_000).select("id", lit("a").alias("key"), lit(5).alias("at"))
    result_df = with_totals_as_of(
        df, df.withColumnRenamed("id", "v"), ["key"], "at", {"v": F.max}
    )
    partition_counts = result_df.groupBy(spark_partition_id(), "v").count().collect()
    assert {row.v for row in partition_counts} == {19_999}
    assert max(row["count"] for row in partition_counts) < 10_000


@pytest.mark.parametrize("common", [5, -(2**63), 2**63 - 2])
def test_ties_share_a_rank(spark, common):
    sizes = [5, 5, 9, 0, -(2**63), 2**63 - 1, 2**63 - 2, *[common] * 40, *range(40)]
    ranked_df = rank_descending(
        make_df(spark, "size bigint", zip(sizes)), "size", "place"
    )
    assert collect_sorted_rows(ranked_df) == sort_rows(
        (n, 1 + sum(m > n for m in sizes)) for n in sizes
    )


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_ancestry(spark, block_bits):
    rng = random.Random(block_bits)
    forests = {node: rng.choice("aab") for node in range(-20, 150)}
    parents = {}
    for node, forest in forests.items():
        valid_parents = [None, *[n for n in parents if forests[n] == forest]]
        random_parent = rng.randrange(-30, 160)
        parents[node] = rng.choice(
            [*valid_parents[-1:] * 30, *valid_parents[-8:], random_parent]
        )

    def get_path_to_root(node):
        parent = parents[node]
        has_valid_parent = forests.get(parent) == forests[node] and parent < node
        return [node, *get_path_to_root(parent)] if has_valid_parent else [node]

    latest_nodes = {forest: node for node, forest in forests.items()}
    nodes = [(node, forest, parents[node]) for node, forest in forests.items()]
    nodes_df = make_df(spark, "node bigint, forest string, parent bigint", nodes)
    assert collect_sorted_rows(trace_ancestry(nodes_df, block_bits)) == sort_rows(
        (
            node,
            forest,
            parent,
            get_path_to_root(node)[-1],
            len(get_path_to_root(node)) - 1,
            node in get_path_to_root(latest_nodes[forest]),
        )
        for node, forest, parent in nodes
    )


def test_ancestry_of_long_interleaved_chains(spark):
    node = col("id")
    nodes_df = (
        spark.range(80_000)
        .select(node, lit("a"), node - 2)
        .toDF("node", "forest", "parent")
    )
    ancestry_df = trace_ancestry(nodes_df).select("node", "root", "depth", "on_line")
    assert collect_sorted_rows(ancestry_df) == [
        (n, n % 2, n // 2, n % 2 == 1) for n in range(80_000)
    ]


def test_runs_are_numbered_in_time_order(history):
    expected = [
        (JANUARY, 1, FEBRUARY),
        (FEBRUARY, 2, MARCH),
        (MARCH, 3, APRIL),
        (APRIL, 4, None),
    ]
    numbered_df = with_run_numbers(history).select("extracted_at", "run", "next_run_at")
    assert numbered_df.count() == len(HISTORY)
    assert collect_sorted_rows(numbered_df.distinct()) == expected


def test_key_missing_from_run_is_deleted_then_reinserted(history):
    changes_df = build_change_feed(history, ["id"], ["value"]).select(
        "id", "run", "operation", "value"
    )
    assert collect_sorted_rows(changes_df) == [
        *[(1, 1, "INSERT", "a"), (1, 2, "UPDATE", "b"), (1, 3, "DELETE", None)],
        *[(1, 4, "INSERT", "b"), (2, 1, "INSERT", None), (2, 3, "DELETE", None)],
    ]


def test_update_or_missing_key_closes_validity_period(history):
    assert collect_sorted_rows(build_validity_periods(history, ["id"], ["value"])) == [
        (1, JANUARY, FEBRUARY, 1, "a"),
        (1, FEBRUARY, MARCH, 1, "b"),
        (1, APRIL, None, 1, "b"),
        (2, JANUARY, MARCH, 2, None),
    ]


def test_keyed_and_multiset_diffs(spark):
    schema = "id int, value string, stamp int"
    old_df = make_df(
        spark, schema, [(1, None, 1), (2, None, 1), *[(3, "c", 1)] * 2, (None, "", 1)]
    )
    new_df = make_df(spark, schema, [(1, None, 2), (2, "b", 2), (4, "d", 2)])
    keyed_diff_df = diff_by_key(old_df, new_df, ["id"], ["stamp"]).select(
        "id", "operation", "changed_columns"
    )
    assert collect_sorted_rows(keyed_diff_df) == [
        (2, "UPDATE", ["value"]),
        (3, "DELETE", None),
        (4, "INSERT", None),
    ]
    multiset_diff_df = diff_multisets(old_df, new_df, ["id", "value"])
    assert collect_sorted_rows(multiset_diff_df.filter("id = 3")) == [
        (3, "c", "DELETE", 2)
    ]
    assert collect_sorted_rows(count_changes(multiset_diff_df)) == [
        ("DELETE", 4),
        ("INSERT", 2),
    ]
