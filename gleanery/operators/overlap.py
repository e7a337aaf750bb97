"""Connectivity of overlapping boxes, computed without enumerating every intersecting pair."""

import math
import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from gleanery.functions.geometry import BBOX_COLUMNS
from gleanery.operators.components import union_sets
from gleanery.operators.grid import (
    CELL_COLUMNS,
    FINEST_LEVEL,
    find_dense_cells,
    split_boxes_by_cell,
    choose_grid_levels,
)
from gleanery.operators.joins import lookup
from gleanery.workspace import (
    checkpointed,
    materialize_and_count,
    materialize_as_parquet,
)


def _sweep_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a west-to-east sweep line over each cell, linking fragments to their union-find root."""
    for batch in batches:
        cells = batch["pieces"]
        nodes, *bounds = cells.flatten().flatten()
        west, east, south, north = (bound.to_numpy() for bound in bounds)
        cell_sizes = cells.value_lengths().to_numpy()
        cell_end = np.repeat(np.cumsum(cell_sizes), cell_sizes)
        indexes = np.arange(len(nodes))
        roots = indexes.copy()
        left = indexes
        right = indexes
        while len(left):
            has_next = right + 1 < cell_end[left]
            left, right = left[has_next], right[has_next] + 1
            overlaps_lon = west[right] <= east[left]
            left = left[overlaps_lon]
            right = right[overlaps_lon]
            overlaps_lat = (south[right] <= north[left]) & (south[left] <= north[right])
            union_sets(roots, left[overlaps_lat], right[overlaps_lat])
        non_roots = indexes[roots != indexes]
        yield pa.record_batch(
            {"a": nodes.take(non_roots), "b": nodes.take(roots[non_roots])}
        )


def _find_edges_within_cells(fragments: DataFrame) -> DataFrame:
    node_type = fragments.schema["node"].dataType.simpleString()
    sorted_fragments = transform(
        sort_array(collect_list(struct(*BBOX_COLUMNS, "node"))),
        lambda fragment: struct(
            *[fragment[name].alias(name) for name in ("node", *BBOX_COLUMNS)]
        ),
    )
    cells = (
        fragments.groupBy(*CELL_COLUMNS)
        .agg(sorted_fragments.alias("pieces"))
        .select("pieces")
    )
    multi_fragment_cells = cells.filter(F.size("pieces") > 1)
    return multi_fragment_cells.mapInArrow(
        _sweep_cells, f"a {node_type}, b {node_type}"
    )


def _with_containing_fragment(fragments: DataFrame) -> DataFrame:
    """Add `absorber`: the node of the largest fragment in the group, if it contains this one.

    Fragments are grouped by cell and by which of their bounds extend beyond it. Anything that
    intersects a contained fragment also intersects its container, so only the container needs to
    be processed at finer levels. The container's own `absorber` is null.
    """

    def is_finite(bound: str) -> Column:
        return F.abs(bound) < math.inf

    def outward_extent(bound: str) -> Column:
        signed_bound = -col(bound) if bound.startswith("min") else col(bound)
        return when(is_finite(bound), signed_bound).otherwise(0.0)

    def is_within_largest(bound: str) -> Column:
        limit = col("_largest")[bound]
        return col(bound) >= limit if bound.startswith("min") else col(bound) <= limit

    finite_bitmask = sum(
        is_finite(bound).cast("int") * 2**bit for bit, bound in enumerate(BBOX_COLUMNS)
    )
    size = sum(outward_extent(bound) for bound in BBOX_COLUMNS)
    fragments = fragments.withColumn("_kind", finite_bitmask)
    largest = fragments.groupBy(*CELL_COLUMNS, "_kind").agg(
        F.max(struct(size.alias("size"), "node", *BBOX_COLUMNS)).alias("_largest")
    )
    containing_node = when(
        reduce(operator.and_, map(is_within_largest, BBOX_COLUMNS)),
        col("_largest.node"),
    )
    return lookup(fragments, largest, [*CELL_COLUMNS, "_kind"]).select(
        *CELL_COLUMNS,
        *BBOX_COLUMNS,
        "node",
        nullif(containing_node, col("node")).alias("absorber"),
    )


def find_overlap_edges(boxes: DataFrame, max_per_cell: int = 512) -> DataFrame:
    """Return edges (`a`, `b`) connecting exactly the boxes that overlap, directly or transitively.

    There is at most one edge per box and cell. A cell with at most `max_per_cell` fragments is
    swept in a single task; a denser cell is pruned of contained fragments and subdivided.

    Args:
        boxes: rows with a unique `node` and `BBOX_COLUMNS`; boxes overlap if they share any point.
    """
    fragments = boxes.select("node", *BBOX_COLUMNS)
    edges = []
    leaf_fragments = []
    for level in choose_grid_levels(fragments):
        fragments = split_boxes_by_cell(fragments, level)
        dense_cells, dense_count = materialize_and_count(
            checkpointed, find_dense_cells(fragments, max_per_cell)
        )
        if not dense_count or level == FINEST_LEVEL:
            leaf_fragments.append(fragments)
            break
        leaf_fragments.append(lookup(fragments, dense_cells, CELL_COLUMNS, "left_anti"))
        dense_fragments = materialize_as_parquet(
            _with_containing_fragment(
                lookup(fragments, dense_cells, CELL_COLUMNS, "left_semi")
            )
        )
        is_contained = col("absorber").isNotNull()
        edges.append(
            dense_fragments.filter(is_contained)
            .select("node", "absorber")
            .toDF("a", "b")
        )
        fragments = dense_fragments.filter(~is_contained).drop("absorber")
    edges.append(
        _find_edges_within_cells(reduce(DataFrame.unionByName, leaf_fragments))
    )
    return checkpointed(reduce(DataFrame.unionByName, edges).distinct())
