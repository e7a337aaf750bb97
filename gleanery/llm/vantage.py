"""Clustering of 64-bit fingerprints by Hamming distance, using vantage-point trees.

Each node partitions fingerprints into an inner and an outer child by distance from a vantage
point. By the triangle inequality, the distances of two fingerprints within a radius of each other
differ by at most that radius. Extending the inner child one radius past the boundary therefore
keeps every close pair together in at least one child, so the children never need to be compared.

Over all 64 bits most distances lie within 4 of 32, and a radius of 4 would prune almost nothing.
Instead, each tree in a small forest measures distance on its own subset of the bits. Fingerprints
that differ in 4 bits differ in at most 1 on one of three subsets, so every tree uses a search
radius of 1. Candidate pairs are always verified on all bits, so the result is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from gleanery.operators.components import union_sets
from gleanery.operators.joins import measured_lookup
from gleanery.session import get_shuffle_partitions
from gleanery.workspace import materialize_as_parquet

SHARD_ROWS = 100_000

_SEARCH_RADIUS = 1
_LEAF_ROWS, _TILE_ROWS = 256, 1024
# Fraction of a node's rows in its larger child: the average, and the maximum for a useful split.
_USUAL_SHRINK, _USEFUL_SHRINK = 0.6, 0.85
_VANTAGE_POINT_ATTEMPTS = 4


def build_tree_masks(max_distance: int) -> np.ndarray:
    """Return enough disjoint bit masks that any close pair is within `_SEARCH_RADIUS` on one."""
    num_trees = max_distance // (_SEARCH_RADIUS + 1) + 1
    masks = [
        sum(1 << bit for bit in range(tree, 64, num_trees)) for tree in range(num_trees)
    ]
    return np.array(masks, np.uint64)


def _assign_shards(fingerprint: Column, mask: Column, depth: int) -> Column:
    """Return the heap indices of the nodes a fingerprint reaches after the top `depth` levels.

    A node's vantage point is the hash of its index. The median distance from such a point is
    half the masked bits, so these levels need neither sampling nor a broadcast.
    """
    boundary = floor((bit_count(mask) - _SEARCH_RADIUS) / 2)

    def select_children(node: Column) -> Column:
        distance = bit_count(fingerprint.bitwiseXOR(xxhash64(node)).bitwiseAND(mask))
        inner_child, outer_child = 2 * node, 2 * node + 1
        return (
            when(distance <= boundary, array(inner_child))
            .when(distance > boundary + _SEARCH_RADIUS, array(outer_child))
            .otherwise(array(inner_child, outer_child))
        )

    nodes = array(lit(1).cast("bigint"))
    for _ in range(depth):
        nodes = flatten(transform(nodes, select_children))
    return nodes


def iter_tree_leaves(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each leaf. Any two `points` within `_SEARCH_RADIUS` share a leaf.

    This builds the lower levels of a tree, and leaves may overlap. Vantage points are sampled from
    each node, and boundaries are based on the median distance.
    """
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        for vantage in (
            rng.choice(indices, _VANTAGE_POINT_ATTEMPTS)
            if len(indices) > _LEAF_ROWS
            else ()
        ):
            distances = np.bitwise_count(points[indices] ^ points[vantage]).astype(
                np.int8
            )
            boundary = int(np.median(distances)) - _SEARCH_RADIUS
            children = [
                indices[distances <= boundary + _SEARCH_RADIUS],
                indices[distances > boundary],
            ]
            if max(map(len, children)) <= _USEFUL_SHRINK * len(indices):
                stack += children
                break
        else:
            yield indices


def _link_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    """Return edges from the smallest fingerprint in each local component to its other members."""
    fingerprints = np.sort(shard["fingerprint"].to_numpy())
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    for leaf in iter_tree_leaves(
        (fingerprints & shard["mask"][0].as_py()).view(np.uint64)
    ):
        tiles = np.split(leaf, range(_TILE_ROWS, len(leaf), _TILE_ROWS))
        for tile_index, left in enumerate(tiles):
            for right in tiles[tile_index:]:
                is_close = (
                    np.bitwise_count(bits[left, None] ^ bits[right]) <= max_distance
                )
                a, b = np.nonzero(is_close & (roots[left, None] != roots[right]))
                union_sets(roots, left[a], right[b])
    is_non_root = roots != np.arange(len(roots))
    return pa.table(
        {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges `a`, `b` between distinct values of `fingerprint`, a unique, non-null bigint.

    The edges give the same connected components as all pairs within `max_distance` bits, but each
    shard emits fewer edges than it has rows, however dense a cluster is. Shards hold about
    `shard_rows` rows. A shard skewed by near-duplicates is split into blocks of that size, and
    each pair of blocks is searched as its own shard.
    """
    size_ratio = max(fingerprints.count() / shard_rows, 1)
    depth = max(math.ceil(math.log(size_ratio) / -math.log(_USUAL_SHRINK)), 2)
    masks = lit(build_tree_masks(max_distance).view(np.int64).tolist()).cast(
        "array<bigint>"
    )
    sharded = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).withColumn(
        "shard", explode(_assign_shards(col("fingerprint"), col("mask"), depth))
    )
    block_counts = sharded.groupBy("mask", "shard").agg(
        ceil(count("*") / shard_rows).alias("blocks")
    )
    sharded = measured_lookup(
        sharded,
        materialize_as_parquet(block_counts.filter("blocks > 2")),
        ["mask", "shard"],
    )

    num_blocks = coalesce("blocks", lit(2))
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_blocks = array_remove(sequence(lit(0), num_blocks - 1), block)
    pair_ids = transform(
        other_blocks,
        lambda other: least(block, other) * num_blocks + greatest(block, other),
    )
    group_keys = ["mask", "shard", "pair"]

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        return _link_shard(shard, max_distance)

    return (
        sharded.select("mask", "shard", explode(pair_ids).alias("pair"), "fingerprint")
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(find_shard_edges, "a bigint, b bigint")
    )
