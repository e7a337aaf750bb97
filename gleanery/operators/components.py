"""Connected components of a graph given as an edge list."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from gleanery.operators.joins import lookup, measured_lookup
from gleanery.workspace import checkpointed, materialize_and_count, loop_state

_MAX_EDGES_IN_MEMORY = 2_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. `roots` maps each element to its set's smallest member."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _buffer_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _MAX_EDGES_IN_MEMORY:
            yield pa.Table.from_batches(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield pa.Table.from_batches(buffer)


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable through this partition's buffered edges."""
    for edges in _buffer_edge_batches(batches):
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        endpoint_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoint_indices] = np.concatenate(
            [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        roots = np.arange(len(ranks))
        union_sets(roots, *np.split(np.argsort(rank_order)[endpoint_indices], 2))
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(roots),
                "rank": ranks[rank_order][roots],
            }
        )


def _relabel_nodes(
    df: DataFrame, column: str, representatives: DataFrame, join_fn: Callable = lookup
) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmatched nodes unchanged."""
    joined = join_fn(df, representatives.toDF(column, "_leader"), [column])
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}, rank bigint"
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    candidates = edges.withColumns(ranks).mapInArrow(
        _find_local_representatives, schema
    )
    lowest_ranked = F.min(struct("rank", "component"))["component"]
    return candidates.groupBy("node").agg(lowest_ranked.alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in columns `a` and `b`, identified by a member node.

    In each iteration, every task runs union-find on its own edges, each node takes its
    lowest-ranked candidate representative, and the graph is contracted to edges between
    representatives. Ranks are rehashed with a new seed each time, so even one long chain shrinks by
    a constant factor per iteration. No task needs a whole component or all edges of a node.
    """
    mappings, remaining_edges = [], True
    with loop_state() as store:
        while remaining_edges:
            mappings.append(
                mapping := checkpointed(_select_representatives(edges, len(mappings)))
            )
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "a", mapping), "b", mapping
            ).filter("a != b")
            normalized = contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
            edges, remaining_edges = materialize_and_count(store, normalized.distinct())
    components = mappings.pop()
    while mappings:
        # The join key may be skewed, since one component can hold most of the nodes.
        components = checkpointed(
            _relabel_nodes(mappings.pop(), "component", components, measured_lookup)
        )
    return components
