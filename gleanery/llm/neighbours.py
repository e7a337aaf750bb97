"""Maximum inner product search using multi-probe p-stable locality-sensitive hashing (LSH).

Implements Datar et al. (2004) with the probing scheme of Lv et al. (2007). An extra coordinate
maps all vectors onto a sphere, where a larger inner product means a smaller Euclidean distance
(Neyshabur and Srebro, 2015).

Vectors are hash-partitioned into shards by id, so duplicate embeddings do not cause skew, and
queries are partitioned into blocks. Each (shard, block) pair is one task of bounded size. Spark
merges the per-task results.
"""

import heapq
import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
)

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_Z_GRID = np.linspace(-6, 6, 2401)
_NORMAL_CDF = np.array([(1 + math.erf(z / math.sqrt(2))) / 2 for z in _Z_GRID])
# Queries per search batch. At this size, their approximate scores use less memory than indexing.
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class LshConfig:
    """LSH indexing and search parameters.

    Attributes:
        tables: number of independent hash tables.
        hashes: number of Gaussian projections per table key.
        width: slot width of each projection, relative to the sphere's radius.
        probes: maximum number of buckets to probe per table.
        recall: target recall. A search stops once a vector as close as its worst result would have
            been found with this probability. If the probes are exhausted first, the remaining
            vectors are scored by brute force.
    """

    tables: int = 24
    hashes: int = 12
    width: float = 3.0
    probes: int = 512
    recall: float = 0.97
    seed: int = 0


def probing_sequence(hashes: int, probes: int) -> np.ndarray:
    """Return the slot boundaries to cross for each probe, most likely to succeed first.

    Column j is the query's j-th nearest boundary; the j-th from the end is the opposite boundary
    of the same slot. Perturbation sets are ordered by expected squared distance from the query.
    """
    rank = np.arange(1, hashes + 1)
    near_cost = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    cost = np.append(near_cost, (1 - rank / (hashes + 1) + near_cost)[::-1])
    sequence = [np.zeros(2 * hashes, bool)]
    heap = [(cost[0], (0,))]
    while heap and len(sequence) < probes:
        _, crossed = heapq.heappop(heap)
        if crossed[-1] + 1 < 2 * hashes:
            for successor in (
                (*crossed[:-1], crossed[-1] + 1),
                (*crossed, crossed[-1] + 1),
            ):
                heapq.heappush(heap, (cost[list(successor)].sum(), successor))
        mask = np.bincount(crossed, minlength=2 * hashes) > 0
        if not (mask & mask[::-1]).any():
            sequence.append(mask)
    return np.array(sequence, np.int64)


class _CandidateScorer:
    """Prunes candidates for a query batch by approximate score, so few need exact scoring.

    Vectors are scored lazily, against the whole batch at once, when a probe first retrieves them.
    """

    def __init__(self, vectors: np.ndarray, max_abs: float, queries: np.ndarray):
        self._vectors, self._queries = vectors, queries
        # Columns are filled in the order in which vectors are retrieved.
        self._scores = np.empty((len(queries), len(vectors)))
        self._columns = np.full(len(vectors), -1)
        self._filled = 0
        # Upper bound on the rounding error of a score difference, for any summation order.
        bound = 4 * max_abs * np.abs(queries).sum(axis=1)
        float_info = np.finfo(float)
        self._slack = bound * (queries.shape[1] * float_info.eps) + float_info.tiny

    def contenders(self, query_idx: int, rows: np.ndarray, k: int) -> np.ndarray:
        """Return the subset of `rows` that could be in the top `k` for the given query."""
        if len(rows) <= k:
            return rows
        if len(unscored := rows[self._columns.take(rows) < 0]):
            start = self._filled
            end = self._filled + len(unscored)
            np.matmul(
                self._queries,
                self._vectors.take(unscored, 0).T,
                out=self._scores[:, start:end],
            )
            self._columns[unscored], self._filled = np.arange(start, end), end
        scores = self._scores[query_idx].take(self._columns.take(rows))
        # Negate the comparison so that scores which overflow to NaN do not prune any candidates.
        return rows[~(scores < np.partition(scores, -k)[-k] - self._slack[query_idx])]


class ShardIndex:
    """An LSH index over one shard's vectors."""

    def __init__(self, vectors: np.ndarray, hashing: LshConfig):
        self._vectors, self._hashing = vectors, hashing
        rng = np.random.default_rng(hashing.seed)
        shape = (hashing.tables, hashing.hashes)
        self._directions = (
            rng.normal(size=(*shape, vectors.shape[1] + 1)) / hashing.width
        )
        # Shift slots away from zero, where the keys of all tables would collide.
        self._shifts = rng.random(shape) + 1000
        self._multipliers = rng.integers(-(2**62), 2**62, shape)
        self._sequence = probing_sequence(hashing.hashes, hashing.probes)

        self._largest = np.abs(vectors).max()
        scaled = vectors / self._largest
        scaled /= np.linalg.norm(scaled, axis=1).max()
        lifted = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        self._lifted = lifted
        tables = zip(self._directions, self._shifts, self._multipliers)
        # Each table has its own multipliers, so the keys of all tables can share one array.
        keys = np.concatenate(
            [np.floor(lifted @ a.T + b).astype(int) @ m for a, b, m in tables]
        )
        order = np.argsort(keys)
        self._members = order % len(vectors)
        self._keys, self._starts, self._sizes = np.unique(
            keys[order], return_index=True, return_counts=True
        )

    def _in_buckets(self, keys: np.ndarray) -> np.ndarray:
        bucket_idx = np.searchsorted(self._keys, keys) % len(self._keys)
        bucket_idx = bucket_idx[self._keys[bucket_idx] == keys]
        sizes = self._sizes[bucket_idx]
        offsets = np.repeat(
            self._starts[bucket_idx] - (np.cumsum(sizes) - sizes), sizes
        )
        return self._members[offsets + np.arange(len(offsets))]

    def _success(
        self, margins: np.ndarray, distances: np.ndarray, probes: int
    ) -> np.ndarray:
        """Estimate each query's recall at its distance after probing `probes` buckets per table."""
        sigma = np.maximum(distances, 1e-9)[:, None, None] / self._hashing.width
        p_cross, p_overshoot = np.interp(
            [-margins / sigma, -(margins + 1) / sigma], _Z_GRID, _NORMAL_CDF
        )
        p_same_slot = 1 - p_cross - p_cross[..., ::-1]
        log_odds = np.log(np.maximum(p_cross - p_overshoot, 1e-300) / p_same_slot)
        table_recall = np.sqrt(p_same_slot.prod(axis=2)) * np.exp(
            log_odds @ self._sequence[:probes].T
        ).sum(2)
        return 1 - np.prod(1 - table_recall, axis=1)

    def _locate(self, unit_queries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the bucket key, boundary margins and key deltas for each query and table.

        A margin is the distance to a slot boundary. Boundaries are ordered nearest first.
        """
        projected = np.array([self._directions @ query for query in unit_queries])
        slots, fractions = np.divmod(projected + self._shifts, 1)
        base_keys = (slots.astype(int) * self._multipliers).sum(axis=2, keepdims=True)
        margins = np.dstack([fractions, 1 - fractions])
        nearest_first = np.argsort(margins, axis=2)
        deltas = np.hstack([-self._multipliers, self._multipliers])[None]
        return base_keys, *(
            np.take_along_axis(arr, nearest_first, 2) for arr in (margins, deltas)
        )

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the rows and exact scores of the top `k` matches, and a mask of visited rows."""
        return self.search_batch(query[None], k, excluded[None])[0]

    def search_batch(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> list[tuple]:
        """Run `search` for each row of `queries` and `excluded`.

        Each query probes and terminates independently.
        """
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries = np.array(
            [np.append(row / np.linalg.norm(row), 0) for row in scaled]
        )
        base_keys, margins, deltas = self._locate(unit_queries)
        scorer = _CandidateScorer(self._vectors, self._largest, queries)
        visited = excluded.copy()
        rows = [np.empty(0, int)] * len(queries)
        scores = [np.empty(0)] * len(queries)

        active = np.arange(len(queries))
        probe_schedule = np.unique(
            np.geomspace(1, len(self._sequence), 10).round().astype(int)
        )
        for start, end in pairwise([0, *probe_schedule, None]):
            probe_keys = (
                base_keys[active] + deltas[active] @ self._sequence[start:end].T
            )
            for i, keys in zip(active, probe_keys):
                retrieved = np.full(len(self._vectors), end is None)
                retrieved[self._in_buckets(keys.ravel())] = True
                new_rows = np.flatnonzero(retrieved & ~visited[i])
                visited[i] |= retrieved
                candidates = scorer.contenders(i, np.append(rows[i], new_rows), k)
                # Unlike matmul, einsum rounds the scores of identical vectors identically.
                exact_scores = np.einsum(
                    "ij,j->i", self._vectors.take(candidates, 0), queries[i]
                )
                rows[i], scores[i] = _top_k(candidates, exact_scores, k)
            filled = np.array([i for i in active if len(rows[i]) == k], int)
            kth_vectors = self._lifted[[rows[i][-1] for i in filled]]
            recall = self._success(
                margins[filled],
                np.linalg.norm(kth_vectors - unit_queries[filled], axis=1),
                end,
            )
            active = np.setdiff1d(active, filled[recall >= self._hashing.recall])
            if not len(active):
                break
        return list(zip(rows, scores, visited))


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _to_embedding_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(table), dimensions))
    mask = (
        np.arange(dimensions)
        < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
    )
    matrix[mask] = pc.list_flatten(table["embedding"]).to_numpy()
    return matrix


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, hashing: LshConfig
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (shard, block)
    )
    index = ShardIndex(_to_embedding_matrix(shard, dim), hashing)
    ids = shard["vec_id"].to_numpy()
    results = []
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["vec_id"].to_numpy()
        matches = index.search_batch(
            _to_embedding_matrix(batch, dim), k, ids == query_ids[:, None]
        )
        for query_id, (rows, scores, _) in zip(query_ids, matches):
            results.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.table([*map(np.concatenate, zip(*results))], schema=_RESULT_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(col("vec_id").cast("bigint"), "embedding").dropna()
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return non_null.filter(is_finite & exists("embedding", lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    hashing: LshConfig = LshConfig(),
    shard_rows: int = 30_000,
    block_rows: int = 30_000,
) -> DataFrame:
    """Find each query's top `k` vectors by inner product.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Both inputs need `vec_id` and
    `embedding`; other columns are ignored. A query never matches a vector with its own id. Scores
    are exact, in double precision, and ties are broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate vector rows can each appear
    in the results, while queries are deduplicated by id.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    num_shards = max(math.ceil(vectors.count() / shard_rows), 2)
    min_blocks = math.ceil(spark.sparkContext.defaultParallelism / num_shards)
    num_blocks = max(math.ceil(queries.count() / block_rows), min_blocks)

    def replicate_to_cells(
        df: DataFrame, num_groups: int, stride: int, offsets: range
    ) -> DataFrame:
        replica_offset = explode(
            F.sequence(lit(0), lit(offsets[-1]), lit(offsets.step))
        )
        cell = pmod(F.hash("vec_id"), lit(num_groups)) * stride + col("cell")
        replicated = df.withColumn("cell", replica_offset).withColumn("cell", cell)
        return replicated.repartitionById(num_shards * num_blocks, "cell")

    vector_groups = replicate_to_cells(
        vectors, num_shards, num_blocks, range(num_blocks)
    ).groupBy("cell")
    query_groups = replicate_to_cells(
        queries, num_blocks, 1, range(0, num_shards * num_blocks, num_blocks)
    ).groupBy("cell")
    search = partial(_search_shard, k=k, hashing=hashing)
    matches = vector_groups.cogroup(query_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)
