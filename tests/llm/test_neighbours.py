"""Test multi-probe LSH against brute-force nearest-neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from gleanery.llm.neighbours import (
    LshConfig,
    ShardIndex,
    nearest_neighbours,
    probing_sequence,
)
from gleanery.llm.queries import embedding_neighbours
from tests.llm.tables import read
from tests.support import make_df, collect_sorted_rows


def recall(result_df, rows: list[tuple], k: int, query_stride: int) -> float:
    """Validate neighbour counts, ordering and scores, then return recall@k."""
    valid_rows = [
        (vec_id, np.pad(np.array(vector, float), (0, 64 - len(vector))))
        for vec_id, vector in rows
        if vec_id is not None and vector and any(vector)
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbours_by_query, hits = defaultdict(list), []
    for query_id, rank, neighbour_id, score in collect_sorted_rows(result_df):
        neighbours_by_query[query_id].append((-score, neighbour_id))
        assert rank == len(neighbours_by_query[query_id])
    assert set(neighbours_by_query) == {
        vec_id for vec_id, _ in valid_rows if vec_id % query_stride == 0
    }
    for query_id, neighbours in neighbours_by_query.items():
        vector = dict(valid_rows)[query_id]
        exact = sorted(
            (-math.fsum(vector * other), vec_id)
            for vec_id, other in valid_rows
            if vec_id != query_id
        )
        scores = {vec_id: score for score, vec_id in exact}
        assert neighbours == sorted(neighbours) and len(neighbours) == min(
            k, len(exact)
        )
        assert all(
            score == pytest.approx(scores[vec_id], rel=1e-12)
            for score, vec_id in neighbours
        )
        hits += [
            vec_id in {neighbour_id for _, neighbour_id in neighbours}
            for _, vec_id in exact[:k]
        ]
    return np.mean(hits) if hits else 1.0


def test_embedding_neighbours_recall(spark, corpus_dir):
    rows = read(corpus_dir, "embeddings", "vec_id", "embedding")
    assert recall(embedding_neighbours(spark, corpus_dir), rows, 20, 20) >= 0.95


def test_recall_across_shards_with_unequal_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16)) * rng.lognormal(size=(900, 1))
    vectors[::3] = 9 * vectors[1]
    rows = list(enumerate(vectors.tolist()))
    df = make_df(spark, "vec_id bigint, embedding array<double>", rows)
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 25 = 0"), 5, LshConfig(), 200, 10
    )
    assert recall(result_df, rows, 5, 25) >= 0.9


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = make_df(
        spark, "vec_id bigint, embedding array<float>", [(0, [1]), (1, [-1]), (2, [-1])]
    )
    assert collect_sorted_rows(nearest_neighbours(df, df.limit(1), 20)) == [
        (0, 1, 1, -1),
        (0, 2, 2, -1),
    ]


def test_high_recall_with_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(200, 64)), 50, 0) + rng.normal(
        0, 0.2, (10_000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ShardIndex(vectors, LshConfig())
    hits = []
    candidate_fractions = []
    for query in vectors[::250]:
        rows, _, candidate_mask = index.search(query, 10, np.zeros(len(vectors), bool))
        hits += np.isin(np.argsort(-vectors @ query)[:10], rows).tolist()
        candidate_fractions.append(candidate_mask.mean())
    assert np.mean(hits) >= 0.95 and np.mean(candidate_fractions) < 0.15


def test_batch_search_shares_candidate_fetches_across_queries():
    fetch_sizes = []

    class FetchCountingArray(np.ndarray):
        def take(self, indices, axis):
            fetch_sizes.append(len(indices))
            return np.asarray(self).take(indices, axis)

    vectors = np.random.default_rng(3).normal(size=(5000, 64))
    index = ShardIndex(vectors.view(FetchCountingArray), LshConfig())
    results = index.search_batch(vectors[:32], 10, np.eye(32, len(vectors), dtype=bool))
    assert (
        0
        < sum(fetch_sizes)
        < sum(candidate_mask.sum() for _, _, candidate_mask in results) / 10
    )


@pytest.mark.parametrize("scale", [1, 1e-160, 1e150])
def test_batch_search_ranking_is_bit_exact_per_query(scale):
    rng = np.random.default_rng(4)
    perturbation = 1 + rng.integers(-2, 3, (2000, 64)) * np.finfo(float).eps
    vectors = np.repeat(rng.normal(size=(40, 64)), 50, 0) * perturbation * scale
    queries = np.vstack([vectors[::200], rng.normal(size=(10, 64)) * scale])
    index = ShardIndex(vectors, LshConfig())
    exclude_mask = np.zeros((20, 2000), bool)
    for query, (rows, scores, candidate_mask) in zip(
        queries, index.search_batch(queries, 5, exclude_mask)
    ):
        assert np.array_equal(
            candidate_mask, index.search(query, 5, exclude_mask[0])[2]
        )
        exact = np.einsum("ij,j->i", vectors, query)
        assert (
            list(zip(-scores, rows))
            == sorted(zip(-exact[candidate_mask], np.flatnonzero(candidate_mask)))[:5]
        )


def test_ignores_invalid_rows_and_preserves_duplicate_neighbours(spark):
    invalid_rows = [
        (None, [9, 9]),
        (3, None),
        (4, []),
        (5, [0, 0]),
        (6, [9, None]),
        (7, [math.nan]),
    ]
    rows = [(0, [1, 1]), (1, [3])] * 2 + [(2, [1, 1]), *invalid_rows]
    df = make_df(spark, "vec_id bigint, embedding array<float>", rows)
    result_df = nearest_neighbours(
        df, df.filter("vec_id NOT IN (1, 2) OR vec_id IS NULL"), 3
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, 2)]
    assert collect_sorted_rows(nearest_neighbours(df, df.limit(0), 3)) == []


def test_probes_start_at_query_bucket_and_never_perturb_a_hash_in_both_directions():
    sequence = probing_sequence(hashes=4, probes=1000)
    assert len(np.unique(sequence, axis=0)) == len(sequence) == 3**4
    assert [np.flatnonzero(row).tolist() for row in sequence[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert not (sequence & sequence[:, ::-1]).any()
