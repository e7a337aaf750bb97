"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import re

import numpy as np
import pytest
import xxhash

from gleanery.llm.queries import simhash_groups
from gleanery.llm.simhash import drop_near_duplicates
from gleanery.llm.vantage import iter_tree_leaves, find_spanning_edges, build_tree_masks
from tests.llm.tables import generate_text, read
from tests.support import make_df, sort_rows, collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(values: np.ndarray, max_distance: int) -> list:
    return values[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    ].tolist()


def reference_components(nodes: list, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def test_simhash_groups_match_reference(spark, corpus_dir):
    fingerprints = [
        (doc_id, fingerprint(text))
        for doc_id, text in read(corpus_dir, "documents", "doc_id", "text")
    ]
    values = np.unique(np.array([value for _, value in fingerprints], "u8"))
    components = reference_components(
        values.tolist(), find_pairs_within_distance(values, 4)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]
    result_df = simhash_groups(spark, corpus_dir)
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(4, 100), (4, 10_000), (0, 500), (7, 500)]
)
def test_spanning_edges_preserve_components_of_chains_and_dense_cluster(
    spark, distance, shard_rows
):
    rng = np.random.default_rng(distance)

    def flip_random_bits(values: np.ndarray, num_flips: int) -> np.ndarray:
        bit_masks = np.uint64(1) << rng.integers(0, 64, (num_flips, len(values)), "u8")
        return values ^ np.bitwise_xor.reduce(bit_masks)

    chains = [rng.integers(0, 2**64, 400, "u8")]
    for num_flips in (4, 5, 4, 3, 8):
        chains.append(flip_random_bits(chains[-1], num_flips))
    values = np.unique(
        np.concatenate([*chains, flip_random_bits(np.full(1200, chains[0][0]), 4)])
    )
    fingerprints_df = make_df(
        spark, "fingerprint bigint", zip(values.view("i8").tolist())
    )
    edges = np.array(
        collect_sorted_rows(
            find_spanning_edges(fingerprints_df, distance, shard_rows).distinct()
        ),
        "i8",
    )
    expected = reference_components(
        values.tolist(), find_pairs_within_distance(values, distance)
    )
    assert reference_components(values.tolist(), edges.view("u8").tolist()) == expected


def test_tree_prunes_most_pairwise_comparisons():
    points = (
        np.random.default_rng(0).integers(0, 2**64, 50_000, "u8")
        & build_tree_masks(4)[0]
    )
    assert (
        sum(len(leaf) ** 2 for leaf in iter_tree_leaves(points))
        < 0.05 * len(points) ** 2
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 2000)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (4, text_a + " w1"),
        (None, text_a),
        (6, text_b),
        (6, text_b),
        (6, "other"),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(8, None), (7, ""), (9, " ")]
    documents_df = make_df(
        spark, "doc_id bigint, text string, identity int, row int", rows
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(None, text_c), (4, text_a + " w1"), (6, "other"), (6, text_b), (7, "")]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected
