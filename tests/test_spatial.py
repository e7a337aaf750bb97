"""Tests comparing tiling, box overlap and point containment to brute-force implementations."""

import itertools
import math
import random
from collections import Counter

import pytest

from gleanery.operators.components import connected_components
from gleanery.operators.containment import count_covering_boxes
from gleanery.operators.grid import assign_points_to_cells
from gleanery.operators.overlap import find_overlap_edges
from gleanery.operators.tiling import (
    BOUNDS_COLUMNS,
    split_into_tiles,
    build_quadtree_tiles,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

BOX_FIELDS = "min_lon double, max_lon double, min_lat double, max_lat double"


def random_boxes(rng: random.Random, count: int, max_side_steps: int) -> list[tuple]:
    """Generate grid-aligned boxes so that many share an edge, a corner or a cell boundary."""

    def random_interval() -> tuple[float, float]:
        start = rng.randint(-40, 40)
        return start / 8, (start + rng.randint(0, max_side_steps)) / 8

    return [(*random_interval(), *random_interval()) for _ in range(count)]


def reference_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize(
    ("box", "tiles"),
    [
        ((10, 10.07, 20, 20.05), 6),
        ((10.06, 10.08, 20, 20.02), 1),
        ((30, 30.03, 0, 0.03), 2),
        ((5, 5, 0, 1), 0),
        ((None, None, None, None), 0),
    ],
)
def test_number_of_tiles(spark, box, tiles):
    assert split_into_tiles(make_df(spark, BOX_FIELDS, [box])).count() == tiles


def test_tiles_cover_box_without_gaps_or_overlaps(spark):
    tiles = split_into_tiles(make_df(spark, BOX_FIELDS, [(30.0, 31.21, -0.5, 0.32)]))
    grid = {
        tile[:2]: tile[2:]
        for tile in collect_sorted_rows(
            tiles.select("col_idx", "row_idx", *BOUNDS_COLUMNS)
        )
    }
    assert set(grid) == set(itertools.product(range(41), range(28)))
    assert grid[0, 0][:2] == (30.0, 0.32)
    for (column, row), (_, _, east, south) in grid.items():
        assert east == grid.get((column + 1, row), [31.21])[0]
        assert south == grid.get((column, row + 1), [None, -0.5])[1]


def test_quadtree_subdivides_dense_tiles(spark):
    rng = random.Random(0)
    points = [(rng.gauss(0, 0.02), rng.gauss(0, 0.02)) for _ in range(300)] + [
        (0.5, 0.5)
    ] * 9

    def reference_tiles(tile_points: list, level: int):
        def get_cell(point: tuple) -> tuple:
            return tuple(math.floor(coord / 0.03 * 2**level) for coord in point)

        for cell, count in Counter(map(get_cell, tile_points)).items():
            if count > 4 and level < 3:
                yield from reference_tiles(
                    [p for p in tile_points if get_cell(p) == cell], level + 1
                )
            else:
                yield level, *cell, count, count > 4

    tiles = build_quadtree_tiles(
        make_df(spark, "longitude double, latitude double", points), 4, 3
    )
    assert collect_sorted_rows(tiles) == sort_rows(reference_tiles(points, 0))


@pytest.mark.parametrize("crowd", [5, 512])
def test_overlap_components_match_brute_force(spark, crowd):
    boxes = random_boxes(random.Random(crowd), 250, 6) + [(-170, 170, -80, -70)]
    intersecting_pairs = [
        (m, n)
        for (m, a), (n, b) in itertools.combinations(enumerate(boxes), 2)
        if a[0] <= b[1] and b[0] <= a[1] and a[2] <= b[3] and b[2] <= a[3]
    ]
    nodes = make_df(
        spark, f"node int, {BOX_FIELDS}", [(n, *box) for n, box in enumerate(boxes)]
    )
    assert reference_components(
        collect_sorted_rows(find_overlap_edges(nodes, crowd))
    ) == reference_components(intersecting_pairs)


def test_boxes_sharing_a_point_avoid_quadratic_edge_count(spark):
    rng = random.Random(0)
    boxes = [
        (n, *[sign * rng.random() / 10 for sign in (-1, 1, -1, 1)]) for n in range(3000)
    ]
    edges = find_overlap_edges(make_df(spark, f"node int, {BOX_FIELDS}", boxes))
    assert edges.count() < 30 * len(boxes)
    component_sizes = connected_components(edges).groupBy("component").count()
    assert collect_sorted_rows(component_sizes.select("count")) == [(len(boxes),)]


def test_connected_components_of_chain_star_and_pairs(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(n, n + 1) for n in range(2000, 2020, 2)]
    actual = connected_components(make_df(spark, "a int, b int", edges).repartition(8))
    assert actual.count() == 521
    assert reference_components(collect_sorted_rows(actual)) == reference_components(
        edges
    )


@pytest.mark.parametrize("crowd", [2, 256])
def test_count_covering_boxes_matches_brute_force(spark, crowd):
    rng = random.Random(crowd)
    boxes = [
        (rng.randrange(120), rng.choice([None, "a", "b", "c"]), *box)
        for box in random_boxes(rng, 100, 30) * 2 + [(-500, 500, -1, 1)]
    ]
    points = [box[1:3] for box in random_boxes(rng, 300, 0)] + [
        (400.0, 0.0),
        (600.0, 0.0),
    ]
    expected = set()
    for x, y in points:
        covering_boxes = [
            box for box in boxes if box[2] <= x <= box[3] and box[4] <= y <= box[5]
        ]
        name = min((box[1] for box in covering_boxes if box[1]), default=None)
        if covering_boxes:
            expected.add((x, y, len({box[0] for box in covering_boxes}), name))

    actual = count_covering_boxes(
        make_df(spark, "longitude double, latitude double", [*points, (None, 0.0)]),
        make_df(
            spark,
            f"owner int, name string, {BOX_FIELDS}",
            [*boxes, (None, "", -9, 9, -9, 9)],
        ),
        crowd,
    )
    assert collect_sorted_rows(actual) == sort_rows(expected)


def test_out_of_range_longitudes_map_to_distinct_cells(spark):
    longitudes = [-1e300, -500, 179, 181, 200, 1e6, 1e300]
    points = make_df(
        spark, "longitude double, latitude double", [(x, 0) for x in longitudes]
    )
    cells = [
        cell
        for _, cell in collect_sorted_rows(
            assign_points_to_cells(points, 3).select("longitude", "cell_lon")
        )
    ]
    assert cells == sorted(set(cells))
