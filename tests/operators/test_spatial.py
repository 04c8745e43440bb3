"""Check nearest-neighbour search and connected components against brute-force results."""

import math
import random

import pytest

from fleetwake.operators.components import connected_components, with_grid_zone
from fleetwake.operators.nearest import with_nearest
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("leaf_targets", [4, 1000])
def test_nearest_target_is_exact_in_dense_sparse_and_polar_regions(spark, leaf_targets):
    rng = random.Random(21)
    clusters = [
        (52.2, 21.0, 0.0),
        (52.2, 21.0, 0.0005),
        (52.2, 21.0, 0.08),
        (0.0, 0.0, 0.02),
        (89.9, -170.0, 0.02),
    ]

    def sample_points(count):
        sampled_clusters = rng.choices(clusters, k=count)
        return [
            (lat + rng.gauss(0, stddev), lon + rng.gauss(0, 3 * stddev))
            for lat, lon, stddev in sampled_clusters
        ]

    query_points = [
        (i, *point)
        for i, point in enumerate(sample_points(300) + [(90.0, 5.0), (-40.0, 100.0)])
    ]
    targets = [
        (f"t{i:03}", *point)
        for i, point in enumerate(sample_points(400) + [(89.999, 120.0)])
    ]
    expected = []
    for query_id, lat, lon in query_points:
        distance_meters, nearest_id = min(
            (
                math.hypot(
                    target_lat - lat, (target_lon - lon) * math.cos(math.radians(lat))
                )
                * 111_320,
                target_id,
            )
            for target_id, target_lat, target_lon in targets
        )
        expected.append(
            (query_id, lat, lon, nearest_id, distance_meters)
            if distance_meters <= 2000
            else (query_id, lat, lon, None, None)
        )
    result_df = with_nearest(
        spark.createDataFrame(query_points, "seeker_id int, lat double, lon double"),
        spark.createDataFrame(targets, "target_id string, lat double, lon double"),
        2000.0,
        leaf_targets,
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_long_shuffled_chain_and_star_form_two_components(spark):
    chain = random.Random(22).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (7, 7),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in [*range(1001, 1300), 1500]
    ]
    assert_same_rows(
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        ),
        expected,
    )


def test_grid_zones_merge_across_tiles_but_not_layers(spark):
    turns = [(y, 8 if y % 4 == 1 else -8) for y in range(-7, 8, 2)]
    serpentine = [(y, x) for y in range(-8, 9, 2) for x in range(-8, 9)] + turns
    diagonal = [(20 + step, 3 - step) for step in range(12)]
    zones = [(1, serpentine), (1, diagonal), (1, [(10, 10)]), (2, [(-8, -8), (-9, -9)])]
    cells_df = spark.createDataFrame(
        [(layer, *cell) for layer, zone in zones for cell in zone],
        "layer int, cell_y int, cell_x int",
    )
    expected = [(layer, *cell, *min(zone)) for layer, zone in zones for cell in zone]
    assert_same_rows(
        collect_rows(with_grid_zone(cells_df, ["layer"], tile_cells=4)), expected
    )
