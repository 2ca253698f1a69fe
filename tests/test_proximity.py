"""Tests that compare the spatial joins with brute-force pairwise distances."""

import numpy as np
import pytest

from hexcast.operators import proximity
from hexcast.operators.kdtree import SiteTree
from hexcast.operators.site_index import SiteIndex
from hexcast.sources import materialize
from hexcast.sources.schemas import create_local_df
from tests.support import (
    LARGE_INPUT_SETTINGS,
    to_sorted_tuples,
    assert_same_rows,
    get_physical_plan,
    settings,
)

TOWERS_SCHEMA = "tower_id long, tower_lat double, tower_lon double"
POINTS_SCHEMA = "point long, latitude double, longitude double"


def compute_pairwise_distances(points: np.ndarray, towers: np.ndarray) -> np.ndarray:
    (lat, lon), (tower_lat, tower_lon) = points.T[:, :, None], towers.T
    sin_half_dlat = np.sin(np.radians(tower_lat - lat) / 2)
    sin_half_dlon = np.sin(np.radians(tower_lon - lon) / 2)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(lat)) * np.cos(np.radians(tower_lat)) * sin_half_dlon**2
    )
    return np.arcsin(np.sqrt(haversine).clip(max=1)) * (2 * 6_371_000)


def scatter(seed: int, count: int) -> np.ndarray:
    """Generate positions in a town, across the antimeridian, near a pole and worldwide, with a third at one location."""
    rng = np.random.default_rng(seed)
    bounding_boxes = [
        ((33.30, -111.88), (33.32, -111.86)),
        ((-0.01, 179.99), (0.01, 180.01)),
        ((89.99, 0), (90, 360)),
    ]
    samples = [
        rng.uniform(low, high, (count // 6, 2))
        for low, high in [*bounding_boxes, ((-90, 0), (90, 360))]
    ]
    positions = np.vstack([*samples, np.tile([33.31, -111.87], (count // 3, 1))])
    positions[:, 1] = (positions[:, 1] + 180) % 360 - 180
    return rng.permutation(positions)


def create_indexed_df(spark, positions: np.ndarray, schema: str):
    return create_local_df(
        spark, [(index, *position) for index, position in enumerate(positions)], schema
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request, spark):
    with settings(spark, LARGE_INPUT_SETTINGS if request.param == "shuffled" else {}):
        yield request.param


def test_nearest_towers_and_counts_match_brute_force(spark, either_way):
    points = scatter(1, 1_500)
    towers = scatter(2, 2_400)
    distances = compute_pairwise_distances(points, towers)
    nearest_ids = np.argsort(distances, axis=1, kind="stable")[:, :3]

    result_df = SiteIndex(create_indexed_df(spark, towers, TOWERS_SCHEMA), k=3).search(
        create_indexed_df(spark, points, POINTS_SCHEMA), 500.0
    )
    expected = [
        (
            point,
            ids.tolist(),
            distances[point, ids].tolist(),
            int((distances[point] <= 500).sum()),
        )
        for point, ids in enumerate(nearest_ids)
    ]
    assert_same_rows(
        result_df.select(
            "point", "neighbours.tower_id", "neighbours.distance_m", "tower_count"
        ),
        expected,
    )
    assert ("Exchange" in get_physical_plan(result_df)) == (either_way == "shuffled")


@pytest.mark.parametrize("radius_m", [0.0, 500.0, 5e6, 3e7])
def test_distance_join_matches_brute_force(spark, either_way, radius_m):
    points, towers = scatter(3, 240), scatter(4, 60)
    distances = compute_pairwise_distances(points, towers)
    pairs_df = proximity.site_distances(
        create_indexed_df(spark, points, POINTS_SCHEMA),
        create_indexed_df(spark, towers, TOWERS_SCHEMA),
        radius_m,
    )
    expected = [
        (*pair, distances[*pair].item())
        for pair in np.argwhere(distances <= radius_m).tolist()
    ]
    assert_same_rows(pairs_df.select("point", "tower_id", "distance_m"), expected)


def test_distance_join_broadcasts_each_tower_once(spark):
    points_df = create_indexed_df(spark, scatter(3, 600), POINTS_SCHEMA)
    towers_df = create_indexed_df(spark, scatter(4, 60), TOWERS_SCHEMA)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs_df = proximity.site_distances(
            materialize(points_df), materialize(towers_df)
        )
        assert pairs_df.collect()
    plan_nodes = [pairs_df._jdf.queryExecution().executedPlan()]
    broadcast_row_counts = []
    while plan_nodes:
        node = plan_nodes.pop()
        plan_nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "BroadcastExchange":
            broadcast_row_counts.append(node.metrics().apply("numOutputRows").value())
    assert broadcast_row_counts == [60]


def test_rank_sites_finds_antipodal_towers_when_fewer_than_k(spark, either_way):
    towers_df = create_local_df(
        spark, [(7, 10, 20), (3, 10, 20), (1, None, 20), (2, 95, 20)], TOWERS_SCHEMA
    )
    ranked_df = proximity.rank_sites(
        create_local_df(spark, [(0, -10, -160)], POINTS_SCHEMA),
        SiteIndex(towers_df, k=3),
    )
    assert to_sorted_tuples(ranked_df.select("tower_rank", "tower_id")) == [
        (1, 3),
        (2, 7),
    ]


def test_site_features_keeps_all_points_when_index_is_empty(spark):
    empty_index = SiteIndex(create_local_df(spark, [], TOWERS_SCHEMA))
    features_df = proximity.site_features(
        create_local_df(spark, [(0, 1, 2)], POINTS_SCHEMA), empty_index
    )
    assert to_sorted_tuples(
        features_df.select("point", "tower_id", "distance_m", "tower_count")
    ) == [(0, None, None, 0)]


def test_count_within_radius_is_inclusive():
    points, towers = scatter(5, 12), scatter(6, 300)
    tree = SiteTree(*towers.T, np.ones(len(towers), np.int64), k=1)
    distances = compute_pairwise_distances(points, towers)
    for radius_m in distances[::3, ::25].ravel():
        for bound in (radius_m, np.nextafter(radius_m, 0)):
            assert (
                tree.count_within(*points.T, bound).tolist()
                == (distances <= bound).sum(axis=1).tolist()
            )


@pytest.mark.parametrize(
    ("towers", "k"), [(6, 1), (6, 9), (18, 2), (66, 5), (3_000, 1), (3_000, 17)]
)
def test_kdtree_search_is_exact_for_any_size(towers, k):
    points = scatter(7, 3_000)
    sites = scatter(8, towers)
    indices, _ = SiteTree(*sites.T, np.ones(len(sites), np.int64), k).nearest(*points.T)
    assert (
        indices
        == np.argsort(compute_pairwise_distances(points, sites), axis=1, kind="stable")[
            :, :k
        ]
    ).all()


def test_nearest_site_breaks_ties_by_lowest_tower_id(spark, either_way):
    equidistant_towers = [(4, 0.001, 0), (2, -0.001, 0), (3, 0, 0.001), (5, 0, -0.001)]
    towers_df = create_local_df(
        spark,
        equidistant_towers + [(10 + n, n / 10, 1) for n in range(-20, 20)],
        TOWERS_SCHEMA,
    )
    nearest_df = proximity.nearest_site(
        create_local_df(spark, [(0, 0, 0)], POINTS_SCHEMA), SiteIndex(towers_df)
    )
    assert nearest_df.first().tower_id == 2
