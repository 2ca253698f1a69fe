"""Tests for both hexagonal grids: cells must contain their points, and H3 ids must match published values."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hexcast.functions import hexgrid, icosahedron
from hexcast.functions.geodesy import EARTH_RADIUS_M
from hexcast.operators.grids import (
    Grid,
    assign_cells,
    assign_cells_per_resolution,
    outline_cells,
)
from hexcast.operators.kdtree import unit_vectors
from hexcast.plans.readings import assign_h3_cells
from hexcast.plans.readings_sql import ASSIGN_CELLS
from hexcast.sources import materialize
from hexcast.sources.schemas import create_local_df
from tests.support import assert_same_rows, run_sql


def create_positions_df(spark, vectors: np.ndarray):
    x, y, z = vectors.T
    lat, lon = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    return spark.createDataFrame(
        pa.table({"latitude": lat, "longitude": lon})
    ).repartition(4)


def random_directions(count: int) -> np.ndarray:
    return np.random.default_rng(1).normal(size=(count, 3))


def random_directions_near_icosahedron_edges(
    count: int, noise_stddev: float
) -> np.ndarray:
    """Return random direction vectors near the vertices and edges of the H3 icosahedron."""
    rng = np.random.default_rng(2)
    vertices = 2 * np.exp(2j * np.pi / 3 * rng.integers(3, size=count))
    edge_fractions = np.where(rng.random(count) < 0.5, 0, rng.random(count))
    points = vertices * (1 - edge_fractions + edge_fractions * np.exp(2j * np.pi / 3))
    face_coords = np.stack(
        [points.real, points.imag, np.full(count, icosahedron.FACE_HEIGHT)], axis=1
    )
    frames = icosahedron.frames()[rng.integers(20, size=count)]
    return np.einsum(
        "ni,nij->nj", face_coords + rng.normal(0, noise_stddev, (count, 3)), frames
    )


def margin(row) -> float:
    """Return the signed distance from a point to its cell boundary, in edge lengths (negative if outside)."""
    vertices = unit_vectors(*np.array(row.boundary).T[::-1]).T
    point = unit_vectors(row.latitude, row.longitude)
    edges = np.diff(vertices, axis=0)
    return (
        np.cross(edges, point - vertices[:-1]) @ point / (edges**2).sum(axis=1)
    ).min()


@pytest.mark.parametrize("resolution", [2, 10, 15])
def test_equal_area_grid_assigns_nearest_centre(spark, resolution):
    edge_cases_df = create_local_df(
        spark, [(90, 180), (-90, -180), (0, 0)], "latitude double, longitude double"
    )
    result = assign_cells(
        create_positions_df(spark, random_directions(2_000)).union(edge_cases_df),
        resolution=resolution,
    ).toArrow()
    lat, lon, cell_ids = (column.to_numpy() for column in result.columns)

    scale = EARTH_RADIUS_M / hexgrid.edge_length_m(resolution)
    cos_parallel = np.cos(np.pi / 6)
    projected = scale * (
        np.radians(lon) * cos_parallel + 1j * np.sin(np.radians(lat)) / cos_parallel
    )
    q = (cell_ids >> 29) % 2**29 - 2**28
    r = cell_ids % 2**29 - 2**28
    centre_offsets = projected - (np.sqrt(3) * (q + r / 2) + 1.5j * r)
    neighbour_offsets = np.sqrt(3) * np.exp(1j * np.pi / 3 * np.arange(6))
    assert (cell_ids >> 58 == resolution).all()
    assert (
        abs(centre_offsets) <= abs(centre_offsets - neighbour_offsets[:, None]) + 1e-6
    ).all()


def test_equal_area_centre_round_trips_to_same_cell(spark):
    cells_df = assign_cells(
        create_positions_df(spark, random_directions(2_000))
    ).select("cell_id")
    centres_df = cells_df.withColumns(
        dict(zip(("latitude", "longitude"), hexgrid.centre(col("cell_id"))))
    )
    assert assign_cells(centres_df, into="again").filter("again != cell_id").isEmpty()


def test_equal_area_neighbours_share_two_identical_vertices(spark):
    origin_id = (10 << 58) + (2**28 - 91_234 << 29) + 2**28 + 35_001
    neighbour_ids = [
        origin_id + sign * step for step in hexgrid.NEIGHBOUR_STEPS for sign in (1, -1)
    ]
    rings = dict(
        outline_cells(
            create_local_df(spark, zip([origin_id, *neighbour_ids]), "cell_id long")
        ).collect()
    )
    assert [
        sum(vertex in rings[cell_id] for vertex in rings[origin_id][:6])
        for cell_id in neighbour_ids
    ] == [2] * 6


def test_multi_resolution_assignment_matches_single_resolution(spark):
    positions_df = create_positions_df(spark, random_directions(500))
    actual_df = (
        assign_cells_per_resolution(positions_df, [7, 12])
        .filter("resolution = 12")
        .drop("resolution")
    )
    assert_same_rows(actual_df, assign_cells(positions_df, resolution=12))


@pytest.mark.parametrize("grid", Grid)
def test_rejects_invalid_resolution(spark, grid):
    with pytest.raises(ValueError, match="resolution 16"):
        assign_cells(
            create_positions_df(spark, random_directions(1)), grid=grid, resolution=16
        )


# Examples from the public documentation of H3 and of databases that support it.
PUBLISHED_H3_IDS = {
    0: {
        (90, 0): "8001fffffffffff",
        (0, 0): "8075fffffffffff",
        (-90, 0): "80f3fffffffffff",
    },
    2: {(45, 40): "822d57fffffffff", (20, 123): "824b9ffffffffff"},
    9: {
        (37.7752702151959, -122.418307270836): "8928308280fffff",
        (37.769377, -122.388903): "89283082e73ffff",
    },
    10: {(40.689167, -74.044444): "8a2a1072b59ffff"},
    15: {(0, 0): "8f754e64992d6d8", (55.71290588, 37.79506683): "8f11aa6a38826f6"},
}


@pytest.mark.parametrize(("resolution", "expected"), PUBLISHED_H3_IDS.items())
def test_h3_ids_match_published_values(spark, resolution, expected):
    positions_df = create_local_df(spark, expected, "latitude double, longitude double")
    rows = assign_cells(positions_df, grid=Grid.H3, resolution=resolution).collect()
    assert {(lat, lon): f"{cell_id:x}" for lat, lon, cell_id in rows} == expected


def test_h3_boundary_matches_published_vertices(spark):
    expected_vertices = [
        (-121.915080, 37.271356),
        (-121.862223, 37.353926),
        (-121.923550, 37.428341),
        (-122.037735, 37.420129),
        (-122.090429, 37.337556),
        (-122.029101, 37.263198),
    ]
    cell_df = create_local_df(spark, [(0x85283473FFFFFFF,)], "cell_id long")
    ring = outline_cells(cell_df, grid=Grid.H3, resolution=5).first().boundary
    assert np.allclose(sorted(ring[:6]), sorted(expected_vertices), rtol=0, atol=1e-6)


def test_h3_cells_tile_the_sphere(spark):
    cells_df = assign_cells(
        create_positions_df(spark, random_directions(150_000)),
        grid=Grid.H3,
        resolution=2,
    )
    rings = dict(
        outline_cells(
            cells_df.select("cell_id").distinct(), grid=Grid.H3, resolution=2
        ).collect()
    )
    pentagon_base_cells = sorted(
        cell_id >> 45 & 127 for cell_id, ring in rings.items() if len(ring) == 6
    )
    vertex_counts = Counter(
        (round(lon, 5), round(lat, 5))
        for ring in rings.values()
        for lon, lat in ring[:-1]
    )
    assert len(rings) == 2 + 120 * 7**2
    assert pentagon_base_cells == [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]
    assert set(vertex_counts.values()) == {3}


def test_h3_cells_contain_their_points_including_near_icosahedron_edges(spark):
    vectors = np.vstack(
        [
            random_directions(1_500),
            random_directions_near_icosahedron_edges(
                3_000, 2 * abs(icosahedron.cell_step(10))
            ),
        ]
    )
    indexed_df = materialize(
        assign_cells(create_positions_df(spark, vectors), grid=Grid.H3)
    )
    assert min(map(margin, outline_cells(indexed_df, grid=Grid.H3).collect())) > -1e-6


def test_assigns_containing_h3_cell_to_every_valid_reading(spark, odd):
    indexed_rows = assign_h3_cells(spark, str(odd)).collect()
    assert sorted(row.signal_id for row in indexed_rows) == sorted(
        run_sql(ASSIGN_CELLS, odd)["signal_id"].to_pylist()
    )
    assert all(
        row.h3_hex == f"{row.h3_index:x}" and row.h3_hex.startswith("8a")
        for row in indexed_rows
    )
    assert min(map(margin, indexed_rows)) > -1e-6
