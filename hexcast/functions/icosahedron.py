"""Lookup tables for the standard H3 grid, derived from its underlying icosahedron.

Each face is a plane tangent to the sphere. A position on a face is a complex number, in units of the distance
between adjacent base cells (the 122 cells at resolution 0). A direction is a multiple of 60 degrees, anticlockwise
from the face's first axis. Face vertices are two units from the centre in directions 0, 2 and 4, and edge midpoints
are one unit from the centre in directions 1, 3 and 5.
"""

import cmath
import math
from functools import cache

import numpy as np

# Icosahedron orientation specified by H3: each face's centre latitude, centre longitude and first-axis
# azimuth, in radians.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

BASE_CELLS = 122

# A base cell shared by several faces uses its home face's orientation. Each band of five faces owns the edges in
# these directions. A vertex belongs to the face whose first axis points at it; near the poles, five faces do.
_OWNED_EDGES = ((1, 3), (5,), (1,), (3, 5))
_VERTEX_HOME_FACES = (0, *range(5, 15), 19)

# H3 index digit for each direction. 0 is the centre child, and 7 marks unused digits.
DIGITS = (4, 6, 2, 3, 1, 5)

# Pentagons have no children in direction 4. The other directions map to five faces, anticlockwise from the home face.
_PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)

# Distance from the sphere's centre to a face plane, in base cell units, and the angle between adjacent face normals.
FACE_HEIGHT = (3 + math.sqrt(5)) / 2
FOLD_ANGLE = 2 * math.atan(1 / FACE_HEIGHT)


def toward(direction: float) -> complex:
    """Return the unit vector for a direction."""
    return cmath.rect(1, direction * math.pi / 3)


def to_axial(position: complex) -> tuple[float, float]:
    """Convert a face position to axial coordinates along directions 0 and 1."""
    return position.real - position.imag / math.sqrt(3), position.imag * 2 / math.sqrt(
        3
    )


def refinement(resolution: int) -> complex:
    """Return the parent resolution's cell step in this resolution's units. Grid rotation alternates by resolution."""
    return 3 - toward(1) if resolution % 2 else 2 + toward(1)


def cell_step(resolution: int) -> complex:
    """Return the offset from a cell to its neighbour in direction 0."""
    return 1 / math.prod(map(refinement, range(1, resolution + 1)), start=1 + 0j)


@cache
def frames() -> np.ndarray:
    """Return each face's orthonormal basis: its first axis, that axis rotated 90 degrees anticlockwise, its normal."""
    lat, lon, azimuth = np.array(_FACES).T
    normal = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    east = np.stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)], axis=1)
    first_axis = (
        np.cross(normal, east) * np.cos(azimuth)[:, None]
        + east * np.sin(azimuth)[:, None]
    )
    return np.stack([first_axis, np.cross(normal, first_axis), normal], axis=1)


def _face_to_xyz(face: int, position: complex) -> np.ndarray:
    return np.array([position.real, position.imag, FACE_HEIGHT]) @ frames()[face]


def _positions_by_face(face: int, position: complex) -> dict[int, complex]:
    """Return the local position of an edge point or vertex on every face that shares it."""
    coords = frames() @ _face_to_xyz(face, position)
    return {
        other: complex(x, y)
        for other, (x, y, height) in enumerate(coords)
        if math.isclose(height, FACE_HEIGHT)
    }


def _direction(position: complex) -> int:
    return round(cmath.phase(position) * 3 / math.pi) % 6


@cache
def base_cells() -> list[tuple[int, complex]]:
    """Return the home face and local position of each base cell, in H3 order (north to south)."""
    cells = [(face, 2 + 0j) for face in _VERTEX_HOME_FACES]
    for face in range(len(_FACES)):
        cells += [
            (face, 0j),
            *(
                (face, toward(direction))
                for direction in (0, 2, 4, *_OWNED_EDGES[face // 5])
            ),
        ]
    return sorted(
        cells,
        key=lambda cell: -_face_to_xyz(*cell)[2] / np.linalg.norm(_face_to_xyz(*cell)),
    )


def _faces_around_vertex(home_face: int) -> list[tuple[int, complex]]:
    """Return the five faces around a pentagon, anticlockwise from its home face, with its position on each."""
    faces = [(home_face, 2 + 0j)]
    while len(faces) < 5:
        face, vertex = faces[-1]
        (next_face,) = _positions_by_face(face, vertex * toward(-1) / 2).keys() - {face}
        faces.append((next_face, _positions_by_face(face, vertex)[next_face]))
    return faces


@cache
def sightings() -> dict[tuple[int, int, int], tuple[int, list[int]]]:
    """Build a lookup from face-local axial coordinates (face, q, r) to (base cell number, rotations). The rotations
    convert face directions to base cell directions and are indexed by the direction of the leading non-zero digit.
    """
    lookup = {}

    def add_entry(
        face: int, position: complex, base_cell: int, rotations: list[int]
    ) -> None:
        lookup[face, *map(round, to_axial(position))] = base_cell, [
            rotation % 6 for rotation in rotations
        ]

    for base_cell, (home_face, position) in enumerate(base_cells()):
        if position == 2:
            for face_offset, (face, vertex) in enumerate(
                _faces_around_vertex(home_face)
            ):
                sectors = [
                    face_offset + (direction - _direction(-vertex) + 2) % 6 - 2
                    for direction in range(6)
                ]
                add_entry(
                    face,
                    vertex,
                    base_cell,
                    [_PENTAGON_DIRECTIONS[s % 5] - d for d, s in enumerate(sectors)],
                )
            continue
        add_entry(home_face, position, base_cell, [0] * 6)
        for edge in map(toward, (1, 3, 5)):
            # Descendant cells extend slightly into the adjacent face, so unfold the home face into that face's plane.
            ((face, shared_edge),) = (
                kv
                for kv in _positions_by_face(home_face, edge).items()
                if kv[0] != home_face
            )
            unfold_rotation = -shared_edge / edge
            if abs(position - edge) < 1.5:
                add_entry(
                    face,
                    shared_edge + (position - edge) * unfold_rotation,
                    base_cell,
                    [-_direction(unfold_rotation)] * 6,
                )
    return lookup


@cache
def anchors() -> dict[tuple[int, int], tuple[int, complex, int]]:
    """Build a lookup from (base cell, leading non-zero digit) to a face near those descendants, the base cell's
    position on that face, and the rotation count that converts base cell directions to face directions.
    """
    lookup = {}
    for base_cell, (home_face, position) in enumerate(base_cells()):
        lookup |= {
            (base_cell, digit): (home_face, position, 0) for digit in (0, *DIGITS)
        }
        if position == 2:
            for direction, (face, vertex) in zip(
                _PENTAGON_DIRECTIONS, _faces_around_vertex(home_face)
            ):
                lookup[base_cell, DIGITS[direction]] = (
                    face,
                    vertex,
                    (_direction(-vertex) - direction) % 6,
                )
    return lookup


def pentagon_rings(resolution: int) -> dict[int, list[list[float]]]:
    """Return the closed [longitude, latitude] ring of each of the twelve pentagons, keyed by base cell."""
    rings = {}
    for base_cell, (home_face, position) in enumerate(base_cells()):
        if position == 2:
            inset = 1 - cell_step(resolution) * toward(0.5) / math.sqrt(12)
            x, y, z = np.array(
                [
                    _face_to_xyz(face, v * inset)
                    for face, v in _faces_around_vertex(home_face)
                ]
            ).T
            vertices = np.degrees(
                [np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))]
            ).T.tolist()
            rings[base_cell] = [*vertices, vertices[0]]
    return rings
