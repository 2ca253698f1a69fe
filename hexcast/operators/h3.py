"""Standard H3 cell ids and boundaries, for joining results to external datasets keyed by H3.

Both are native column expressions over a few constant arrays. No H3 library is needed, and no row leaves the JVM.
An id encodes the resolution, one of 122 base cells, and a 3-bit digit per resolution that selects one of 7 children.
See `hexcast.functions.icosahedron` for the definitions of faces, positions on a face, and directions.
"""

import json
import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asin,
    atan2,
    coalesce,
    col,
    degrees,
    expr,
    from_json,
    get,
    lit,
    shiftleft,
    shiftright,
    sqrt,
)

from hexcast.functions import icosahedron
from hexcast.functions.geodesy import unit_vector
from hexcast.functions.hexgrid import MAX_RESOLUTION, validate_resolution, round_axial
from hexcast.functions.icosahedron import (
    BASE_CELLS,
    DIGITS,
    FACE_HEIGHT,
    FOLD_ANGLE,
    to_axial,
    cell_step,
    toward,
)
from hexcast.operators.projection import add_codegen_barrier

# Bit layout of an id, most significant first: cell mode, resolution, base cell, then the digits.
_CELL_MODE_BIT = 1 << 59
_RESOLUTION_SHIFT = 52
_BASE_CELL_SHIFT = 45

_XYZ = ("_x", "_y", "_z")
_LEVELS_PER_STEP = 5

# Axial coordinate range of the base cells reachable from a face.
_AXIAL_LOOKUP_RANGE = range(-2, 3)

# Midpoints of a face's edges.
_EDGES = [toward(direction) for direction in (1, 3, 5)]

# A 3D point is a weighted sum of six vectors: the face's centre, its two axes, and for each edge the
# displacement of the plane beyond that edge when it is folded onto the adjacent face.
_VECTORS = ("_centre", "_eastward", "_northward", "_fold_0", "_fold_1", "_fold_2")
_ANCHOR_COLUMNS = (
    "_east",
    "_north",
    "_side",
    *(vector + axis for vector in _VECTORS for axis in _XYZ),
)


def assign_cells(
    df: DataFrame, *, lat: str, lon: str, into: str, resolution: int
) -> DataFrame:
    """Add the id of the H3 cell that contains each row's position.

    The position is projected onto the nearest face and rounded to a cell, then the hierarchy is traversed up to a
    base cell. The digits are the parent-to-child directions along that path, rotated into the base cell's orientation.
    """
    axial_df = _project_to_nearest_face(df, lat, lon, validate_resolution(resolution))
    for level in range(resolution, 0, -1):
        axial_df = (
            axial_df if level % _LEVELS_PER_STEP else add_codegen_barrier(axial_df)
        ).withColumns(_to_parent(level))
    return add_codegen_barrier(
        _with_cell_id(add_codegen_barrier(axial_df), into, resolution).select(
            *df.drop(into).columns, into
        )
    )


def outline_cells(df: DataFrame, cell_col: str, resolution: int) -> DataFrame:
    """Add `boundary` to cells of one resolution: a closed, counterclockwise ring of [longitude, latitude] vertices.

    The digits are decoded from the base cell down to the cell's centre on a nearby face, and the vertices are offset
    from it. At odd resolutions H3 adds a vertex where a cell edge crosses between faces; those vertices are omitted.
    """
    centres_df = _with_centre(df, cell_col, validate_resolution(resolution))
    vertices = [
        _vertex_lon_lat(cell_step(resolution) * toward(direction + 0.5) / math.sqrt(3))
        for direction in range(6)
    ]
    rings = icosahedron.pentagon_rings(resolution)
    pentagon_ring = _look_up(
        [rings.get(base_cell) for base_cell in range(BASE_CELLS)],
        "array<array<double>>",
        "_base_cell",
    )
    is_pentagon = (col("_first_digit") == 0) & col("_base_cell").isin(*rings)
    # Avoid `when`, which would prevent common subexpression elimination across the vertices.
    boundary = get(
        array(array(*vertices, vertices[0]), pentagon_ring), is_pentagon.cast("int")
    )
    return centres_df.select(*df.columns, boundary.alias("boundary"))


def _digit_shift(level: int) -> int:
    return 3 * (MAX_RESOLUTION - level)


def _look_up(values: Sequence, element_type: str, index_expr: str) -> Column:
    """Index into a constant array. Encoding it as JSON keeps it a single plan node regardless of its length."""
    return get(
        from_json(lit(json.dumps(values)), f"array<{element_type}>"),
        expr(f"int({index_expr})"),
    )


def _weighted_sum(weights: Sequence[float], columns: Sequence[str]) -> str:
    return " + ".join(
        f"{float(weight)!r}D * {column}"
        for weight, column in zip(weights, columns, strict=True)
    )


def _project_to_nearest_face(
    df: DataFrame, lat: str, lon: str, resolution: int
) -> DataFrame:
    """Add the `_face` that a position projects onto, and its cell's axial coordinates `_q` and `_r` on that face."""
    frames = icosahedron.frames()
    face_df = add_codegen_barrier(
        df.withColumns(dict(zip(_XYZ, unit_vector(lat=lat, lon=lon))))
    )
    face_df = face_df.withColumn(
        "_heights",
        array(*(expr(_weighted_sum(centre, _XYZ)) for centre in frames[:, 2])),
    )
    max_height = array_max("_heights")
    face_df = face_df.withColumns(
        {"_height": max_height, "_face": array_position("_heights", max_height) - 1}
    )

    # Per-face coefficients of x, y and z for each axial coordinate, in cell units at this resolution.
    planes = to_axial(
        (frames[:, 0] + 1j * frames[:, 1]) * FACE_HEIGHT / cell_step(resolution)
    )
    axial_coords = [
        sum(
            _look_up(coeffs.tolist(), "double", "_face") * col(axis)
            for coeffs, axis in zip(plane.T, _XYZ)
        )
        / col("_height")
        for plane in planes
    ]
    face_df = add_codegen_barrier(
        face_df.select(
            *df.columns,
            "_face",
            axial_coords[0].alias("_q"),
            axial_coords[1].alias("_r"),
        )
    )
    return face_df.withColumns(
        dict(zip(("_q", "_r"), round_axial(col("_q"), col("_r"))))
    )


def _to_parent(level: int) -> dict[str, Column]:
    """Return columns for the parent's `_q` and `_r` and the parent-to-child direction (null for the centre child).

    A child's coordinates are integers in units of 1/7 of a parent cell. The remainder modulo 7 identifies the child.
    """
    child_offsets = [
        [
            round(coord)
            for coord in to_axial(7 * toward(step) / icosahedron.refinement(level))
        ]
        for step in range(6)
    ]
    q, r = (
        f"(_q * {q_coeff} + _r * {r_coeff})"
        for q_coeff, r_coeff in zip(*child_offsets[:2])
    )
    step_by_remainder = {
        q_offset % 7: step for step, (q_offset, _) in enumerate(child_offsets)
    }
    return {
        f"_step_{level}": _look_up(
            [step_by_remainder.get(remainder) for remainder in range(7)],
            "int",
            f"pmod({q}, 7)",
        ),
        "_q": expr(f"floor({q} / 7 + 0.5D)"),
        "_r": expr(f"floor({r} / 7 + 0.5D)"),
    }


def _with_cell_id(df: DataFrame, into: str, resolution: int) -> DataFrame:
    """Add the id encoded from the base cell at `_face`, `_q` and `_r`, and the child direction at each level."""
    levels = range(1, resolution + 1)
    face_coords = product(
        range(len(icosahedron.frames())), _AXIAL_LOOKUP_RANGE, _AXIAL_LOOKUP_RANGE
    )
    base_cells, rotations = zip(
        *(
            icosahedron.sightings().get(lookup_key, (None, None))
            for lookup_key in face_coords
        )
    )
    lookup_key = f"(_face * {len(_AXIAL_LOOKUP_RANGE)} + _q - {_AXIAL_LOOKUP_RANGE.start}) * {len(_AXIAL_LOOKUP_RANGE)} + _r - {_AXIAL_LOOKUP_RANGE.start}"
    first_step = coalesce(*(f"_step_{level}" for level in levels), lit(0))
    rotations_df = df.withColumn(
        "_turns", get(_look_up(rotations, "array<int>", lookup_key), first_step)
    )

    unused_digits = (1 << _digit_shift(resolution)) - 1
    cell_id = shiftleft(_look_up(base_cells, "bigint", lookup_key), _BASE_CELL_SHIFT)
    cell_id += _CELL_MODE_BIT | resolution << _RESOLUTION_SHIFT | unused_digits
    for level in levels:
        digit = _look_up(DIGITS * 2, "bigint", f"_step_{level} + _turns")
        cell_id += shiftleft(coalesce(digit, lit(0)), _digit_shift(level))
    return rotations_df.withColumn(into, cell_id)


def _with_centre(df: DataFrame, cell_col: str, resolution: int) -> DataFrame:
    """Add `_base_cell`, `_first_digit` and the `_ANCHOR_COLUMNS`, with `_east` and `_north` at the cell centre."""
    digits = {
        level: f"shiftright(`{cell_col}`, {_digit_shift(level)}) & 7"
        for level in range(1, resolution + 1)
    }
    fields = {
        "_base_cell": shiftright(cell_col, _BASE_CELL_SHIFT).bitwiseAND(127),
        "_first_digit": coalesce(
            *(expr(f"nullif({digit}, 0)") for digit in digits.values()), lit(0)
        ),
    }
    decoded_df = add_codegen_barrier(df.withColumns(fields))
    decoded_df = decoded_df.withColumn(
        "_anchor",
        _look_up(
            _build_anchor_table(), "array<double>", "_base_cell * 7 + _first_digit"
        ),
    )

    # Non-nullable columns need far less generated code.
    anchor_cols = {
        name: expr(f"coalesce(get(_anchor, {i}), 0D)")
        for i, name in enumerate(_ANCHOR_COLUMNS)
    }
    east = anchor_cols.pop("_east")
    north = anchor_cols.pop("_north")
    for level, digit in digits.items():
        offsets = np.array(
            [
                0,
                *(
                    cell_step(level) * toward(DIGITS.index(value))
                    for value in range(1, 7)
                ),
            ]
        )
        east += coalesce(_look_up(offsets.real.tolist(), "double", digit), lit(0.0))
        north += coalesce(_look_up(offsets.imag.tolist(), "double", digit), lit(0.0))
    return add_codegen_barrier(
        decoded_df.withColumns({"_east": east, "_north": north})
    ).withColumns(anchor_cols)


def _build_anchor_table() -> list[list[float]]:
    """Build the lookup table of `_ANCHOR_COLUMNS`, indexed by base cell and first digit.

    Each row describes a nearby face in the base cell's orientation: the base cell's position on the face, a sign
    (-1 if the rotated edges lie opposite to `_EDGES`, otherwise 1), and the face's `_VECTORS`.
    """
    table = []
    for _, (face, position, rotations) in sorted(icosahedron.anchors().items()):
        x_axis, y_axis, centre = icosahedron.frames()[face]
        axes, rotated, sign = (
            (x_axis + 1j * y_axis) / toward(rotations),
            position / toward(rotations),
            (-1.0) ** rotations,
        )
        edge_normals = [(axes / edge).real * sign for edge in _EDGES]
        folds = [
            normal * (math.cos(FOLD_ANGLE) - 1) - centre * math.sin(FOLD_ANGLE)
            for normal in edge_normals
        ]
        table.append(
            [
                rotated.real,
                rotated.imag,
                sign,
                *np.ravel([centre * FACE_HEIGHT, axes.real, axes.imag, *folds]),
            ]
        )
    return table


def _vertex_lon_lat(offset: complex) -> Column:
    """Return the [longitude, latitude] of the point at `offset` from the cell centre (`_east`, `_north`)."""
    position = f"(_east + {offset.real!r}D)", f"(_north + {offset.imag!r}D)"
    overages = [
        f"greatest(({_weighted_sum((edge.real, edge.imag), position)}) * _side - 1, 0D)"
        for edge in _EDGES
    ]
    weights = dict(zip(_VECTORS, ("1", *position, *overages)))
    x, y, z = (
        expr(
            " + ".join(
                f"{weight} * {vector}{axis}" for vector, weight in weights.items()
            )
        )
        for axis in _XYZ
    )
    return array(degrees(atan2(y, x)), degrees(asin(z / sqrt(x * x + y * y + z * z))))
