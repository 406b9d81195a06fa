"""H3 cell IDs computed with native column expressions, without Python UDFs.

A position is projected onto the nearest face of an icosahedron and snapped to a hexagonal lattice.
Each resolution's lattice is seven times as dense as the previous one. An ID encodes a resolution 0
base cell followed by one digit per resolution, each selecting one of seven child cells.
"""

from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    conv,
    get,
    lit,
    pmod,
    rint,
    shiftleft,
    shiftright,
    struct,
    when,
)

from spokewise.functions import icosahedron
from spokewise.functions.expressions import array_literal, evaluate_once
from spokewise.functions.geo import to_cartesian, has_valid_coordinates
from spokewise.functions.hexgrid import nearest_centre
from spokewise.functions.icosahedron import BASE_CELL_SPACING, OMEGA
from spokewise.functions.text import ascii_lower
from spokewise.rules import H3_RESOLUTION

LATTICE_COLUMNS = ("_face", "_i", "_j")
MAX_RESOLUTION = 15

# The parent lattice's unit i vector in child lattice coordinates (i, j), for even and odd resolutions.
_PARENT_STEP = ((3, 1), (2, -1))
# The digit for an offset (i, j) is 4i + 2j modulo 7, so a 60-degree rotation multiplies a digit by 5.
_I_DIGIT, _J_DIGIT, _TURN = 4, 2, 5
_BASE_SPAN = range(-2, 3)
_CELL_MODE_BIT = 59
_RESOLUTION_BIT = 52
_DIGIT_BITS = 3


def with_h3_cell(positions: DataFrame, resolution: int = H3_RESOLUTION) -> DataFrame:
    """Add ``h3``, the ID of the cell containing ``lon`` and ``lat``, or null for invalid coordinates."""
    return lattice_coords_to_h3(with_lattice_coords(positions, resolution), resolution)


def with_lattice_coords(positions: DataFrame, resolution: int) -> DataFrame:
    """Add :data:`LATTICE_COLUMNS`: each position's face and its cell's coordinates in that face's lattice."""
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"an H3 resolution lies between 0 and {MAX_RESOLUTION}, not {resolution}"
        )
    faces, face = icosahedron.faces(), col("_face")
    axes = {
        f"_{name}": when(has_valid_coordinates(), value)
        for name, value in to_cartesian(radius=1.0).items()
    }
    dot_products = array(
        *(
            sum(col(name) * coord for name, coord in zip(axes, f.centre.tolist()))
            for f in faces
        )
    )
    with_face = (
        positions.withColumns(axes)
        .withColumn("_heights", dot_products)
        .withColumn("_height", array_max("_heights"))
        .withColumn("_face", array_position("_heights", col("_height")).cast("int") - 1)
    )

    complex_scale = np.prod(
        [
            a + b * OMEGA
            for a, b in (_PARENT_STEP[n % 2] for n in range(1, resolution + 1))
        ]
    )
    frames = np.array(
        [(f.x_axis + 1j * f.y_axis) * complex_scale / BASE_CELL_SPACING for f in faces]
    ).T
    plane_coords = {
        name: sum(
            col(axis) * array_literal(weights)[face]
            for axis, weights in zip(axes, basis)
        )
        / col("_height")
        for name, basis in (("_across", frames.real), ("_up", frames.imag))
    }
    q, r = nearest_centre(col("_across"), col("_up"))
    return with_face.withColumns(plane_coords).select(
        *positions.columns, face, (q + r).alias("_i"), r.alias("_j")
    )


def lattice_coords_to_h3(cells: DataFrame, resolution: int) -> DataFrame:
    """Replace :data:`LATTICE_COLUMNS` with the cell ID, ``h3``."""
    parent_steps = np.array(
        [_PARENT_STEP[level % 2] for level in range(resolution, 0, -1)], dtype=int
    ).reshape(-1, 2)
    leaf_cell = struct(
        col("_i").alias("i"),
        col("_j").alias("j"),
        array().cast("array<long>").alias("digits"),
    )
    root = col("_top")
    leading_digit = coalesce(get(array_remove(root["digits"], 0), 0), lit(0))
    face_lookup = array_literal(_build_base_cell_lookup())[col("_face")]
    base_cell = face_lookup[root["i"] - _BASE_SPAN.start][root["j"] - _BASE_SPAN.start][
        leading_digit
    ]

    base_id = col("_base")[0]
    rotation = col("_base")[1]
    bits = aggregate(
        root["digits"],
        base_id,
        lambda acc, digit: shiftleft(acc, _DIGIT_BITS) + digit * rotation % 7,
    )
    return (
        cells.withColumn(
            "_top", aggregate(array_literal(parent_steps), leaf_cell, _to_parent)
        )
        .withColumn("_base", base_cell)
        .select(
            *cells.drop(*LATTICE_COLUMNS).columns,
            evaluate_once(_encode_h3_id(bits, resolution)).alias("h3"),
        )
    )


def parent_cell(h3: Column | str, resolution: int) -> Column:
    """Return the ID of an H3 cell's parent at a coarser ``resolution``."""
    base_and_digits = (
        conv(h3, 16, 10).cast("long").bitwiseAND((1 << _RESOLUTION_BIT) - 1)
    )
    return _encode_h3_id(
        shiftright(base_and_digits, _DIGIT_BITS * (MAX_RESOLUTION - resolution)),
        resolution,
    )


def _to_parent(cell: Column, step: Column) -> Column:
    """Return a cell's parent in the next coarser lattice, with the child's digit prepended to ``digits``."""
    i = cell["i"]
    j = cell["j"]
    a = step[0]
    b = step[1]
    parent_i = rint(((a - b) * i + b * j) / 7).cast("long")
    parent_j = rint((a * j - b * i) / 7).cast("long")
    offset_i = i - a * parent_i + b * parent_j
    offset_j = j - b * parent_i - (a - b) * parent_j
    digits = array_prepend(
        cell["digits"], pmod(_I_DIGIT * offset_i + _J_DIGIT * offset_j, lit(7))
    )
    return struct(parent_i.alias("i"), parent_j.alias("j"), digits.alias("digits"))


def _encode_h3_id(base_and_digits: Column, resolution: int) -> Column:
    """Encode a bit-packed base cell number and digits as a hexadecimal H3 ID. Unused digit bits are set to 1."""
    unused_bits = _DIGIT_BITS * (MAX_RESOLUTION - resolution)
    fixed_bits = (
        1 << _CELL_MODE_BIT | resolution << _RESOLUTION_BIT | (1 << unused_bits) - 1
    )
    return ascii_lower(F.hex(shiftleft(base_and_digits, unused_bits) + fixed_bits))


@cache
def _build_base_cell_lookup() -> np.ndarray:
    """Map (face, i, j, leading digit) to the base cell number and the factor that rotates digits onto its axes."""
    faces = icosahedron.faces()
    lookup = np.zeros(
        (len(faces), len(_BASE_SPAN), len(_BASE_SPAN), 7, 2), dtype=np.int64
    )
    for (face_index, face), i, j in product(enumerate(faces), _BASE_SPAN, _BASE_SPAN):
        entry = lookup[face_index, i - _BASE_SPAN.start, j - _BASE_SPAN.start]
        entry[:, 0], rotations = icosahedron.base_cell(face, i, j)
        for direction, num_rotations in enumerate(rotations):
            entry[_I_DIGIT * _TURN**direction % 7, 1] = _TURN**num_rotations % 7
    return lookup
