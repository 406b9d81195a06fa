"""H3 icosahedron geometry: the 20 faces and 122 base cells, derived from the icosahedron's orientation.

Each face has a local plane with a hexagonal lattice, where point ``(i, j)`` is the complex number
``i + j * OMEGA``. The face's vertices lie two lattice steps from its centre, the first on the i axis.
"""

import cmath
import math
from dataclasses import dataclass
from functools import cache

import numpy as np

# The orientation that defines H3, in radians: the centre of face 0 and the bearing of its i axis.
FIRST_FACE_LAT = 0.803582649718989942
FIRST_FACE_LON = 1.248397419617396099
FIRST_FACE_BEARING = 5.619958268523939882

OMEGA = cmath.exp(2j * math.pi / 3)
# Lattice spacing at resolution 0, on a plane tangent to the unit sphere.
BASE_CELL_SPACING = (3 - math.sqrt(5)) / 2

_CORNERS = ((2, 0), (0, 2), (-2, -2))
# Base cells use the axes of their home face. A face is home to its four interior cells, plus some edge and
# vertex cells depending on its band of five (north to south). The first and last faces also own a polar cell.
_INNER_CELLS = ((0, 0), (1, 0), (0, 1), (-1, -1))
_BORDER_CELLS = (
    ((1, 1), (-1, 0)),
    ((0, -1), (2, 0)),
    ((1, 1), (2, 0)),
    ((-1, 0), (0, -1)),
)
_POLAR_FACES = (0, 19)
# Directions from a pentagon to its five adjacent faces, in 60-degree steps from the i axis,
# ordered counter-clockwise starting at its home face.
_PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)


@dataclass(frozen=True, eq=False)
class Face:
    """A face's centre and the axes of its plane, as unit vectors."""

    centre: np.ndarray
    x_axis: np.ndarray

    @property
    def y_axis(self) -> np.ndarray:
        """The x axis rotated 90 degrees counter-clockwise, viewed from outside the sphere."""
        return np.cross(self.centre, self.x_axis)

    def point(self, i: float, j: float) -> np.ndarray:
        """Return the unit vector through lattice point ``(i, j)``."""
        offset = BASE_CELL_SPACING * (i + j * OMEGA)
        return _normalize(
            self.centre + offset.real * self.x_axis + offset.imag * self.y_axis
        )


@cache
def faces() -> list[Face]:
    """Return the faces in H3 order: four bands of five, each ordered counter-clockwise around the top vertex."""
    lat = FIRST_FACE_LAT
    lon = FIRST_FACE_LON
    bearing = FIRST_FACE_BEARING
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0.0])
    first_face = Face(
        centre, math.cos(bearing) * np.cross(centre, east) + math.sin(bearing) * east
    )

    def reflect_across_edge(
        a: np.ndarray, b: np.ndarray, vertex: np.ndarray
    ) -> np.ndarray:
        normal = _normalize(np.cross(a, b))
        return vertex - 2 * (vertex @ normal) * normal

    top, *upper_ring = (first_face.point(*corner) for corner in _CORNERS)
    while len(upper_ring) < 7:
        upper_ring.append(reflect_across_edge(top, upper_ring[-1], upper_ring[-2]))
    lower_ring = [
        reflect_across_edge(upper_ring[n], upper_ring[n + 1], top) for n in range(6)
    ]
    triangles = [
        *((top, upper_ring[n], upper_ring[n + 1]) for n in range(5)),
        *((lower_ring[n], upper_ring[n], upper_ring[n + 1]) for n in range(5)),
        *((upper_ring[n + 1], lower_ring[n], lower_ring[n + 1]) for n in range(5)),
        *((-top, lower_ring[n], lower_ring[n + 1]) for n in range(5)),
    ]
    return [
        Face(_normalize(a + b + c), _normalize(2 * a - b - c)) for a, b, c in triangles
    ]


def base_cell(face: Face, i: int, j: int) -> tuple[int, list[int]]:
    """Return the base cell number at a lattice point and the rotations from the face's axes to the cell's.

    Rotations are counter-clockwise 60-degree steps, listed for each direction from the base cell's centre
    to a finer cell. They vary by direction only for pentagons, which lack one of the six directions.
    """
    home_positions, centres = _build_base_cells()
    cell_number = int((centres @ face.point(i, j)).argmax())
    (home_face, _), centre = home_positions[cell_number], centres[cell_number]
    if (i, j) not in _CORNERS:
        return (
            cell_number,
            [_rotation_steps(centre, home_face.x_axis, face.x_axis, 6)] * 6,
        )
    face_position = _rotation_steps(centre, home_face.centre, face.centre, 5)
    inward_direction = 3 + 2 * _CORNERS.index((i, j))
    face_offsets = [
        (direction - inward_direction + 3) % 6 - 3 for direction in range(6)
    ]
    return cell_number, [
        (_PENTAGON_DIRECTIONS[(face_position + offset) % 5] - direction) % 6
        for direction, offset in enumerate(face_offsets)
    ]


@cache
def _build_base_cells() -> tuple[list[tuple[Face, tuple[int, int]]], np.ndarray]:
    """Return each base cell's (home face, lattice point) and centre. Cells are numbered from north to south."""
    home_positions = [
        (face, cell)
        for n, face in enumerate(faces())
        for cell in (*_INNER_CELLS, *_BORDER_CELLS[n // 5])
    ]
    home_positions += [(faces()[n], _CORNERS[0]) for n in _POLAR_FACES]
    home_positions.sort(key=lambda position: -position[0].point(*position[1])[2])
    return home_positions, np.array(
        [face.point(*cell) for face, cell in home_positions]
    )


def _rotation_steps(
    axis: np.ndarray, start: np.ndarray, end: np.ndarray, n_steps: int
) -> int:
    """Return the counter-clockwise angle about ``axis`` between two vectors, in steps of ``360 / n_steps`` degrees."""
    angle = math.atan2(
        axis @ np.cross(start, end), start @ end - (start @ axis) * (end @ axis)
    )
    return round(angle / math.tau * n_steps) % n_steps


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)
