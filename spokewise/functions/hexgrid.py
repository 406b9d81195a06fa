"""A planar hexagonal grid centred on a city, with axial cell coordinates ``q`` and ``r``."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, rint, when

from spokewise.functions.geo import has_valid_coordinates

# Metres per degree of longitude at the equator, and per degree of latitude.
METRES_PER_LON = 111_320
METRES_PER_LAT = 110_574
# Axial (q, r) offsets from a cell to its six neighbours.
NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, -1), (-1, 0), (0, -1), (-1, 1))


@dataclass(frozen=True)
class HexGrid:
    """Pointy-topped hexagons on a plane around the origin; the default size approximates H3 resolution 9."""

    origin_lon: float = -6.2603
    origin_lat: float = 53.3498
    side_m: float = 200.786

    def locate(self) -> dict[str, Column]:
        """Return ``q`` and ``r`` of the cell containing ``lon`` and ``lat``; null for invalid coordinates."""
        x = (col("lon") - self.origin_lon) * (
            METRES_PER_LON * math.cos(math.radians(self.origin_lat))
        )
        y = (col("lat") - self.origin_lat) * METRES_PER_LAT
        spacing = self.side_m * math.sqrt(3)
        q, r = nearest_centre(x / spacing, y / spacing)
        return {
            "q": when(has_valid_coordinates(), q),
            "r": when(has_valid_coordinates(), r),
        }


CITY_GRID = HexGrid()


def nearest_centre(x: Column, y: Column) -> tuple[Column, Column]:
    """Return ``q`` and ``r`` of the cell centre ``(q + r / 2, r * sqrt(3) / 2)`` nearest to ``(x, y)``.

    Even-row and odd-row centres form two rectangular lattices, offset by half a step.
    The nearest centre is the closer of the nearest points in each lattice.
    """
    scaled_y = y / math.sqrt(3)
    in_even_row = F.abs(x - rint(x)) + 3 * F.abs(scaled_y - rint(scaled_y)) <= 1
    q = when(in_even_row, rint(x) - rint(scaled_y)).otherwise(
        floor(x) - floor(scaled_y)
    )
    r = when(in_even_row, 2 * rint(scaled_y)).otherwise(2 * floor(scaled_y) + 1)
    return q.cast("long"), r.cast("long")


def cell_id(q_offset: int = 0, r_offset: int = 0) -> Column:
    """Build a cell id such as ``-3_12`` from the ``q`` and ``r`` columns plus optional offsets."""
    return concat(
        (col("q") + q_offset).cast("string"),
        lit("_"),
        (col("r") + r_offset).cast("string"),
    )
