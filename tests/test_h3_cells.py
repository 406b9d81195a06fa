"""Validate H3 cell IDs against known reference values and grid invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, degrees, greatest

from spokewise.functions.geo import to_cartesian
from spokewise.operators.demand import demand_by_h3_cell, roll_up_demand
from spokewise.operators.h3_cells import with_h3_cell
from tests.builders import rows, table
from tests.compare import assert_same_rows, physical_plan

POSITIONS = "lat double, lon double"
PENTAGONS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


@pytest.fixture(scope="module")
def globe(spark):
    """Return points distributed evenly over the sphere along a Fibonacci spiral."""
    num_points, index = 400_000, col("id")
    lon = index * 180 * (3 - 5**0.5) % 360 - 180
    lat = degrees(asin((2 * index + 1) / num_points - 1))
    return spark.range(num_points).select(lon.alias("lon"), lat.alias("lat"))


@pytest.mark.parametrize(
    ("lat", "lon", "resolution", "cell"),
    [
        (90.0, 0.0, 0, "8001fffffffffff"),
        (20.0, 123.0, 2, "824b9ffffffffff"),
        (37.3615593, -122.0553238, 7, "87283472bffffff"),
        (52.516262, 13.377704, 8, "881f1d4887fffff"),
        (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
        (0.0, 0.0, 9, "89754e64993ffff"),
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (55.71290588, 37.79506683, 15, "8f11aa6a38826f6"),
    ],
)
def test_well_known_cells(spark, lat, lon, resolution, cell):
    assert rows(
        with_h3_cell(table(spark, [(lat, lon)], POSITIONS), resolution), "h3"
    ) == [cell]


@pytest.mark.parametrize("resolution", [0, 1, 2, 3])
def test_cells_cover_globe_with_valid_ids_and_bounded_extent(globe, resolution):
    axis_extents = (
        F.max(axis) - F.min(axis) for axis in to_cartesian(radius=1.0).values()
    )
    extent_by_cell = dict(
        rows(with_h3_cell(globe, resolution).groupBy("h3").agg(greatest(*axis_extents)))
    )
    assert len(extent_by_cell) == 2 + 120 * 7**resolution
    assert max(extent_by_cell.values()) < 0.45 / 7 ** (resolution / 2)
    for cell in extent_by_cell:
        base_cell = int(cell, 16) >> 45 & 127
        digits = f"{int(cell, 16):o}"[-15:]
        assert digits.count("7") == 15 - resolution
        assert not (base_cell in PENTAGONS and digits.lstrip("0").startswith("1"))


def test_demand_has_one_row_per_cell_and_one_for_invalid_positions(spark, globe):
    invalid_df = table(
        spark, [(None, 1.0), (float("nan"), 1.0), (91.0, 181.0)], POSITIONS
    )
    positions_df = globe.unionByName(invalid_df)
    demand_df = demand_by_h3_cell(positions_df, resolution=1)
    assert_same_rows(demand_df, with_h3_cell(positions_df, 1).groupBy("h3").count())
    assert rows(demand_df)[0] == (None, 3)


def test_rollup_sums_counts_into_parent_cells(spark):
    children = [
        ("8928308280fffff", 2),
        ("8928308280bffff", 3),
        ("89283082877ffff", 7),
        (None, 11),
    ]
    rollup_df = roll_up_demand(
        table(spark, children, "h3 string, count bigint"), resolutions=[0, 5, 8]
    )
    assert rows(rollup_df) == [
        (0, "8029fffffffffff", 12),
        (5, "85283083fffffff", 12),
        (8, "8828308281fffff", 5),
        (8, "8828308287fffff", 7),
    ]


def test_filter_on_cell_id_does_not_duplicate_h3_expression(globe):
    filtered_df = demand_by_h3_cell(globe).filter(col("h3").isNotNull())
    assert physical_plan(filtered_df).count("hex(") == 1


def test_cell_ids_match_h3_package(spark):
    h3 = pytest.importorskip("h3")
    positions = (
        np.random.default_rng(1).uniform([-90, -180], [90, 180], (20_000, 2)).tolist()
    )
    for lat, lon, cell in rows(with_h3_cell(table(spark, positions, POSITIONS), 9)):
        assert cell == h3.latlng_to_cell(lat, lon, 9)
