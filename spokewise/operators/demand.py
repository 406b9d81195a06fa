"""Spatial demand aggregations: observation and bike counts per hexagonal cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    when,
)

from spokewise.functions.geo import has_valid_coordinates
from spokewise.functions.hexgrid import CITY_GRID, NEIGHBOUR_OFFSETS, HexGrid, cell_id
from spokewise.functions.times import hour_start
from spokewise.operators import h3_cells
from spokewise.operators.graph import label_components
from spokewise.operators.timeline import is_report
from spokewise.rules import H3_RESOLUTION, TOP_K
from spokewise.workspace import materialize


def demand_by_cell(
    observations: DataFrame, grid: HexGrid = CITY_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Count observations per ``cell``. Rows without a valid position are grouped under a null cell."""
    counts = observations.withColumns(grid.locate()).groupBy(*by, "q", "r").count()
    return counts.select(*by, cell_id().alias("cell"), "count")


def demand_by_h3_cell(
    observations: DataFrame, resolution: int = H3_RESOLUTION, by: Sequence[str] = ()
) -> DataFrame:
    """Count observations per ``h3`` cell id. Rows without a valid position are grouped under a null cell.

    Rows are pre-aggregated by lattice coordinates, so ids are computed per cell rather than per row. A cell
    that spans two faces of the grid has two sets of coordinates, which the second aggregation merges.
    """
    counts = (
        h3_cells.with_lattice_coords(observations, resolution)
        .groupBy(*by, *h3_cells.LATTICE_COLUMNS)
        .count()
    )
    return (
        h3_cells.lattice_coords_to_h3(counts, resolution)
        .groupBy(*by, "h3")
        .agg(F.sum("count").alias("count"))
    )


def roll_up_demand(
    h3_demand: DataFrame, resolutions: Sequence[int] = range(5, H3_RESOLUTION + 1)
) -> DataFrame:
    """Roll up :func:`demand_by_h3_cell` counts to each ``resolution``, for use as map zoom levels.

    No resolution may be finer than that of the input. The null cell cannot be rendered and is dropped.
    """
    parents = array(
        *(h3_cells.parent_cell("h3", resolution) for resolution in resolutions)
    )
    levels = explode(map_from_arrays(lit(list(resolutions)), parents)).alias(
        "resolution", "h3"
    )
    exploded = h3_demand.filter(col("h3").isNotNull()).select("count", levels)
    return exploded.groupBy("resolution", "h3").agg(F.sum("count").alias("count"))


def demand_smoothed(observations: DataFrame, grid: HexGrid = CITY_GRID) -> DataFrame:
    """Return each cell's observation count and the mean count over the cell and its six neighbours."""
    offsets = [(0, 0), *NEIGHBOUR_OFFSETS]
    contributions = (
        _with_grid_cell(observations, grid)
        .groupBy("q", "r")
        .count()
        .select(
            "count",
            posexplode(array(*(cell_id(*offset) for offset in offsets))).alias(
                "step", "cell"
            ),
        )
    )
    return contributions.groupBy("cell").agg(
        F.sum(when(col("step") == 0, col("count")).otherwise(0)).alias("observations"),
        (F.sum("count") / len(offsets)).alias("smoothed"),
    )


def demand_hotspots_hourly(
    observations: DataFrame, k: int = TOP_K, grid: HexGrid = CITY_GRID
) -> DataFrame:
    """Return the top ``k`` cells per hour by distinct bikes, so frequent reporting cannot skew the ranking."""
    cells = (
        _with_grid_cell(observations.filter(is_report()), grid)
        .groupBy(hour_start("ts").alias("hour"), "q", "r")
        .agg(count_distinct("bike_id").alias("bikes"), count("*").alias("observations"))
        .withColumn("cell", cell_id())
    )
    rank = row_number().over(Window.partitionBy("hour").orderBy(desc("bikes"), "cell"))
    return cells.select(
        "hour", rank.alias("pos"), "cell", "bikes", "observations"
    ).filter(col("pos") <= k)


def demand_hotspot_regions(
    observations: DataFrame, min_bikes: int = 10, grid: HexGrid = CITY_GRID
) -> DataFrame:
    """Group cells with at least ``min_bikes`` distinct bikes into connected components, labelled by minimum cell id."""
    hotspots = materialize(
        _with_grid_cell(observations, grid)
        .groupBy("q", "r")
        .agg(count_distinct("bike_id").alias("bikes"))
        .filter(col("bikes") >= min_bikes)
        .withColumn("node", cell_id())
    )
    forward_neighbours = [
        cell_id(*offset) for offset in NEIGHBOUR_OFFSETS if offset > (0, 0)
    ]
    edges = hotspots.select(
        col("node").alias("a"), explode(array(*forward_neighbours)).alias("b")
    )
    edges = edges.join(hotspots.select(col("node").alias("b")), "b", "left_semi")
    return label_components(hotspots, edges).select(
        col("node").alias("cell"),
        "bikes",
        col("component").alias("region_id"),
        col("component_size").alias("region_cells"),
    )


def _with_grid_cell(observations: DataFrame, grid: HexGrid) -> DataFrame:
    return observations.filter(has_valid_coordinates()).withColumns(grid.locate())
