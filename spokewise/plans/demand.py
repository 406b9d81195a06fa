"""Queries for the demand map."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import demand
from spokewise.plans import common_sql as sql
from spokewise.sources.datasets import read_telemetry


def demand_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per hex cell of the city grid."""
    return demand.demand_by_cell(read_telemetry(spark, data_dir))


DEMAND_BY_CELL_SQL = (
    f"SELECT cell, count(*) AS count FROM ({sql.with_cells()}) GROUP BY ALL"
)


def demand_by_h3_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per H3 cell at resolution 9, keyed by the cell IDs that map layers use."""
    return demand.demand_by_h3_cell(read_telemetry(spark, data_dir))


def demand_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per H3 cell at resolutions 5 to 9, for map zoom levels from region to street."""
    return demand.roll_up_demand(demand_by_h3_cell(spark, data_dir))


def demand_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average demand over each hex cell and its six neighbours."""
    return demand.demand_smoothed(read_telemetry(spark, data_dir))


DEMAND_SMOOTHED_SQL = f"""
SELECT (q + i) || '_' || (r + j) AS cell, count(*) FILTER (i = 0 AND j = 0) AS observations,
       count(*) / 7 AS smoothed
FROM (SELECT q, r, unnest([0, 1, -1, 0, 0, 1, -1]) AS i, unnest([0, 0, 0, 1, -1, -1, 1]) AS j
      FROM ({sql.with_cells()}) WHERE cell IS NOT NULL)
GROUP BY 1
"""


def demand_hotspots_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 hex cells per hour by distinct bike count."""
    return demand.demand_hotspots_hourly(read_telemetry(spark, data_dir))


DEMAND_HOTSPOTS_HOURLY_SQL = f"""
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY bikes DESC, cell)::INTEGER AS pos,
       cell, bikes, observations
FROM (SELECT {sql.hour()} AS hour, cell, count(DISTINCT bike_id) AS bikes, count(*) AS observations
      FROM ({sql.with_cells()}) WHERE cell IS NOT NULL AND ts IS NOT NULL AND bike_id IS NOT NULL GROUP BY ALL)
QUALIFY pos <= 15
"""


def demand_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-demand hex cells into connected regions."""
    return demand.demand_hotspot_regions(read_telemetry(spark, data_dir))


DEMAND_HOTSPOT_REGIONS_SQL = f"""
WITH busy AS (
    SELECT cell AS node, q, r, count(DISTINCT bike_id) AS bikes
    FROM ({sql.with_cells()}) WHERE cell IS NOT NULL GROUP BY ALL HAVING bikes >= 10),
borders AS (
    SELECT c.node AS a, n.node AS b FROM busy c JOIN busy n
    ON n.q BETWEEN c.q - 1 AND c.q + 1 AND abs(n.r - c.r) <= 1 AND abs(n.q + n.r - c.q - c.r) <= 1)
SELECT node AS cell, bikes, component AS region_id, size AS region_cells
FROM busy JOIN ({sql.connected_components("busy", "borders")}) USING (node)
"""
