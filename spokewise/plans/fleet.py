"""Queries that summarize the whole fleet."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import battery, fleet
from spokewise.plans import common_sql as sql
from spokewise.sources.datasets import read_telemetry


def fleet_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs for fleet size, docking, low batteries and decay."""
    telemetry = read_telemetry(spark, data_dir)
    return fleet.fleet_kpis_daily(telemetry, battery.range_drops(telemetry))


FLEET_KPIS_DAILY_SQL = f"""
SELECT {sql.date()} AS ts_date, count(*) AS observations, count(DISTINCT bike_id) AS bikes,
       count(DISTINCT bike_id) FILTER (range_m < 2250) AS low_range_bikes, count(DISTINCT station_id) AS stations,
       100 * count(station_id) / count(*) AS docked_pct, count(decay_pct_h) AS drops,
       avg(decay_pct_h) AS avg_decay_pct_h
FROM telemetry LEFT JOIN (SELECT record_id, decay_pct_h FROM ({sql.drops()})) USING (record_id)
WHERE ts IS NOT NULL GROUP BY ALL
"""


def distinct_bikes_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct bike counts per station and day, per station, per day and overall."""
    return fleet.distinct_bikes_rollup(read_telemetry(spark, data_dir))


def range_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of remaining range for each hour."""
    return fleet.range_quantiles_hourly(read_telemetry(spark, data_dir))


def heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: bikes and stations that each account for at least 2% of history rows."""
    return fleet.heavy_reporters(read_telemetry(spark, data_dir))


HEAVY_REPORTERS_SQL = """
SELECT kind, id, count(*) AS observations
FROM (SELECT unnest(['bike', 'station']) AS kind, unnest([bike_id, station_id]) AS id FROM telemetry)
WHERE id IS NOT NULL GROUP BY ALL HAVING 50 * count(*) >= (SELECT count(*) FROM telemetry)
"""
