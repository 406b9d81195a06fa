"""Queries about trips, flows between stations, and parking locations."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import flows, proximity, trips
from spokewise.plans import common_sql as sql
from spokewise.sources.datasets import read_stations, read_telemetry


def inferred_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer trips from each bike's consecutive positions."""
    return trips.inferred_trips(read_telemetry(spark, data_dir))


INFERRED_TRIPS_SQL = f"""
SELECT bike_id, min(prev_ts) AS start_ts, max(ts) AS end_ts, arg_min_null(prev_station, ts) AS start_station_id,
       arg_max_null(station_id, ts) AS end_station_id, count(*) AS steps, sum(step_m) AS distance_m,
       arg_min_null(prev_range, ts) - arg_max_null(range_m, ts) AS range_used_m
FROM (
    SELECT *, count(*) FILTER (moves IS NOT TRUE) OVER (PARTITION BY bike_id ORDER BY ts) AS trip
    FROM (SELECT *, step_m > 50 AND step_s <= 900 AND step_m / step_s * 3.6 <= 60 AS moves FROM ({sql.STEPS})))
WHERE moves GROUP BY bike_id, trip
"""


def bike_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reports, trips, distance and ride time per bike for each day it reported."""
    return trips.bike_daily_usage(
        read_telemetry(spark, data_dir), inferred_trips(spark, data_dir)
    )


BIKE_DAILY_USAGE_SQL = f"""
SELECT r.bike_id, {sql.date()} AS ts_date, count(*) AS reports, count(start_ts) AS trips,
       coalesce(sum(distance_m), 0) AS distance_m,
       coalesce(sum({sql.seconds("start_ts", "end_ts")}) / 60, 0) AS ride_minutes
FROM ({sql.REPORTS}) r LEFT JOIN ({INFERRED_TRIPS_SQL}) t ON t.bike_id = r.bike_id AND start_ts = ts
GROUP BY ALL
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect position changes too fast for a bike, which suggest GPS errors or transport by vehicle."""
    return trips.detect_position_jumps(read_telemetry(spark, data_dir))


POSITION_JUMPS_SQL = f"""
SELECT bike_id, prev_ts, ts, step_m AS distance_m, step_m / step_s * 3.6 AS speed_kmh
FROM ({sql.STEPS}) WHERE distance_m > 500 AND speed_kmh > 60
"""


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station origin-destination table."""
    return flows.station_flows(
        flows.detect_station_moves(read_telemetry(spark, data_dir))
    )


STATION_FLOWS_SQL = f"""
SELECT origin AS from_station_id, destination AS to_station_id, count(*) AS moves,
       count(DISTINCT bike_id) AS bikes, median({sql.seconds("left_ts", "ts")} / 60) AS median_minutes
FROM ({sql.MOVES}) GROUP BY ALL
"""


def station_turnover_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and departures per station and hour to show where surpluses and shortages develop."""
    return flows.station_turnover_hourly(
        flows.detect_station_moves(read_telemetry(spark, data_dir))
    )


STATION_TURNOVER_HOURLY_SQL = f"""
WITH moves AS ({sql.MOVES})
SELECT station_id, {sql.hour()} AS hour, count(*) FILTER (arrives) AS arrivals,
       count(*) FILTER (NOT arrives) AS departures, arrivals - departures AS net_bikes
FROM (SELECT destination AS station_id, ts, true AS arrives FROM moves
      UNION ALL SELECT origin, left_ts, false FROM moves)
GROUP BY 1, 2
"""


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas: the connected components of the graph of rides between them."""
    return flows.station_service_areas(read_telemetry(spark, data_dir))


STATION_SERVICE_AREAS_SQL = f"""
WITH used AS (SELECT DISTINCT station_id AS node FROM ({sql.REPORTS}) WHERE station_id <> ''),
links AS (
    SELECT least(origin, destination) AS a, greatest(origin, destination) AS b
    FROM ({sql.MOVES}) WHERE ts <= left_ts + INTERVAL 3 HOURS GROUP BY ALL HAVING count(*) >= 2)
SELECT node AS station_id, component AS area_id, size AS area_stations FROM ({sql.connected_components("used", "links")})
"""


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations with PageRank to estimate the long-run distribution of bikes."""
    return flows.compute_station_page_rank(
        flows.detect_station_moves(read_telemetry(spark, data_dir))
    )


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within 500 metres of each observation with a null station ID."""
    return proximity.nearest_station(
        read_telemetry(spark, data_dir), read_stations(spark, data_dir)
    )


NEAREST_STATION_SQL = f"""
WITH loose AS (SELECT * FROM telemetry WHERE station_id IS NULL),
nearest AS (
    SELECT record_id, s.station_id AS nearest_station_id,
           {sql.metres("t.lon", "t.lat", "s.lon", "s.lat")} AS distance_m
    FROM (SELECT * FROM loose WHERE {sql.VALID_POSITION}) t
    JOIN (SELECT * FROM stations WHERE {sql.VALID_POSITION}) s ON s.lat BETWEEN t.lat - 0.005 AND t.lat + 0.005
    WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance_m, s.station_id) = 1)
SELECT record_id, nearest_station_id, distance_m FROM loose LEFT JOIN nearest USING (record_id)
"""


def undocked_parking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequent overnight parking locations of undocked bikes to find candidate sites for new stations."""
    return proximity.undocked_parking_clusters(read_telemetry(spark, data_dir))


UNDOCKED_PARKING_CLUSTERS_SQL = f"""
WITH parked AS (
    SELECT *, record_id AS node
    FROM (SELECT * FROM ({sql.REPORTS}) QUALIFY ts = max(ts) OVER (PARTITION BY bike_id, {sql.date()}))
    WHERE station_id IS NULL AND {sql.VALID_POSITION}),
links AS (
    SELECT p.node AS a, o.node AS b FROM parked p JOIN parked o ON o.lat BETWEEN p.lat AND p.lat + 0.0003
    WHERE {sql.metres("p.lon", "p.lat", "o.lon", "o.lat")} <= 30)
SELECT component AS cluster_id, count(*) AS points, count(DISTINCT bike_id) AS bikes,
       avg(lon) AS lon, avg(lat) AS lat
FROM parked JOIN ({sql.connected_components("parked", "links")}) USING (node) GROUP BY ALL HAVING count(*) >= 5
"""
