"""Queries about the state of individual bikes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import bikes
from spokewise.plans import common_sql as sql
from spokewise.plans.clock import HISTORY_END
from spokewise.sources.datasets import read_telemetry


def latest_per_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each bike."""
    return bikes.get_latest_per_bike(read_telemetry(spark, data_dir))


LATEST_PER_BIKE_SQL = f"SELECT {sql.OBSERVATION} FROM ({sql.latest()})"


def ghost_bikes(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the latest observation of each bike that has not reported for more than six hours."""
    return bikes.ghost_bikes(latest_per_bike(spark, data_dir), as_of)


GHOST_BIKES_SQL = f"{LATEST_PER_BIKE_SQL} WHERE ts < {sql.AS_OF} - INTERVAL 6 HOURS"


def ghost_episodes(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return every past or ongoing reporting gap longer than six hours."""
    return bikes.ghost_episodes(read_telemetry(spark, data_dir), as_of)


GHOST_EPISODES_SQL = f"""
SELECT bike_id, ts AS last_ts, lead(ts) OVER (PARTITION BY bike_id ORDER BY ts) AS next_ts,
       {sql.seconds("ts", f"coalesce(next_ts, {sql.AS_OF})")} / 3600 AS silent_hours
FROM ({sql.REPORTS}) WHERE ts <= {sql.AS_OF} QUALIFY silent_hours > 6
"""


def idle_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bikes that kept reporting from the same location for more than six hours, up to their last report."""
    return bikes.idle_bikes(read_telemetry(spark, data_dir))


IDLE_BIKES_SQL = f"""
WITH located AS (SELECT * FROM ({sql.REPORTS}) WHERE {sql.VALID_POSITION}),
final AS ({sql.latest("located")}),
resting AS (
    SELECT l.bike_id, l.ts FROM located l JOIN final f USING (bike_id)
    QUALIFY max({sql.metres("l.lon", "l.lat", "f.lon", "f.lat")})
        OVER (PARTITION BY l.bike_id ORDER BY l.ts DESC) <= 50)
SELECT bike_id, idle_since, ts AS last_ts, {sql.seconds("idle_since", "ts")} / 3600 AS idle_hours,
       range_m, lon, lat, station_id
FROM final JOIN (SELECT bike_id, min(ts) AS idle_since FROM resting GROUP BY ALL) USING (bike_id)
WHERE idle_hours > 6
"""


def service_worklist(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the field crew worklist: ghost or low-range bikes with their last known position."""
    return bikes.service_worklist(read_telemetry(spark, data_dir), as_of)


SERVICE_WORKLIST_SQL = f"""
WITH located AS (SELECT * FROM telemetry WHERE {sql.VALID_POSITION}),
state AS (SELECT *, ts < {sql.AS_OF} - INTERVAL 6 HOURS AS silent, range_m < 2250 AS low FROM ({sql.latest()}))
SELECT s.bike_id, CASE WHEN silent AND low THEN 'both' WHEN silent THEN 'ghost' ELSE 'low_range' END AS reason,
       s.ts, s.range_m, s.station_id, l.lon, l.lat, l.ts AS located_ts
FROM state s LEFT JOIN ({sql.latest("located")}) l USING (bike_id)
WHERE s.bike_id IS NOT NULL AND (silent OR low)
"""
