"""Queries about stations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.times import DAY, HOUR
from spokewise.operators import bikes, rebalancing, station_history, stations
from spokewise.plans import common_sql as sql
from spokewise.plans.clock import HISTORY_END, HISTORY_START
from spokewise.sources.datasets import read_snapshots, read_stations, read_telemetry


def station_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of observations per station."""
    return stations.station_crowding(read_telemetry(spark, data_dir))


STATION_CROWDING_SQL = (
    "SELECT station_id, count(*) AS bikes FROM telemetry GROUP BY ALL"
)


def crowding_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's occupancy per poll as a percentage of its capacity."""
    crowding = stations.crowding_by_poll(read_snapshots(spark, data_dir))
    return stations.with_pct_full(crowding, read_stations(spark, data_dir))


CROWDING_PCT_SQL = """
SELECT feed_id, snapshot_ts, station_id, bikes, capacity, 100 * bikes / capacity AS pct_full
FROM (SELECT feed_id, snapshot_ts, f.properties.station_id AS station_id, count(*) AS bikes
      FROM (SELECT feed_id, snapshot_ts, unnest(features) AS f FROM (SELECT DISTINCT * FROM snapshots))
      GROUP BY ALL)
LEFT JOIN (SELECT station_id, max(capacity) AS capacity FROM stations WHERE capacity > 0 GROUP BY ALL)
USING (station_id)
"""


def station_churn(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute churn per station as distinct bikes in the last 24 hours divided by its total observation count."""
    return stations.station_churn(read_telemetry(spark, data_dir), as_of)


STATION_CHURN_SQL = sql.churn()


def station_churn_current(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute churn per station as distinct bikes in the last 24 hours divided by its current bike count."""
    telemetry = read_telemetry(spark, data_dir)
    latest_per_bike = bikes.get_latest_rows(
        telemetry.select("bike_id", "ts", "record_id", "station_id")
    )
    return stations.churn_against(
        telemetry, stations.station_crowding(latest_per_bike), as_of
    )


STATION_CHURN_CURRENT_SQL = f"""
SELECT station_id, distinct_bikes_24h, events_24h, standing AS current_bikes,
       distinct_bikes_24h / standing AS churn_rate
FROM ({sql.churn()})
LEFT JOIN (SELECT station_id, count(*) AS standing FROM ({sql.latest()}) GROUP BY ALL) USING (station_id)
"""


def station_churn_rolling(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = HISTORY_START + DAY,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Compute exact rolling 24-hour station churn as of each hour."""
    return station_history.station_churn_rolling(
        read_telemetry(spark, data_dir), first_hour, as_of
    )


STATION_CHURN_ROLLING_SQL = f"""
SELECT as_of, station_id,
       count(DISTINCT bike_id) FILTER (ts >= as_of - INTERVAL 24 HOURS) AS distinct_bikes_24h,
       count(*) FILTER (ts >= as_of - INTERVAL 24 HOURS) AS events_24h,
       nullif(count(station_id), 0) AS current_bikes, distinct_bikes_24h / current_bikes AS churn_rate
FROM generate_series({sql.timestamp_literal(HISTORY_START + DAY)}, {sql.AS_OF}, INTERVAL 1 HOUR) hours(as_of)
JOIN telemetry ON ts < as_of GROUP BY 1, 2 HAVING events_24h > 0
"""


def station_occupancy_hourly(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = HISTORY_START + HOUR,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Count total, low-range and ghost (non-reporting) bikes per station as of each hour."""
    return station_history.station_occupancy_hourly(
        read_telemetry(spark, data_dir), first_hour, as_of
    )


STATION_OCCUPANCY_HOURLY_SQL = f"""
SELECT hour, station_id, count(*) AS bikes, count(*) FILTER (range_m < 2250) AS low_range_bikes,
       count(*) FILTER (ts < hour - INTERVAL 6 HOURS) AS ghost_bikes
FROM (SELECT bike_id,
             unnest(generate_series({sql.timestamp_literal(HISTORY_START + HOUR)}, {sql.AS_OF}, INTERVAL 1 HOUR)) AS hour
      FROM (SELECT DISTINCT bike_id FROM telemetry)) grid
ASOF JOIN ({sql.REPORTS}) r ON r.bike_id = grid.bike_id AND hour >= ts
GROUP BY ALL
"""


def station_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each bike's reports into station stays and compute their dwell times."""
    return stations.station_stays(read_telemetry(spark, data_dir))


STATION_STAYS_SQL = f"""
SELECT bike_id, station_id, min(ts) AS arrived_ts, max(ts) AS last_ts, arg_max_null(next_ts, ts) AS left_ts,
       count(*) AS reports, {sql.seconds("arrived_ts", "last_ts")} / 60 AS minutes
FROM (
    SELECT *, lead(ts) OVER w AS next_ts,
           row_number() OVER w - row_number() OVER (PARTITION BY bike_id, station_id ORDER BY ts) AS stay
    FROM ({sql.REPORTS}) WINDOW w AS (PARTITION BY bike_id ORDER BY ts))
WHERE station_id <> '' GROUP BY bike_id, station_id, stay
"""


def station_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes to carry from each overfull station to stations with free places within 2 km, nearest first."""
    latest_per_bike = bikes.get_latest_per_bike(read_telemetry(spark, data_dir))
    return rebalancing.plan_moves(
        rebalancing.compute_station_balances(
            latest_per_bike, read_stations(spark, data_dir)
        )
    )
