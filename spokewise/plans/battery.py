"""Queries about batteries."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import battery, trips
from spokewise.plans import common_sql as sql
from spokewise.plans.movement import INFERRED_TRIPS_SQL
from spokewise.schemas import OBSERVATION_COLUMNS
from spokewise.sources.datasets import read_telemetry


def range_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every drop in a bike's range between consecutive observations."""
    drops = battery.range_drops(
        read_telemetry(spark, data_dir), carry=["lon", "lat", "station_id"]
    )
    return drops.select(
        "record_id",
        *OBSERVATION_COLUMNS,
        "prev_range",
        "prev_ts",
        "d_m",
        "d_h",
        "decay_pct_h",
    )


RANGE_DROPS_SQL = f"""
SELECT record_id, {sql.OBSERVATION}, prev_range, prev_ts, d_m, d_h, decay_pct_h FROM ({sql.drops()})
"""


def decay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean percentage of full range lost per drop, grouped by hour."""
    return battery.decay_hourly(battery.range_drops(read_telemetry(spark, data_dir)))


DECAY_HOURLY_SQL = f"""
SELECT {sql.hour()} AS hour, avg(decay_pct_h) AS avg_decay_pct_h FROM ({sql.drops()}) GROUP BY ALL
"""


def decay_hourly_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean loss rate of drops (percentage of full range per elapsed hour), grouped by hour."""
    return battery.decay_hourly(
        battery.range_drops(read_telemetry(spark, data_dir)), per_hour=True
    )


DECAY_HOURLY_NORMALIZED_SQL = f"""
SELECT {sql.hour()} AS hour, avg(decay_pct_h / d_h) AS avg_decay_pct_h FROM ({sql.drops()}) GROUP BY ALL
"""


def decay_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's total range loss and loss rate, for comparing batteries."""
    return battery.decay_by_bike(battery.range_drops(read_telemetry(spark, data_dir)))


DECAY_BY_BIKE_SQL = f"""
SELECT bike_id, count(*) AS drops, sum(-d_m)::BIGINT AS lost_m, sum(d_h) AS hours,
       sum(decay_pct_h) / sum(d_h) AS pct_per_hour, max(-d_m) AS worst_drop_m
FROM ({sql.drops()}) WHERE bike_id IS NOT NULL GROUP BY ALL
"""


def low_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations with less than 5% of full range remaining."""
    return battery.low_range_alerts(read_telemetry(spark, data_dir))


LOW_RANGE_ALERTS_SQL = f"SELECT {sql.OBSERVATION} FROM telemetry WHERE range_m < 2250"


def low_range_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive low-range reports, with the time until the bike was recharged."""
    return battery.low_range_episodes(read_telemetry(spark, data_dir))


LOW_RANGE_EPISODES_SQL = f"""
SELECT bike_id, min(ts) AS start_ts, count(*) AS reports, min(range_m) AS min_range_m,
       arg_max_null(next_ts, ts) AS recovered_ts,
       {sql.seconds("start_ts", "recovered_ts")} / 3600 AS hours_to_recover
FROM (
    SELECT *, lead(ts) OVER w AS next_ts, count(*) FILTER (range_m >= 2250) OVER w AS episode
    FROM ({sql.REPORTS}) WHERE range_m IS NOT NULL WINDOW w AS (PARTITION BY bike_id ORDER BY ts))
WHERE range_m < 2250 GROUP BY bike_id, episode
"""


def discharge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's discharge cycles between charges or battery swaps."""
    return battery.discharge_cycles(read_telemetry(spark, data_dir))


DISCHARGE_CYCLES_SQL = f"""
WITH rises AS (
    SELECT *, range_m - lag(range_m) OVER (PARTITION BY bike_id ORDER BY ts) AS rise
    FROM ({sql.REPORTS}) WHERE range_m BETWEEN 0 AND 45000)
SELECT bike_id, cycle_no, min(ts) AS start_ts, max(ts) AS end_ts, arg_min(range_m, ts) AS start_range_m,
       arg_max(range_m, ts) AS end_range_m, count(*) AS reports,
       cycle_no = max(cycle_no) OVER (PARTITION BY bike_id) AS is_open
FROM (SELECT *, 1 + count(*) FILTER (rise >= 4500) OVER (PARTITION BY bike_id ORDER BY ts) AS cycle_no FROM rises)
GROUP BY bike_id, cycle_no
"""


def charges_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count charges and battery swaps per day and station, including how many were too late or too early."""
    return battery.charges_daily(read_telemetry(spark, data_dir))


CHARGES_DAILY_SQL = f"""
SELECT {sql.date()} AS ts_date, station_id, count(*) AS charges, count(*) FILTER (earlier < 2250) AS too_late,
       count(*) FILTER (earlier >= 22500) AS too_early, sum(range_m - earlier)::BIGINT AS gained_m
FROM (SELECT *, lag(range_m) OVER (PARTITION BY bike_id ORDER BY ts) AS earlier
      FROM ({sql.REPORTS}) WHERE range_m BETWEEN 0 AND 45000)
WHERE range_m - earlier >= 4500 GROUP BY ALL
"""


def battery_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's range consumption per metre ridden, flagging outliers far above the fleet median."""
    return battery.battery_outliers(
        trips.inferred_trips(read_telemetry(spark, data_dir))
    )


BATTERY_OUTLIERS_SQL = f"""
WITH bikes AS (
    SELECT bike_id, count(*) AS trips, median(range_used_m / distance_m) AS use_per_m
    FROM ({INFERRED_TRIPS_SQL}) WHERE range_used_m BETWEEN 1 AND 45000 GROUP BY ALL HAVING count(*) >= 3)
SELECT bike_id, trips, use_per_m, 0.6745e0 * deviation / nullif(median(abs(deviation)) OVER (), 0) AS score,
       coalesce(score > 3.5, false) AS is_outlier
FROM (SELECT *, use_per_m - median(use_per_m) OVER () AS deviation FROM bikes)
"""
