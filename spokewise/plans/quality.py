"""Queries that detect data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.jobs import upkeep
from spokewise.operators import quality
from spokewise.plans import common_sql as sql
from spokewise.sources.datasets import read_stations, read_telemetry
from spokewise.workspace import new_folder


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid observations and return them with failure reasons; write valid rows to a clean table."""
    output_dir = new_folder(spark, "checked")
    telemetry = read_telemetry(spark, data_dir)
    quarantine = upkeep.quarantine_observations(
        telemetry, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )
    return quarantine.select("record_id", "bike_id", "ts", "reasons")


OBSERVATION_QUARANTINE_SQL = f"""
SELECT record_id, bike_id, ts, concat_ws(',',
    CASE WHEN bike_id IS NULL OR trim(bike_id, ' ') = '' THEN 'no_bike' END,
    CASE WHEN ts IS NULL THEN 'no_time' END,
    CASE WHEN ts > snapshot_ts THEN 'future_time' END,
    CASE WHEN range_m IS NULL OR range_m < 0 OR range_m > 45000 THEN 'bad_range' END,
    CASE WHEN ({sql.VALID_POSITION}) IS NOT TRUE THEN 'bad_position' END) AS reasons
FROM telemetry WHERE reasons <> ''
"""


def report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of delays from report time to first poll, to help choose a streaming watermark."""
    return quality.report_delay_distribution(read_telemetry(spark, data_dir))


REPORT_DELAYS_SQL = f"""
WITH delays AS (
    SELECT min({sql.seconds("ts", "snapshot_ts")}) AS delay_s
    FROM telemetry WHERE bike_id IS NOT NULL AND ts <= snapshot_ts GROUP BY bike_id, ts)
SELECT *, 100 * sum(reports) OVER (ORDER BY within_minutes NULLS LAST) / sum(reports) OVER () AS covered_pct
FROM (SELECT list_min([m FOR m IN [2, 10, 30, 60, 120, 360, 1440, 4320] IF delay_s <= 60 * m]) AS within_minutes,
             count(*) AS reports
      FROM delays GROUP BY 1)
"""


def bike_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bike IDs that differ from another only in case or padding, and therefore split a bike's history."""
    return quality.find_bike_id_variants(read_telemetry(spark, data_dir))


BIKE_ID_VARIANTS_SQL = """
SELECT bike_id,
       first(bike_id) OVER (
           PARTITION BY translate(trim(bike_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ORDER BY count(*) DESC, bike_id) AS usual_id,
       count(*) AS observations
FROM telemetry WHERE bike_id IS NOT NULL GROUP BY bike_id QUALIFY bike_id <> usual_id
"""


def station_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues in the manually maintained station list, with station locations estimated from telemetry."""
    estimated_locations = quality.estimate_station_locations(
        read_telemetry(spark, data_dir)
    )
    return quality.audit_station_list(
        estimated_locations, read_stations(spark, data_dir)
    )


STATION_LIST_AUDIT_SQL = f"""
WITH used AS (SELECT station_id, count(*) AS rows FROM telemetry WHERE station_id <> '' GROUP BY ALL),
sites AS (
    SELECT station_id, floor(lon / 0.001e0) AS x, floor(lat / 0.001e0) AS y, avg(lon) AS site_lon, avg(lat) AS site_lat
    FROM telemetry WHERE station_id <> '' AND {sql.VALID_POSITION} GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, x DESC, y DESC) = 1),
listed AS (
    SELECT station_id, count(*) AS entries, count(*) FILTER (capacity > 0) AS sized,
           count(*) FILTER ({sql.VALID_POSITION}) AS placed,
           min(CASE WHEN {sql.VALID_POSITION} THEN {sql.metres("lon", "lat", "site_lon", "site_lat")} END) AS offset_m
    FROM (SELECT DISTINCT * FROM stations) LEFT JOIN sites USING (station_id) GROUP BY ALL)
SELECT station_id, coalesce(rows, 0) AS observations, site_lon AS lon, site_lat AS lat, offset_m, concat_ws(',',
    CASE WHEN entries IS NULL THEN 'unlisted' END, CASE WHEN rows IS NULL THEN 'unused' END,
    CASE WHEN entries > 1 THEN 'conflicting' END, CASE WHEN sized = 0 THEN 'no_capacity' END,
    CASE WHEN placed = 0 THEN 'no_position' END, CASE WHEN offset_m > 100 THEN 'misplaced' END) AS problems
FROM used LEFT JOIN sites USING (station_id) FULL JOIN listed USING (station_id) WHERE problems <> ''
"""
