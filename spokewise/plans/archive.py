"""Queries on the second installation's raw zone, which may have corrupt files, and the history loaded from it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spokewise.jobs import repair
from spokewise.jobs.dashboard import read_all_tabs
from spokewise.jobs.fleet_dashboard import run_fleet_dashboard
from spokewise.jobs.packing import BundleStore
from spokewise.operators.serving import FleetProfile
from spokewise.plans import common_sql as sql
from spokewise.plans.clock import ARCHIVE_END
from spokewise.schemas import OBSERVATION_COLUMNS, PLACE_IN_ZONE, POLL
from spokewise.sources import raw_zone
from spokewise.sources.datasets import (
    read_archive_history,
    read_stations,
    unpack_archive,
)
from spokewise.sources.history import History
from spokewise.sources.serving_store import ServingStore
from spokewise.workspace import new_folder

_EXPECTED = sql.file_rows(files=sql.ARCHIVE_FILES)
_READABLE = f"SELECT * FROM ({sql.ARCHIVE_FILES}) WHERE status IN ('ok', 'no_features')"
_MATCH = f"object_key, feature_pos, {sql.OBSERVATION}"


def fleet_dashboard_run(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_END
) -> DataFrame:
    """Build the six fleet dashboard tabs from the latest readable file of each feed."""
    output_dir = new_folder(spark, "dashboard")
    profile = FleetProfile(stations=read_stations(spark, data_dir))
    run_fleet_dashboard(
        spark, unpack_archive(spark, data_dir), output_dir, as_of, profile
    )
    return read_all_tabs(ServingStore.configured(spark, output_dir))


FLEET_TABS_WITHOUT_MAP_SQL = f"""
WITH pool AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY object_key, feature_pos) AS record_id FROM ({_EXPECTED})
    WHERE object_key IN (SELECT arg_max(object_key, snapshot_ts) FROM ({_READABLE}) GROUP BY feed_id)),
fullness AS (
    SELECT station_id, 100 * bikes / capacity AS pct FROM (SELECT station_id, count(*) AS bikes FROM pool GROUP BY 1)
    LEFT JOIN (SELECT station_id, max(capacity) AS capacity FROM stations WHERE capacity > 0 GROUP BY 1)
    USING (station_id))
SELECT 'decay' AS tab, NULL::BIGINT AS pos, NULL::VARCHAR AS item, {sql.hour()} AS ts, avg(decay_pct_h) AS value
FROM ({sql.drops("pool")}) GROUP BY 4
UNION ALL SELECT 'alerts', row_number() OVER (ORDER BY ts DESC NULLS LAST, record_id), bike_id, ts, range_m
FROM pool WHERE range_m < 2250
UNION ALL SELECT 'ghosts', row_number() OVER (ORDER BY ts DESC, bike_id NULLS LAST), bike_id, ts, range_m
FROM ({sql.latest("pool")}) WHERE ts < {sql.timestamp_literal(ARCHIVE_END)} - INTERVAL 6 HOURS
UNION ALL SELECT 'crowding', row_number() OVER (ORDER BY pct DESC NULLS LAST, station_id NULLS LAST) AS n,
    station_id, NULL, pct
FROM fullness QUALIFY n <= 15
UNION ALL SELECT 'churn', row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, station_id NULLS LAST) AS n,
    station_id, NULL, 100 * churn_rate
FROM ({sql.churn("pool", sql.timestamp_literal(ARCHIVE_END))}) QUALIFY n <= 15
"""


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile history against each raw file, returning a status and the missing and surplus row counts."""
    files = raw_zone.read_files(spark, unpack_archive(spark, data_dir))
    return repair.reconcile(files, read_archive_history(spark, data_dir))


HISTORY_RECONCILIATION_SQL = f"""
WITH expected AS MATERIALIZED (SELECT {_MATCH} FROM ({_EXPECTED})), stored AS (SELECT {_MATCH} FROM archive_history),
tallied AS (
    SELECT object_key, 'listed' AS kind FROM archive_files
    UNION ALL SELECT object_key, 'readable' FROM ({_READABLE})
    UNION ALL SELECT object_key, 'file' FROM expected
    UNION ALL SELECT object_key, 'stored' FROM stored
    UNION ALL SELECT object_key, 'missing' FROM (FROM expected EXCEPT ALL FROM stored)
    UNION ALL SELECT object_key, 'surplus' FROM (FROM stored EXCEPT ALL FROM expected))
SELECT object_key,
       CASE WHEN NOT bool_or(kind = 'listed') THEN 'absent' WHEN NOT bool_or(kind = 'readable') THEN 'unreadable'
            WHEN bool_or(kind IN ('missing', 'surplus')) THEN 'differs' ELSE 'ok' END AS status,
       CASE WHEN bool_or(kind = 'readable') THEN count(*) FILTER (kind = 'file') END AS file_rows,
       count(*) FILTER (kind = 'stored') AS stored_rows,
       CASE WHEN bool_or(kind = 'readable') THEN count(*) FILTER (kind = 'missing') END AS missing_rows,
       CASE WHEN bool_or(kind = 'readable') THEN count(*) FILTER (kind = 'surplus') END AS surplus_rows
FROM tallied GROUP BY object_key
"""


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the history from its raw zone and return every row with its repair action."""
    history = History(spark, new_folder(spark, "history"))
    history.append(read_archive_history(spark, data_dir), "archive")
    report = repair.repair_history(unpack_archive(spark, data_dir), history)
    unverified = report.filter(col("status").isin(*repair.UNVERIFIED_STATUSES)).select(
        "object_key", "status"
    )
    action = when(col("load_id") == repair.REPAIR_LOAD, "inserted").when(
        col("status").isNull(), "kept"
    )
    audit_cols = (
        action.otherwise("unverified").alias("action"),
        col("record_id").alias("old_record_id"),
    )
    history_with_status = history.read().join(unverified, "object_key", "left")
    return history_with_status.select(
        *PLACE_IN_ZONE, *POLL, *OBSERVATION_COLUMNS, *audit_cols
    )


HISTORY_REPAIR_SQL = f"""
WITH both_sides AS (
    SELECT *, false AS expected FROM archive_history
    UNION ALL BY NAME SELECT * REPLACE (CASE WHEN snapshot_ts IS NOT NULL THEN feed_id END AS feed_id), true AS expected
    FROM ({_EXPECTED}))
SELECT object_key, feature_pos, feed_id, snapshot_ts, {sql.OBSERVATION},
       CASE WHEN expected THEN 'inserted' WHEN object_key IN (SELECT object_key FROM ({_READABLE})) THEN 'kept'
            ELSE 'unverified' END AS action,
       record_id AS old_record_id
FROM both_sides
QUALIFY action = 'unverified' OR bool_or(expected) OVER (PARTITION BY {_MATCH})
    AND row_number() OVER (PARTITION BY {_MATCH} ORDER BY record_id NULLS LAST) = 1
"""


def raw_zone_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the raw zone into daily bundles and return each file's status and read-back body size and checksum."""
    return BundleStore(spark, new_folder(spark, "bundles")).pack(
        unpack_archive(spark, data_dir)
    )


RAW_ZONE_PACKING_SQL = f"""
SELECT object_key, CASE WHEN snapshot_ts IS NULL THEN 'bad_key' WHEN packed THEN 'packed' ELSE 'damaged' END AS status,
       CASE WHEN packed THEN feed_id || strftime(snapshot_ts AT TIME ZONE 'UTC', '/%Y/%m/%d') END AS bundle,
       CASE WHEN packed THEN octet_length(bytes) END AS body_bytes,
       CASE WHEN packed THEN sha256(bytes) END AS body_sha256
FROM (SELECT *, snapshot_ts IS NOT NULL AND bytes IS NOT NULL AS packed FROM ({sql.ARCHIVE_FILES}))
"""
