"""Queries about the raw zone and its source feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from spokewise.functions.times import MINUTE
from spokewise.jobs import raw_files
from spokewise.operators import feeds
from spokewise.operators.flatten import PRETTY_PRINTED_STATUSES
from spokewise.plans import common_sql as sql
from spokewise.plans.clock import RAW_FILES_END, SNAPSHOTS_END
from spokewise.schemas import OBSERVATION_COLUMNS
from spokewise.sources import raw_zone
from spokewise.sources.datasets import (
    read_raw_files,
    read_snapshots,
    ensure_parallelism,
    unpack_raw_zone,
)
from spokewise.sources.history import History
from spokewise.streaming.control import split_by_arrival_time
from spokewise.streaming.ingest import ingest_new_files
from spokewise.workspace import new_folder

BACKFILL_START = SNAPSHOTS_END + 30 * MINUTE
BACKFILL_END = RAW_FILES_END - 30 * MINUTE


def raw_zone_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flattened observations from gzipped raw zone files, tolerating malformed files and values."""
    return raw_files.load_observations(
        spark, unpack_raw_zone(spark, data_dir), new_folder(spark, "silver")
    )


RAW_ZONE_TO_SILVER_SQL = (
    f"SELECT object_key, feature_pos, {sql.OBSERVATION} FROM ({sql.file_rows()})"
)


def multiline_file_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover observations from pretty-printed JSON files, which the loader skips by default."""
    root = unpack_raw_zone(spark, data_dir)
    return raw_files.load_observations(
        spark, root, new_folder(spark, "recovered"), PRETTY_PRINTED_STATUSES
    )


MULTILINE_FILE_RECOVERY_SQL = f"""
SELECT object_key, feature_pos, {sql.OBSERVATION} FROM ({sql.file_rows("multi_line")})
"""


def raw_zone_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files in arrival batches, stopping the stream after each, and summarize the history per file."""
    root = new_folder(spark, "raw-zone")
    history = History(spark, new_folder(spark, "history"))
    for batch in split_by_arrival_time(read_raw_files(spark, data_dir), "stored_at"):
        raw_zone.write_files(ensure_parallelism(batch), root)
        ingest_new_files(root, history)
    grouped_by_file = history.read().groupBy("object_key")
    return grouped_by_file.agg(
        count("*").alias("observations"),
        count_distinct("bike_id").alias("bikes"),
        F.max("ts").alias("newest_ts"),
    )


RAW_ZONE_INCREMENTAL_INGEST_SQL = f"""
SELECT object_key, count(*) AS observations, count(DISTINCT bike_id) AS bikes, max(ts) AS newest_ts
FROM ({sql.file_rows()}) GROUP BY ALL
"""


def raw_zone_range_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
) -> DataFrame:
    """Backfill an empty history table from a raw zone time range (one hour by default) and return its rows."""
    history = History(spark, new_folder(spark, "history"))
    raw_files.backfill(unpack_raw_zone(spark, data_dir), history, start, end)
    return history.read().select(
        "feed_id", "snapshot_ts", "feature_pos", *OBSERVATION_COLUMNS
    )


RAW_ZONE_RANGE_BACKFILL_SQL = f"""
SELECT feed_id, snapshot_ts, feature_pos, {sql.OBSERVATION} FROM ({sql.file_rows()})
WHERE snapshot_ts >= {sql.timestamp_literal(BACKFILL_START)} AND snapshot_ts < {sql.timestamp_literal(BACKFILL_END)}
"""


def raw_zone_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the snapshots in a raw zone, then read back and summarize the files."""
    root = new_folder(spark, "raw-zone")
    raw_files.land_snapshots(read_snapshots(spark, data_dir), root)
    return raw_files.summarize_raw_files(spark, root)


RAW_ZONE_LANDING_SQL = """
SELECT feed_id || strftime(snapshot_ts AT TIME ZONE 'UTC', '/raw/%Y/%m/%d/%H/%M.json.gz') AS object_key,
       coalesce(len(s.features), 0) AS features,
       coalesce(list_count([f.properties.station_id FOR f IN s.features]), 0) AS docked,
       list_sum([f.properties.current_range_meters FOR f IN s.features])::BIGINT AS range_sum_m
FROM snapshots s QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY snapshot_ts DESC) = 1
"""


def raw_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw file and quarantine those the loader cannot read."""
    return raw_files.validate_files(
        ensure_parallelism(read_raw_files(spark, data_dir)),
        new_folder(spark, "quarantine"),
    )


RAW_FILE_VALIDATION_SQL = f"""
SELECT object_key, status, len(feature_list) AS features, strlen(body) AS body_bytes FROM ({sql.FILES})
"""


def feed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's reliability with counts of total, unreadable, empty and late files."""
    return feeds.feed_scorecard(ensure_parallelism(read_raw_files(spark, data_dir)))


FEED_SCORECARD_SQL = f"""
SELECT feed_id, count(*) AS files, count(*) FILTER (status IN ('blank', 'malformed', 'multi_line')) AS unreadable,
       count(*) FILTER (status = 'no_features') AS empty,
       count(*) FILTER (stored_at > snapshot_ts + INTERVAL 2 MINUTES) AS late,
       max({sql.seconds("snapshot_ts", "stored_at")}) AS worst_delay_s,
       coalesce(sum(len(feature_list)) FILTER (status = 'ok'), 0)::BIGINT AS observations
FROM ({sql.FILES}) GROUP BY ALL
"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's properties with their first and last occurrence, including those the loader ignores."""
    return feeds.feed_schema_drift(ensure_parallelism(read_raw_files(spark, data_dir)))


FEED_SCHEMA_DRIFT_SQL = f"""
WITH features AS (SELECT feed_id, object_key, unnest(feature_list) -> '$.properties' AS p FROM ({sql.FILES}))
SELECT feed_id, e.key AS property, count(*) AS features, count(*) FILTER (e.type = 'NULL') AS null_values,
       count(DISTINCT object_key) AS files, min(object_key) AS first_key, max(object_key) AS last_key,
       e.key IN ('bike_id', 'last_updated_dt', 'current_range_meters', 'station_id') AS loaded
FROM features, LATERAL json_each(p) e WHERE json_type(p) = 'OBJECT' GROUP BY 1, 2
"""


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the two-minute polling schedule where no file landed in the raw zone."""
    return feeds.poll_gaps(read_raw_files(spark, data_dir))


POLL_GAPS_SQL = f"""
SELECT *, len([minute FOR minute IN range(epoch(last_poll)::BIGINT // 60 + 1, epoch(next_poll)::BIGINT // 60)
               IF minute % 2 = 0]) AS missed
FROM (SELECT feed_id, lag(snapshot_ts) OVER (PARTITION BY feed_id ORDER BY snapshot_ts) AS last_poll,
             snapshot_ts AS next_poll
      FROM ({sql.FILES}) WHERE snapshot_ts IS NOT NULL)
WHERE missed > 0
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each poll against the previous one to count added, removed and updated bikes and flag stale feeds."""
    return feeds.snapshot_changes(read_snapshots(spark, data_dir))


SNAPSHOT_CHANGES_SQL = """
WITH polls AS (
    SELECT *, row_number() OVER w AS poll, lag(features) OVER w AS before
    FROM (SELECT DISTINCT * FROM snapshots) WINDOW w AS (PARTITION BY feed_id ORDER BY snapshot_ts)),
listed AS (
    SELECT feed_id, poll, f.properties.bike_id AS bike_id, list_distinct(list(f.properties.last_updated_dt)) AS times
    FROM (SELECT feed_id, poll, unnest(features) AS f FROM polls) WHERE bike_id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT * FROM listed
    FULL JOIN (SELECT feed_id, poll + 1 AS poll, bike_id, times AS old FROM listed) USING (feed_id, poll, bike_id))
SELECT feed_id, snapshot_ts, count(times) AS bikes,
       CASE WHEN poll > 1 THEN count(times) FILTER (old IS NULL) END AS appeared,
       CASE WHEN poll > 1 THEN count(old) FILTER (times IS NULL) END AS vanished,
       CASE WHEN poll > 1 THEN count(*) FILTER (NOT list_has_all(old, times)) END AS refreshed,
       CASE WHEN poll > 1 THEN bool_and(coalesce(len(features) > 0 AND features IS NOT DISTINCT FROM before, false))
       END AS frozen
FROM polls LEFT JOIN compared USING (feed_id, poll) GROUP BY feed_id, snapshot_ts, poll
"""
