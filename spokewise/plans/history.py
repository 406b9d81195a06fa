"""Queries that load snapshots into the history table and maintain it."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if

from spokewise.functions.times import DAY, in_time_range, as_timestamp_column
from spokewise.jobs import upkeep
from spokewise.jobs.decay_repair import DecayLedger
from spokewise.jobs.history_sync import read_synced, sync_history
from spokewise.operators.flatten import flatten_snapshots
from spokewise.plans import common_sql as sql
from spokewise.plans.clock import BACKFILLED_DAY, LAST_DAY, RETENTION_CUTOFF
from spokewise.schemas import OBSERVATION_COLUMNS, POLL_ORDER, RECORD_ORDER
from spokewise.sources.datasets import read_snapshots, read_telemetry
from spokewise.sources.history import History
from spokewise.sources.serving_store import ServingStore
from spokewise.sources.stored import VersionedTable
from spokewise.workspace import new_folder


def silver_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each snapshot into one typed observation per listed bike."""
    return flatten_snapshots(read_snapshots(spark, data_dir)).select(
        *OBSERVATION_COLUMNS
    )


SILVER_EXPLODE_SQL = f"SELECT {sql.OBSERVATION} FROM ({sql.SNAPSHOT_ROWS})"


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the snapshots to the history table and return row and distinct bike counts per date."""
    history = History(spark, new_folder(spark, "history"))
    history.append(read_telemetry(spark, data_dir), "telemetry")
    history.append(flatten_snapshots(read_snapshots(spark, data_dir)), "snapshots")
    grouped_by_date = history.read().groupBy("ts_date")
    return grouped_by_date.agg(
        count_if(col("load_id") == "telemetry").alias("stored_before"),
        count_if(col("load_id") == "snapshots").alias("appended"),
        count_distinct("bike_id").alias("bikes"),
    )


HISTORY_APPEND_SQL = f"""
SELECT {sql.date()} AS ts_date, count(record_id) AS stored_before, count(feed_id) AS appended,
       count(DISTINCT bike_id) AS bikes
FROM (SELECT * FROM telemetry UNION ALL BY NAME {sql.SNAPSHOT_ROWS}) GROUP BY ALL
"""


def history_merge_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots into a history table deduplicated on (bike_id, ts) and return its rows."""
    reports, quarantine = (
        History(spark, new_folder(spark, name)) for name in ("reports", "set-aside")
    )
    upkeep.merge_reports(
        read_telemetry(spark, data_dir), reports, quarantine, RECORD_ORDER
    )
    upkeep.merge_reports(
        flatten_snapshots(read_snapshots(spark, data_dir)),
        reports,
        quarantine,
        POLL_ORDER,
    )
    return reports.read().select(
        *OBSERVATION_COLUMNS, "snapshot_ts", col("record_id").isNull().alias("inserted")
    )


HISTORY_MERGE_DEDUP_SQL = f"""
SELECT {sql.OBSERVATION}, snapshot_ts, record_id IS NULL AS inserted
FROM (SELECT * FROM telemetry UNION ALL BY NAME {sql.SNAPSHOT_ROWS}) WHERE bike_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bike_id, ts ORDER BY record_id NULLS LAST, snapshot_ts, feed_id, feature_pos) = 1
"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact duplicate observations into one row with first-seen and last-seen timestamps."""
    return upkeep.compact_history(
        read_telemetry(spark, data_dir), new_folder(spark, "compacted")
    ).drop("ts_date")


HISTORY_COMPACTION_SQL = f"""
SELECT {sql.OBSERVATION}, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS copies
FROM telemetry GROUP BY ALL
"""


def latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into the state table and return each bike's latest observation and upsert action."""
    state_table = VersionedTable(spark, new_folder(spark, "latest-state"))
    upkeep.upsert_latest_state(
        read_telemetry(spark, data_dir), state_table, RECORD_ORDER
    )
    upkeep.upsert_latest_state(
        flatten_snapshots(read_snapshots(spark, data_dir)), state_table, POLL_ORDER
    )
    return state_table.read()


LATEST_STATE_UPSERT_SQL = f"""
SELECT {sql.OBSERVATION},
       CASE WHEN record_id IS NOT NULL THEN 'kept'
            WHEN count(record_id) OVER (PARTITION BY bike_id) > 0 THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT * FROM telemetry UNION ALL BY NAME {sql.SNAPSHOT_ROWS}) WHERE bike_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bike_id
    ORDER BY ts DESC NULLS LAST, record_id DESC NULLS LAST, snapshot_ts DESC, feed_id DESC, feature_pos DESC) = 1
"""


def decay_late_repair(
    spark: SparkSession, data_dir: str, second_load: datetime = LAST_DAY
) -> DataFrame:
    """Compare stored hourly decay before and after a second load whose late-arriving reports correct earlier hours."""
    telemetry = read_telemetry(spark, data_dir)
    ledger = DecayLedger(spark, new_folder(spark, "decay"))
    ledger.load(
        telemetry.filter(col("snapshot_ts") < as_timestamp_column(second_load)),
        load_no=1,
    )
    ledger.load(
        telemetry.filter(col("snapshot_ts") >= as_timestamp_column(second_load)),
        load_no=2,
    )
    first_load_decay = ledger.read(load_no=1).toDF("hour", "drops_before", "avg_before")
    return first_load_decay.join(ledger.read(), "hour", "full").fillna(
        0, ["drops_before", "drops"]
    )


DECAY_LATE_REPAIR_SQL = f"""
WITH first_load AS (SELECT * FROM telemetry WHERE snapshot_ts < {sql.timestamp_literal(LAST_DAY)})
SELECT {sql.hour()} AS hour, count(earlier) AS drops_before, avg(earlier) AS avg_before,
       count(decay_pct_h) AS drops, avg(decay_pct_h) AS avg_decay_pct_h
FROM (SELECT ts, decay_pct_h AS earlier FROM ({sql.drops("first_load")})
      UNION ALL BY NAME SELECT ts, decay_pct_h FROM ({sql.drops()}))
GROUP BY ALL
"""


def history_store_sync(
    spark: SparkSession,
    data_dir: str,
    first_sync: datetime = LAST_DAY,
    backfilled_day: datetime = BACKFILLED_DAY,
) -> DataFrame:
    """Sync the history to the serving store three times and return the synced rows.

    The first sync omits the backfilled day and the latest polls; the other two receive all rows.
    """
    telemetry = read_telemetry(spark, data_dir)
    store = ServingStore.configured(spark, new_folder(spark, "store"))
    store = replace(store, format="json") if store.format == "parquet" else store
    poll_ts = col("snapshot_ts")
    in_first_sync = (poll_ts < as_timestamp_column(first_sync)) & ~in_time_range(
        poll_ts, backfilled_day, backfilled_day + DAY
    )
    for batch in (telemetry.filter(in_first_sync), telemetry, telemetry):
        sync_history(batch, store)
    return read_synced(store)


HISTORY_STORE_SYNC_SQL = f"""
SELECT record_id, {sql.OBSERVATION}, snapshot_ts,
       CASE WHEN snapshot_ts < {sql.timestamp_literal(LAST_DAY)} AND {sql.date("snapshot_ts")} <> DATE '{BACKFILLED_DAY.date()}'
            THEN 1 ELSE 2 END AS sync_no
FROM telemetry
"""


def history_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Apply the retention cutoff and return retained and expired row counts per date and station."""
    history = History(spark, new_folder(spark, "history"))
    history.append(read_telemetry(spark, data_dir), "telemetry")
    upkeep.expire_history(history, cutoff)
    return upkeep.retention_summary(history)


HISTORY_RETENTION_SQL = f"""
SELECT {sql.date()} AS ts_date, station_id, count(*) FILTER (NOT expires) AS kept_rows,
       count(*) FILTER (expires) AS expired_rows
FROM (SELECT *, greatest(ts, snapshot_ts) < {sql.timestamp_literal(RETENTION_CUTOFF)}
                AND record_id NOT IN (SELECT record_id FROM ({sql.latest()})) AS expires
      FROM telemetry)
GROUP BY ALL
"""
