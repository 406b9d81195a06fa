"""Queries that populate the serving tables and build the dashboard views."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, unix_seconds

from spokewise.functions.times import DAY, as_timestamp_column
from spokewise.jobs import refresh, snapshot_run
from spokewise.operators import battery, dashboard, feeds, stations
from spokewise.operators.serving import CITY_FLEET, SUMMARY_COLUMNS, SERVING_TABLES
from spokewise.plans import common_sql as sql
from spokewise.plans.bikes import GHOST_BIKES_SQL, ghost_bikes
from spokewise.plans.clock import HISTORY_END, RAW_FILES_END
from spokewise.plans.stations import (
    CROWDING_PCT_SQL,
    STATION_CROWDING_SQL,
    station_churn,
    station_crowding,
)
from spokewise.sources.datasets import (
    read_raw_files,
    read_snapshots,
    read_stations,
    read_telemetry,
    unpack_raw_zone,
)
from spokewise.sources.history import History
from spokewise.sources.serving_store import ServingStore
from spokewise.workspace import materialize, new_folder


def scheduled_snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled snapshot job and return its log of status and output row counts per raw file."""
    root = unpack_raw_zone(spark, data_dir)
    output_dir = new_folder(spark, "snapshot-runs")
    return snapshot_run.run_snapshots(
        spark, root, output_dir, CITY_FLEET, arrivals=read_raw_files(spark, data_dir)
    )


SCHEDULED_SNAPSHOT_RUN_SQL = f"""
WITH runs AS MATERIALIZED (SELECT *, feature_pos AS record_id FROM ({sql.file_rows()})),
results AS (
    SELECT object_key, 'telemetry' AS kind FROM runs
    UNION ALL SELECT object_key, 'decay' FROM ({sql.drops("runs", series="object_key, bike_id")})
              GROUP BY object_key, {sql.hour()}
    UNION ALL SELECT object_key, 'demand' FROM ({sql.with_cells("runs")}) GROUP BY object_key, cell
    UNION ALL SELECT object_key, 'idle' FROM runs WHERE range_m < 2250
    UNION ALL SELECT object_key, 'crowding' FROM runs GROUP BY object_key, station_id
    UNION ALL SELECT object_key, 'ghost' FROM ({sql.latest("runs", series="object_key, bike_id")})
              WHERE ts < stored_at - INTERVAL 6 HOURS
    UNION ALL SELECT object_key, 'churn' FROM runs WHERE ts >= stored_at - INTERVAL 24 HOURS
              GROUP BY object_key, station_id)
SELECT object_key, ok,
       CASE WHEN ok THEN count(*) FILTER (kind = 'telemetry') END AS telemetry_rows,
       CASE WHEN ok THEN count(*) FILTER (kind = 'decay') END AS decay_rows,
       CASE WHEN ok THEN count(*) FILTER (kind = 'demand') END AS demand_rows,
       CASE WHEN ok THEN count(*) FILTER (kind = 'idle') END AS idle_rows,
       CASE WHEN ok THEN count(*) FILTER (kind = 'crowding') END AS crowding_rows,
       CASE WHEN ok THEN count(*) FILTER (kind = 'ghost') END AS ghost_rows,
       CASE WHEN ok THEN count(*) FILTER (kind = 'churn') END AS churn_rows
FROM (SELECT object_key, status IN ('ok', 'no_features') AS ok FROM ({sql.FILES}))
LEFT JOIN results USING (object_key) GROUP BY object_key, ok
"""


def full_history_run(
    spark: SparkSession, data_dir: str, as_of: datetime = RAW_FILES_END
) -> DataFrame:
    """Load the raw files into the history table, refresh the serving tables and return a digest of every row."""
    output_dir = new_folder(spark, "full-run")
    History.inside(spark, output_dir).append(
        read_telemetry(spark, data_dir), "telemetry"
    )
    refresh.run_full_history(
        spark, unpack_raw_zone(spark, data_dir), output_dir, as_of, CITY_FLEET
    )
    return refresh.read_digest(spark, output_dir)


FULL_HISTORY_RUN_SQL = sql.serving_digest(
    f"""
    SELECT {sql.OBSERVATION},
           row_number() OVER (ORDER BY t.record_id NULLS LAST, object_key, feature_pos) AS record_id
    FROM (SELECT * FROM telemetry UNION ALL BY NAME {sql.file_rows()}) t
    """,
    sql.timestamp_literal(RAW_FILES_END),
)


def serving_tables_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Run two refreshes a day apart and return each serving table's row counts and number of removed keys."""
    telemetry = read_telemetry(spark, data_dir)
    store = ServingStore.configured(spark, new_folder(spark, "serving"))

    def read_stored_keys(run: str) -> DataFrame:
        def select_keys(name: str, table: DataFrame) -> DataFrame:
            key = (
                col(SUMMARY_COLUMNS[name].item)
                if SUMMARY_COLUMNS[name].item
                else unix_seconds(SUMMARY_COLUMNS[name].ts)
            )
            return table.select(lit(run), lit(name), key.cast("string")).toDF(
                "run", "table_name", "key"
            )

        return reduce(
            DataFrame.unionByName,
            (select_keys(*entry) for entry in store.read_all(SERVING_TABLES).items()),
        )

    previous_as_of = as_of - DAY
    previous_telemetry = telemetry.filter(
        col("snapshot_ts") < as_timestamp_column(previous_as_of)
    )
    refresh.refresh_serving_tables(
        previous_telemetry, store, previous_as_of, CITY_FLEET
    )
    first_keys = materialize(read_stored_keys("first"))
    refresh.refresh_serving_tables(telemetry, store, as_of, CITY_FLEET)

    table_names = spark.range(1).select(
        explode(lit(list(SERVING_TABLES))).alias("table_name")
    )
    all_keys = first_keys.unionByName(read_stored_keys("second")).unionByName(
        table_names, allowMissingColumns=True
    )
    key_counts = all_keys.groupBy("table_name", "key").agg(
        *(count_if(col("run") == run).alias(run) for run in ("first", "second"))
    )
    return key_counts.groupBy("table_name").agg(
        F.sum("first").alias("rows_first"),
        F.sum("second").alias("rows_second"),
        count_if((col("first") > 0) & (col("second") == 0)).alias("keys_gone"),
    )


def _serving_keys_sql(history: str, as_of: str) -> str:
    return f"""
    SELECT 'decay_summary' AS table_name, epoch({sql.hour()})::VARCHAR AS key FROM ({sql.drops(history)}) GROUP BY 2
    UNION ALL SELECT DISTINCT 'h3_demand', cell FROM ({sql.with_cells(history)})
    UNION ALL SELECT 'idle_alerts', bike_id FROM {history} WHERE range_m < 2250
    UNION ALL SELECT DISTINCT 'station_crowding', station_id FROM {history}
    UNION ALL SELECT 'ghost_bikes', bike_id FROM ({sql.latest(history)}) WHERE ts < {as_of} - INTERVAL 6 HOURS
    UNION ALL SELECT 'station_churn', station_id FROM ({sql.churn(history, as_of)})
    """


SERVING_TABLES_REFRESH_SQL = f"""
WITH yesterday AS (SELECT * FROM telemetry WHERE snapshot_ts < {sql.timestamp_literal(HISTORY_END - DAY)}),
first_run AS ({_serving_keys_sql("yesterday", sql.timestamp_literal(HISTORY_END - DAY))}),
second_run AS ({_serving_keys_sql("telemetry", sql.AS_OF)}),
gone AS (FROM first_run EXCEPT FROM second_run)
SELECT name AS table_name, (SELECT count(*) FROM first_run WHERE table_name = name) AS rows_first,
       (SELECT count(*) FROM second_run WHERE table_name = name) AS rows_second,
       (SELECT count(*) FROM gone WHERE table_name = name) AS keys_gone
FROM (SELECT unnest({list(SERVING_TABLES)}) AS name)
"""


def top_stations_by_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 stations by observation count, for the crowding tab without capacity data."""
    return dashboard.most_crowded(station_crowding(spark, data_dir))


TOP_STATIONS_BY_BIKES_SQL = f"""
SELECT row_number() OVER (ORDER BY bikes DESC, station_id NULLS LAST)::INTEGER AS pos, *
FROM ({STATION_CROWDING_SQL}) QUALIFY pos <= 15
"""


def top_stations_by_pct_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 fullest stations across the feeds' latest polls, for the crowding tab with capacity data."""
    crowding_by_feed = stations.crowding_by_poll(
        feeds.get_latest_polls(read_snapshots(spark, data_dir))
    )
    crowding = crowding_by_feed.groupBy("station_id").agg(F.sum("bikes").alias("bikes"))
    return dashboard.most_crowded(
        stations.with_pct_full(crowding, read_stations(spark, data_dir))
    )


TOP_STATIONS_BY_PCT_FULL_SQL = f"""
SELECT row_number() OVER (ORDER BY pct_full DESC NULLS LAST, station_id NULLS LAST)::INTEGER AS pos, *
FROM (
    SELECT station_id, sum(c.bikes)::BIGINT AS bikes, capacity, 100 * sum(c.bikes) / capacity AS pct_full
    FROM ({CROWDING_PCT_SQL}) c
    JOIN (SELECT feed_id, max(snapshot_ts) AS snapshot_ts FROM snapshots GROUP BY ALL) USING (feed_id, snapshot_ts)
    GROUP BY station_id, capacity)
QUALIFY pos <= 15
"""


def top_stations_by_churn(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the top 15 stations by churn percentage, for the churn tab."""
    return dashboard.highest_churn(station_churn(spark, data_dir, as_of))


TOP_STATIONS_BY_CHURN_SQL = f"""
SELECT row_number() OVER (ORDER BY churn_pct DESC NULLS LAST, station_id)::INTEGER AS pos, *
FROM (SELECT *, 100 * churn_rate AS churn_pct FROM ({sql.churn()})) QUALIFY pos <= 15
"""


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all low-range observations newest first, for the alert tab."""
    alerts = battery.low_range_alerts(read_telemetry(spark, data_dir), by=["record_id"])
    return dashboard.newest_first(alerts, tie_break=["record_id"]).drop("record_id")


RECENT_ALERTS_SQL = f"""
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, record_id) AS pos, {sql.OBSERVATION}
FROM telemetry WHERE range_m < 2250
"""


def recent_ghosts(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Rank bikes that have stopped reporting by last report time, newest first, for the ghost tab."""
    return dashboard.newest_first(ghost_bikes(spark, data_dir, as_of))


RECENT_GHOSTS_SQL = f"""
SELECT row_number() OVER (ORDER BY ts DESC, bike_id NULLS LAST) AS pos, * FROM ({GHOST_BIKES_SQL})
"""
