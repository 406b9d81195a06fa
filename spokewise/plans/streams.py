"""Queries that replay a table through a streaming job, stopping and restarting it between batches."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokewise.jobs.refresh import read_digest
from spokewise.operators import demand, stations
from spokewise.operators.serving import CITY_FLEET
from spokewise.plans import common_sql as sql
from spokewise.plans.bikes import GHOST_BIKES_SQL
from spokewise.plans.clock import HISTORY_END, SNAPSHOTS_END
from spokewise.plans.demand import DEMAND_BY_CELL_SQL
from spokewise.plans.stations import CROWDING_PCT_SQL, STATION_CROWDING_SQL
from spokewise.schemas import OBSERVATION_COLUMNS
from spokewise.sources.datasets import read_snapshots, read_stations, read_telemetry
from spokewise.streaming import aggregates, per_bike, watermarked
from spokewise.streaming.capacity import CapacityAlerts
from spokewise.streaming.control import split_by_arrival_time, replay
from spokewise.streaming.serving import ServingStream
from spokewise.workspace import new_folder


def _replay_polls(
    polls: DataFrame, start_job: Callable[[DataFrame], StreamingQuery], *columns: str
) -> None:
    """Replay complete polls in order, selecting only ``snapshot_ts`` and ``columns`` if any are given."""
    replay(
        split_by_arrival_time(
            polls.select("snapshot_ts", *columns) if columns else polls, "snapshot_ts"
        ),
        start_job,
    )


_NEWEST_BEFORE = """
SELECT *, max(ts) OVER (PARTITION BY bike_id ORDER BY snapshot_ts
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS newest_ts
FROM telemetry WHERE bike_id IS NOT NULL AND ts <= snapshot_ts
"""


def stream_serving_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOTS_END
) -> DataFrame:
    """Stream snapshots into the serving tables and return a digest of all their rows."""
    output_dir = new_folder(spark, "serving-stream")
    _replay_polls(
        read_snapshots(spark, data_dir),
        ServingStream(spark, output_dir, as_of, CITY_FLEET).start,
    )
    return read_digest(spark, output_dir)


STREAM_SERVING_TABLES_SQL = sql.serving_digest(
    f"""
    SELECT *, row_number() OVER (ORDER BY snapshot_ts, feed_id, feature_pos) AS record_id
    FROM ({sql.SNAPSHOT_ROWS})
    """,
    sql.timestamp_literal(SNAPSHOTS_END),
)


def stream_station_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per station with a streaming aggregation."""
    counts = aggregates.RunningAggregate(
        spark, new_folder(spark, "crowding"), stations.station_crowding
    )
    _replay_polls(read_telemetry(spark, data_dir), counts.start, "station_id")
    return counts.read()


STREAM_STATION_CROWDING_SQL = STATION_CROWDING_SQL


def stream_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand per map cell with a streaming aggregation."""
    counts = aggregates.RunningAggregate(
        spark, new_folder(spark, "demand"), demand.demand_by_cell
    )
    _replay_polls(read_telemetry(spark, data_dir), counts.start, "lon", "lat")
    return counts.read()


STREAM_CELL_DEMAND_SQL = DEMAND_BY_CELL_SQL


def stream_ghost_bikes(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return bikes that have stopped reporting, from a stream-maintained table of latest observations."""
    latest = aggregates.LatestObservations(spark, new_folder(spark, "latest"))
    _replay_polls(read_telemetry(spark, data_dir), latest.start)
    return latest.ghosts(as_of)


STREAM_GHOST_BIKES_SQL = GHOST_BIKES_SQL


def stream_station_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct bike counts per station over sliding 24-hour windows."""
    churn = aggregates.SlidingChurn(spark, new_folder(spark, "churn"))
    _replay_polls(
        read_telemetry(spark, data_dir), churn.start, "station_id", "bike_id", "ts"
    )
    return churn.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated reports, keeping only those that arrive within a day."""
    deduplicator = watermarked.ReportDeduplicator(spark, new_folder(spark, "reports"))
    _replay_polls(read_telemetry(spark, data_dir), deduplicator.start)
    return deduplicator.reports().select(*OBSERVATION_COLUMNS)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly metrics per station, each emitted two hours after its window ends."""
    activity = watermarked.HourlyActivity(spark, new_folder(spark, "activity"))
    _replay_polls(
        read_telemetry(spark, data_dir), activity.start, "station_id", "ts", "range_m"
    )
    return activity.read()


STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH accepted AS (SELECT * FROM telemetry WHERE ts BETWEEN snapshot_ts - INTERVAL 2 HOURS AND snapshot_ts)
SELECT {sql.hour()} AS hour, station_id, count(*) AS observations,
       count(*) FILTER (range_m < 2250) AS low_range_rows, avg(range_m) AS avg_range_m
FROM accepted WHERE {sql.hour()} + INTERVAL 3 HOURS <= (SELECT max(ts) FROM accepted) GROUP BY ALL
"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that arrived after a newer report from the same bike."""
    detector = per_bike.LateRows(spark, new_folder(spark, "late"))
    _replay_polls(read_telemetry(spark, data_dir), detector.start)
    return detector.late_rows.read().select(
        "record_id", "bike_id", "ts", "snapshot_ts", "newest_ts"
    )


STREAM_LATE_ROWS_SQL = f"""
SELECT record_id, bike_id, ts, snapshot_ts, newest_ts FROM ({_NEWEST_BEFORE}) WHERE ts < newest_ts
"""


def stream_decay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly battery decay, pairing observations across batches and excluding late arrivals."""
    decay = per_bike.HourlyDecay(spark, new_folder(spark, "decay"))
    _replay_polls(read_telemetry(spark, data_dir), decay.start)
    return decay.read()


STREAM_DECAY_HOURLY_SQL = f"""
WITH on_time AS (SELECT * FROM ({_NEWEST_BEFORE}) WHERE (ts < newest_ts) IS NOT TRUE)
SELECT {sql.hour()} AS hour, count(*) AS drops, avg(decay_pct_h) AS avg_decay_pct_h
FROM ({sql.drops("on_time", tie_break="snapshot_ts, record_id")}) GROUP BY ALL
"""


def stream_low_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert each time a bike drops below the low-range threshold."""
    monitor = per_bike.LowRangeAlerts(spark, new_folder(spark, "alerts"))
    _replay_polls(read_telemetry(spark, data_dir), monitor.start)
    return monitor.alerts.read().select(*OBSERVATION_COLUMNS, "snapshot_ts")


STREAM_LOW_RANGE_ALERTS_SQL = f"""
WITH accepted AS (
    SELECT * FROM telemetry WHERE bike_id IS NOT NULL AND ts <= snapshot_ts AND range_m IS NOT NULL
    QUALIFY (ts <= max(ts) OVER (PARTITION BY bike_id ORDER BY snapshot_ts, ts, record_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE)
SELECT {sql.OBSERVATION}, snapshot_ts FROM accepted
QUALIFY range_m < 2250 AND lag(range_m, 1, 2250) OVER (PARTITION BY bike_id ORDER BY ts) >= 2250
"""


def stream_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per poll for each station at or above capacity."""
    alerts = CapacityAlerts(
        read_stations(spark, data_dir), new_folder(spark, "capacity")
    )
    _replay_polls(read_snapshots(spark, data_dir), alerts.start)
    return alerts.read()


STREAM_CAPACITY_ALERTS_SQL = (
    f"SELECT * FROM ({CROWDING_PCT_SQL}) WHERE bikes >= capacity"
)
