"""Station capacity alerts over a stream of snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.times import utc_date
from spokewise.operators.stations import crowding_by_poll, with_pct_full
from spokewise.sources.stored import AppendTable
from spokewise.streaming.control import start
from spokewise.workspace import materialize

_ALERT_KEY = ["feed_id", "snapshot_ts", "station_id"]
_ALERT_SCHEMA = """
    feed_id string, snapshot_ts timestamp, station_id string,
    bikes bigint, capacity bigint, pct_full double, poll_date date
"""


class CapacityAlerts:
    """Stores one alert per poll for each station at or above capacity.

    A poll can be redelivered at any time, so a watermark cannot bound the deduplication state.
    New alerts are instead deduplicated against the stored alerts in the same date partitions.
    """

    def __init__(self, stations: DataFrame, path: str):
        self.stations = stations
        self._alerts = AppendTable(
            stations.sparkSession, path, _ALERT_SCHEMA, partition_by="poll_date"
        )

    def start(
        self, snapshots: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that appends each batch's new alerts."""
        return start(
            snapshots.writeStream.foreachBatch(lambda batch, _: self.add(batch)),
            self._alerts.path,
            every,
        )

    def add(self, snapshots: DataFrame) -> None:
        """Compute alerts for the given snapshots and insert those not already stored."""
        alerts = with_pct_full(crowding_by_poll(snapshots), self.stations).filter(
            col("bikes") >= col("capacity")
        )
        self._alerts.insert_missing(
            materialize(alerts.withColumn("poll_date", utc_date("snapshot_ts"))),
            _ALERT_KEY,
        )

    def read(self) -> DataFrame:
        """Return all stored alerts."""
        return self._alerts.read().drop("poll_date", "load_id")
