"""Streaming aggregations over observations that never drop late-arriving data."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.times import hour_start, in_time_range, utc_date
from spokewise.operators import bikes, fleet
from spokewise.rules import CHURN_LOOKBACK, GHOST_THRESHOLD
from spokewise.schemas import OBSERVATION_COLUMNS, RECORD_ORDER
from spokewise.sources.stored import AppendTable, VersionedTable, dates_between
from spokewise.streaming.control import start


class RunningAggregate:
    """Maintains a table with a running aggregate of all rows so far, such as station crowding or demand.

    The state is one row per group, so it grows with the number of stations or cells rather than over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        self.table = VersionedTable(spark, path)
        self._aggregate = aggregate_fn

    def start(
        self, observations: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that writes the complete aggregate after each batch, which makes retries idempotent."""
        writer = self._aggregate(observations).writeStream.outputMode("complete")
        return start(
            writer.foreachBatch(lambda totals, _: self.table.write(totals)),
            self.table.path,
            every,
        )

    def read(self) -> DataFrame | None:
        """Return the aggregate as of the last completed batch, or None if there is none."""
        return self.table.read()


class LatestObservations:
    """Tracks each bike's latest observation, so ghost bikes can be computed for any reference time.

    Batches rotate through a ring buffer of tables. A batch writes only the bikes it contains, except
    at the first slot, where it compacts the whole ring into one table. Duplicates do not change
    which row is the latest, so a compacted table can stay until its slot is reused.
    """

    RING_SIZE = 16

    def __init__(self, spark: SparkSession, path: str):
        self.folder = path
        self.ring = [
            VersionedTable(spark, f"{path}/turn-{slot}")
            for slot in range(self.RING_SIZE)
        ]

    def start(
        self, observations: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that stores the latest row per bike from each batch."""
        return start(
            observations.writeStream.foreachBatch(self.add_batch), self.folder, every
        )

    def add_batch(self, observations: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Idempotent for a given ``batch_id``."""
        slot = batch_id % self.RING_SIZE
        dfs = [
            observations.select(*OBSERVATION_COLUMNS, *RECORD_ORDER),
            *(self._stored() if slot == 0 else []),
        ]
        self.ring[slot].write(
            bikes.get_latest_rows(reduce(DataFrame.unionByName, dfs)), batch_id
        )

    def read(self) -> DataFrame | None:
        """Return each bike's latest observation as of the last completed batch, or None if there is none."""
        stored_dfs = self._stored()
        return (
            bikes.get_latest_per_bike(reduce(DataFrame.unionByName, stored_dfs))
            if stored_dfs
            else None
        )

    def ghosts(
        self, as_of: datetime | None = None, threshold: timedelta = GHOST_THRESHOLD
    ) -> DataFrame:
        """Return bikes that stopped reporting. Evaluated at read time, as they emit no rows to trigger an update."""
        return bikes.ghost_bikes(self.read(), as_of, threshold)

    def _stored(self) -> list[DataFrame]:
        """Read the ring, opening the first slot last so it covers any table that was overwritten in the meantime."""
        return [df for table in reversed(self.ring) if (df := table.read()) is not None]


class SlidingChurn:
    """Estimates the distinct bike count per station over sliding windows.

    Each batch stores one sketch per station and hour, and the sketches are merged into windows on read.
    Each row is therefore processed once rather than once per window, and no state is held for late data.
    """

    _SKETCHES = "station_id string, period timestamp, observations bigint, sketch binary, ts_date date"

    def __init__(self, spark: SparkSession, path: str):
        self.sketches = AppendTable(spark, path, self._SKETCHES, partition_by="ts_date")

    def start(
        self, observations: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that appends each batch's sketches."""
        return start(
            observations.writeStream.foreachBatch(self.add_batch),
            self.sketches.path,
            every,
        )

    def add_batch(self, observations: DataFrame, batch_id: int) -> None:
        """Build and append the sketches for one micro-batch."""
        sketches = fleet.build_bike_sketches(observations, hour_start("ts")).withColumn(
            "ts_date", utc_date("period")
        )
        self.sketches.append(
            sketches, f"batch-{batch_id}", key=["station_id", "period"]
        )

    def read(self, duration: timedelta = CHURN_LOOKBACK) -> DataFrame:
        """Return exact row counts and approximate distinct bike counts per station, over windows that slide hourly."""
        return fleet.sliding_station_churn(self.sketches.read(), duration)

    def read_between(
        self, start: datetime, end: datetime, duration: timedelta = CHURN_LOOKBACK
    ) -> DataFrame:
        """Like :meth:`read`, but for windows that begin from ``start`` up to ``end``, with date partition pruning."""
        sketches = self.sketches.read_partitions(
            dates_between(self.sketches.partitions(), start, end + duration)
        )
        return fleet.sliding_station_churn(sketches, duration).filter(
            in_time_range(col("window_start"), start, end)
        )
