"""Stateful streams that allow a fixed lateness and evict older state using a watermark.

Lateness is measured from a report's event time to its poll time, before the watermark is applied. A bike
whose clock runs ahead therefore cannot advance the watermark, and as long as polls arrive in order,
the results don't depend on batch boundaries. If a poll's file arrives late, some of its rows may be
behind the watermark. Spark drops those rows, so they are saved to a quarantine table.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from spokewise import schemas
from spokewise.functions.times import HOUR, SECOND, hour_start, to_micros, add_duration
from spokewise.parallel import run_concurrently
from spokewise.rules import LOW_RANGE_M
from spokewise.session import default_setting
from spokewise.sources.stored import AppendTable, VersionedTable
from spokewise.streaming.control import start
from spokewise.workspace import materialize

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def arrived_within(lateness: timedelta) -> Column:
    """Return whether ``ts`` is at most ``lateness`` before its poll time and not after it; never null."""
    return coalesce(
        col("ts").between(add_duration("snapshot_ts", -lateness), col("snapshot_ts")),
        lit(False),
    )


class WatermarkedStream(ABC):
    """Base class for stateful streams in which every input row is either processed or quarantined."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        accept_condition: Column,
        delay: timedelta,
        expires_at: Column,
    ):
        """Configure the input filter and the watermark.

        A row matching ``accept_condition`` is processed unless the maximum accepted event time is
        already at least ``delay`` past the row's ``expires_at``.
        """
        self.spark, self.folder = spark, folder
        self._accepts = accept_condition
        self._delay = delay
        self._expires_at = expires_at
        self._set_aside = AppendTable(spark, f"{folder}/set_aside", schemas.TELEMETRY)
        self._newest = VersionedTable(spark, f"{folder}/newest_report")
        # Cache the maximum event time before and after the last batch so a running stream can skip the table read.
        self._newest_ms_before: dict[int, int | None] = {}

    def start(
        self, observations: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, appending each micro-batch's results and quarantined rows to their tables."""
        accepted_df = observations.filter(self._accepts).withWatermark(
            "ts", f"{self._delay // SECOND} seconds"
        )
        results_df = self._results(accepted_df).select(struct("*").alias("result"))
        combined_df = results_df.unionByName(
            observations.select(struct("*").alias("arrival")), allowMissingColumns=True
        )
        return start(
            combined_df.writeStream.foreachBatch(self._add_batch),
            self.folder,
            trigger_interval,
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows: those rejected by the filter and those that arrived behind the watermark."""
        return self._set_aside.read().drop("load_id")

    @abstractmethod
    def _results(self, accepted_df: DataFrame) -> DataFrame:
        """Build the result stream from the accepted rows."""

    @abstractmethod
    def _store(self, results_df: DataFrame, load_id: str) -> None:
        """Append one micro-batch's results idempotently."""

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, collecting metrics as it is computed so only the output rows need a checkpoint."""
        is_result = col("result").isNotNull()
        batch_observation = Observation()
        load_id = f"batch-{batch_id}"
        is_quarantined = ~is_result & ~self._counts(batch_id)
        observed_df = batch_df.select("*", "arrival.*").observe(
            batch_observation,
            count_if(is_result).alias("results"),
            count_if(is_quarantined).alias("set_aside"),
            F.max(when(self._accepts, unix_millis("ts"))).alias("newest_ms"),
        )
        output_df = materialize(
            observed_df.filter(is_result | is_quarantined).select("result", "arrival")
        )
        results_df, quarantined_df = (
            output_df.filter(col(name).isNotNull()).select(f"{name}.*")
            for name in output_df.columns
        )
        metrics = batch_observation.get
        write_tasks: list[Callable[[], None]] = [
            partial(self._note_newest, metrics["newest_ms"], batch_id)
        ]
        if metrics["results"]:
            write_tasks.append(partial(self._store, results_df, load_id))
        if metrics["set_aside"]:
            write_tasks.append(partial(self._set_aside.append, quarantined_df, load_id))
        run_concurrently(self.spark, write_tasks)

    def _counts(self, batch_id: int) -> Column:
        """Return a predicate for accepted rows that Spark does not drop as late in this batch.

        Spark filters a batch using the previous batch's watermark, which was set by the batches before that one.
        """
        max_event_ms = self._newest_before(batch_id - 1)
        if max_event_ms is None:
            return self._accepts
        return self._accepts & (
            unix_micros(self._expires_at) > 1000 * max_event_ms - to_micros(self._delay)
        )

    def _newest_before(self, batch_id: int) -> int | None:
        if batch_id in self._newest_ms_before:
            return self._newest_ms_before[batch_id]
        previous_df = self._newest.read(before=batch_id)
        return None if previous_df is None else previous_df.first().newest_ms

    def _note_newest(self, batch_max_ms: int | None, batch_id: int) -> None:
        previous_max_ms = self._newest_before(batch_id)
        max_event_ms = max(
            (ms for ms in (previous_max_ms, batch_max_ms) if ms is not None),
            default=None,
        )
        if max_event_ms != previous_max_ms:
            max_event_df = self.spark.range(1, numPartitions=1).select(
                lit(max_event_ms).cast("bigint").alias("newest_ms")
            )
            self._newest.write(max_event_df, batch_id)
        self._newest_ms_before = {batch_id: previous_max_ms, batch_id + 1: max_event_ms}


class ReportDeduplicator(WatermarkedStream):
    """Deduplicates reports, which are repeated in every poll until the bike sends a new one.

    Rows with a null bike ID or timestamp, a future timestamp, or a delay above ``lateness`` are quarantined.
    State is retained for ``lateness`` plus ``file_delay`` to allow for late-arriving files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta = timedelta(hours=24),
        file_delay: timedelta = HOUR,
    ):
        accept_condition = col("bike_id").isNotNull() & arrived_within(lateness)
        super().__init__(
            spark,
            folder,
            accept_condition,
            lateness + max(file_delay, SECOND),
            expires_at=col("ts"),
        )
        self._reports = AppendTable(spark, f"{folder}/reports", schemas.TELEMETRY)

    def start(
        self, observations: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, defaulting to the RocksDB state store as the state holds a day of fleet-wide reports."""
        spark = observations.sparkSession
        with (
            default_setting(
                spark, f"{_STATE_STORE_PREFIX}.providerClass", _ROCKSDB_PROVIDER
            ),
            default_setting(
                spark,
                f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled",
                "true",
            ),
        ):
            return super().start(observations, trigger_interval)

    def reports(self) -> DataFrame:
        """Return one row per distinct ``bike_id`` and ``ts``."""
        return self._reports.read().drop("load_id")

    def _results(self, accepted_df: DataFrame) -> DataFrame:
        return accepted_df.dropDuplicates(["bike_id", "ts"])

    def _store(self, results_df: DataFrame, load_id: str) -> None:
        self._reports.append(results_df, load_id, key=["bike_id", "ts"])


class HourlyActivity(WatermarkedStream):
    """Aggregates activity by station and hour, emitting each window once, after the watermark closes it."""

    _HOURS = "hour timestamp, station_id string, observations bigint, low_range_rows bigint, avg_range_m double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta = timedelta(hours=2),
        low_range_m: int = LOW_RANGE_M,
    ):
        super().__init__(
            spark,
            folder,
            arrived_within(lateness),
            lateness,
            expires_at=add_duration(hour_start("ts"), HOUR),
        )
        self.low_range_m = low_range_m
        self._hours = AppendTable(spark, f"{folder}/hours", self._HOURS)

    def read(self) -> DataFrame:
        """Return the aggregates for closed hourly windows."""
        return self._hours.read().drop("load_id")

    def _results(self, accepted_df: DataFrame) -> DataFrame:
        hourly_df = accepted_df.groupBy(window("ts", "1 hour"), "station_id").agg(
            count("*").alias("observations"),
            count_if(col("range_m") < self.low_range_m).alias("low_range_rows"),
            avg("range_m").alias("avg_range_m"),
        )
        return hourly_df.select(
            col("window.start").alias("hour"), *hourly_df.columns[1:]
        )

    def _store(self, results_df: DataFrame, load_id: str) -> None:
        self._hours.append(results_df, load_id, key=["hour", "station_id"])
