"""Stateful streams that compare each row with the same bike's reports from earlier polls.

Streaming DataFrames do not support ``lag``, and a stateful function would pass all of a bike's rows to one
Python call. Instead, each micro-batch runs the batch operators on its rows plus one state row per bike.
The state table is versioned by batch, so a retried batch starts from the same state.

As long as batches contain complete polls in order, the results do not depend on batch boundaries. A
poll that arrives in a later batch than it should is ordered after all previously processed polls.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from spokewise import schemas
from spokewise.operators import battery
from spokewise.operators.bikes import get_latest_rows
from spokewise.operators.increments import merge_increments
from spokewise.operators.skew import find_hot_keys, skew_join
from spokewise.operators.timeline import (
    is_report,
    latest_report_agg,
    with_adjacent_reports,
)
from spokewise.parallel import run_concurrently
from spokewise.rules import FULL_RANGE_M, LOW_RANGE_M
from spokewise.sources.stored import AppendTable, VersionedTable
from spokewise.streaming.control import start
from spokewise.workspace import materialize

_ARRIVAL_ORDER = ("snapshot_ts", "record_id")
_MIN_POLL_TS = datetime(1901, 1, 1, tzinfo=UTC)


def with_prior_max_ts(reports: DataFrame) -> DataFrame:
    """Add ``newest_ts``: the maximum ``ts`` among the same bike's rows from earlier polls.

    To handle skew, each hot key is aggregated to one row per poll and split into time slices. The running
    maximum is computed within each slice and across the per-slice maxima, then joined back.
    """

    def prior_max_ts(order_col: Column | str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("ts").over(window.rangeBetween(Window.unboundedPreceding, -1))

    poll_micros = unix_micros("snapshot_ts")
    hot_keys = find_hot_keys(reports, ["bike_id"], cut_along=poll_micros)
    cold_df = reports if hot_keys is None else reports.filter(~hot_keys.is_hot)
    cold_df = cold_df.withColumn("newest_ts", prior_max_ts(poll_micros, "bike_id"))
    if hot_keys is None:
        return cold_df

    hot_df = reports.filter(hot_keys.is_hot)
    max_ts = F.max("ts").alias("ts")
    poll_key = ["bike_id", "snapshot_ts"]
    slice_key = ["bike_id", "slice"]
    polls = (
        hot_df.groupBy(*poll_key)
        .agg(max_ts)
        .withColumn("slice", hot_keys.slice_of(poll_micros))
    )
    slices = (
        polls.groupBy(*slice_key)
        .agg(max_ts)
        .select(*slice_key, prior_max_ts("slice", "bike_id").alias("before_slice"))
    )
    newest_ts = greatest("before_slice", prior_max_ts(poll_micros, *slice_key)).alias(
        "newest_ts"
    )
    return cold_df.unionByName(
        skew_join(
            hot_df, polls.join(slices, slice_key).select(*poll_key, newest_ts), poll_key
        )
    )


class PerBikeStream(ABC):
    """Keeps one state row per bike across batches. Ignores rows with no bike ID or a missing or future timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.folder = spark, path
        self._last_rows = VersionedTable(spark, f"{path}/last_rows")

    def start(
        self, observations: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that updates the job's tables after each batch."""
        return start(
            observations.writeStream.foreachBatch(self.add_batch), self.folder, every
        )

    def add_batch(self, observations: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Idempotent for a given ``batch_id``."""
        reports = observations.filter(is_report() & (col("ts") <= col("snapshot_ts")))
        state = self._last_rows.read(before=batch_id)
        annotated_df = materialize(
            with_prior_max_ts(reports if state is None else reports.unionByName(state))
        )
        series = annotated_df.filter(self._counts()).drop("newest_ts")
        next_state = self._last_of(series).withColumn("snapshot_ts", lit(_MIN_POLL_TS))
        write_state = partial(self._last_rows.write, next_state, batch_id)
        run_concurrently(
            self.spark, [write_state, *self._writes(annotated_df, series, batch_id)]
        )

    @abstractmethod
    def _counts(self) -> Column:
        """Return a predicate that uses ``newest_ts`` to select the rows extending each bike's time series."""

    @abstractmethod
    def _last_of(self, series: DataFrame) -> DataFrame:
        """Return one row per bike to store as state for the next batch."""

    @abstractmethod
    def _writes(
        self, annotated_df: DataFrame, series: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        """Return a batch's write callbacks, given its rows annotated with ``newest_ts`` and the in-order series."""


class LateRows(PerBikeStream):
    """Captures out-of-order reports: those that arrive in a later poll than a newer report from the same bike."""

    _LATE = f"{schemas.TELEMETRY}, newest_ts timestamp"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.late_rows = AppendTable(spark, f"{path}/late_rows", self._LATE)

    def _counts(self) -> Column:
        return coalesce(col("ts") >= col("newest_ts"), lit(True))

    def _last_of(self, series: DataFrame) -> DataFrame:
        return get_latest_rows(series, _ARRIVAL_ORDER)

    def _writes(
        self, annotated_df: DataFrame, series: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        return [
            partial(
                self.late_rows.append,
                annotated_df.filter(~self._counts()),
                f"batch-{batch_id}",
            )
        ]


class HourlyDecay(LateRows):
    """Incrementally updates hourly battery decay from in-order rows and routes late rows to a separate table.

    To include late rows, load them into a :class:`~spokewise.jobs.decay_repair.DecayLedger`.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._totals = VersionedTable(spark, f"{path}/hourly_totals")

    def read(self, full_range_m: float = FULL_RANGE_M) -> DataFrame:
        """Return the number of ``drops`` and their mean decay per ``hour``."""
        return self._totals.read().select(
            "hour", "drops", battery.mean_decay(full_range_m)
        )

    def _writes(
        self, annotated_df: DataFrame, series: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        def update_totals() -> None:
            deltas = battery.decay_totals(
                battery.range_drops(series, tie_break=_ARRIVAL_ORDER)
            )
            self._totals.write(
                merge_increments(
                    self._totals.read(before=batch_id), deltas, ["drops", "lost_m"]
                ),
                batch_id,
            )

        return [update_totals, *super()._writes(annotated_df, series, batch_id)]


class LowRangeAlerts(PerBikeStream):
    """Emits one alert when a bike's range becomes low. Only uses reports newer than all of its earlier ones."""

    def __init__(self, spark: SparkSession, path: str, low_range_m: int = LOW_RANGE_M):
        super().__init__(spark, path)
        self.low_range_m = low_range_m
        self.alerts = AppendTable(
            spark, f"{path}/alerts", f"{schemas.OBSERVATION}, snapshot_ts timestamp"
        )

    def _counts(self) -> Column:
        return coalesce(col("ts") > col("newest_ts"), lit(True))

    def _last_of(self, series: DataFrame) -> DataFrame:
        latest_report = latest_report_agg(
            [
                name
                for name in series.columns
                if name not in ("bike_id", "ts", "record_id")
            ]
        )
        # State rows have a null record ID, which distinguishes them from rows that can trigger an alert.
        next_state = series.groupBy("bike_id").agg(latest_report.alias("last"))
        return next_state.select(
            "bike_id", "last.*", lit(None).cast("long").alias("record_id")
        )

    def _writes(
        self, annotated_df: DataFrame, series: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        def append_alerts() -> None:
            reports = with_adjacent_reports(series, [*schemas.READINGS, "snapshot_ts"])
            alerts = reports.filter(
                battery.is_low_range_onset(self.low_range_m)
                & col("record_id").isNotNull()
            )
            self.alerts.append(alerts, f"batch-{batch_id}")

        return [append_alerts]

    def add_batch(self, observations: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, excluding rows with a null ``range_m``."""
        super().add_batch(observations.filter(col("range_m").isNotNull()), batch_id)
