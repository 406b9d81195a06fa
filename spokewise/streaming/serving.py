"""End-to-end streaming pipeline: append each batch of snapshots to history and update the serving tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.times import as_utc, as_timestamp_column
from spokewise.operators import battery, bikes, increments, serving, stations
from spokewise.operators.flatten import flatten_snapshots
from spokewise.operators.serving import DEFAULT_FLEET, FleetProfile
from spokewise.parallel import run_concurrently
from spokewise.rules import CHURN_LOOKBACK
from spokewise.schemas import OBSERVATION, OBSERVATION_COLUMNS, POLL_ORDER, RECORD_ORDER
from spokewise.sources.bike_series import BikeSeries
from spokewise.sources.files import Location
from spokewise.sources.history import History
from spokewise.sources.serving_store import ServingStore
from spokewise.sources.stored import (
    AppendTable,
    VersionedTable,
    from_other_loads,
    register_load_attempt,
)
from spokewise.streaming.control import start
from spokewise.workspace import materialize

_STATE_TABLES = ("bikes", "decay", "demand", "crowding", "sightings")
_TIE_BREAK = (*POLL_ORDER, *RECORD_ORDER)


@dataclass(frozen=True)
class _MicroBatch:
    """One micro-batch: the rows not yet merged into the state, and the reference time for evaluating them."""

    version: int
    load_id: str
    rows: DataFrame
    as_of: datetime
    # Whether the stored state is invalid and must be rebuilt, in which case ``rows`` holds the full history.
    starts_over: bool
    series: BikeSeries

    def stored(self, table: VersionedTable) -> DataFrame | None:
        """Read the state preceding this batch. Return None if there is none or it is being rebuilt."""
        return None if self.starts_over else table.read(before=self.version)


class ServingStream:
    """Incrementally maintains the six serving tables so they match a full rebuild, however late rows arrive.

    Counts and decay totals are accumulated, ghost bikes are derived from a table with one row per bike,
    alerts are appended, and churn retracts rows that leave the lookback window. All state is versioned by
    batch. Without a fixed ``as_of``, each batch is evaluated at its processing time.

    The first batch bootstraps the state from the existing history, as does the first batch after a
    backfill, repair or expiry has modified that history.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        as_of: datetime | None = None,
        fleet: FleetProfile = DEFAULT_FLEET,
    ):
        self.spark = spark
        self.as_of = as_of
        self.fleet = fleet
        self.history = History.inside(spark, output_dir)
        self.store = ServingStore.configured(spark, output_dir)
        self.folder = f"{output_dir}/stream_state"
        self._state = {
            name: VersionedTable(spark, f"{self.folder}/{name}")
            for name in _STATE_TABLES
        }

    def start(
        self, snapshots: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the pipeline on a stream of decoded snapshots."""
        return start(
            flatten_snapshots(snapshots).writeStream.foreachBatch(self.add_batch),
            self.folder,
            every,
        )

    def add_batch(self, observations: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of flattened rows. Idempotent for a given ``batch_id``."""
        self.history.finish_rewrite()
        load_id = f"serving-stream-{batch_id}"
        edit_count = self.history.edits()
        sync_marker = Location(self.spark, f"{self.folder}/_edits/{edit_count}")
        input_df = new_df = self.history.conform(
            materialize(self.history.without_backfilled(observations)), load_id
        )
        if needs_rebuild := not sync_marker.exists():
            input_df = new_df.unionByName(
                self.history.read().filter(from_other_loads(load_id))
            )
        series = BikeSeries(
            self.spark, f"{self.folder}/since-edit-{edit_count}", _TIE_BREAK
        )
        batch = _MicroBatch(
            batch_id + edit_count,
            load_id,
            input_df,
            as_utc(self.as_of or datetime.now(UTC)),
            needs_rebuild,
            series,
        )
        appends = (
            partial(self.history.append, new_df, load_id),
            partial(series.append, input_df, load_id),
        )
        updates = (
            self._decay,
            self._demand,
            self._alerts,
            self._ghosts,
            self._crowding_and_churn,
        )
        run_concurrently(
            self.spark, [*appends, *(partial(update, batch) for update in updates)]
        )
        sync_marker.touch()

    def _add(
        self, name: str, batch: _MicroBatch, deltas: DataFrame, sum_cols: Sequence[str]
    ) -> DataFrame:
        table = self._state[name]
        table.write(
            increments.merge_increments(batch.stored(table), deltas, sum_cols),
            batch.version,
        )
        return table.read()

    def _decay(self, batch: _MicroBatch) -> None:
        adjacent_reports = batch.series.neighbours(
            batch.rows, batch.stored(self._state["bikes"]), batch.load_id
        )
        corrections = increments.compute_decay_corrections(
            adjacent_reports, batch.rows, _TIE_BREAK
        )
        totals = self._add("decay", batch, corrections, ["drops", "lost_m"]).filter(
            col("drops") > 0
        )
        self.store.overwrite(
            serving.DECAY_SUMMARY,
            totals.select("hour", battery.mean_decay(self.fleet.full_range_m)),
        )

    def _demand(self, batch: _MicroBatch) -> None:
        counts = self._add(
            "demand", batch, self.fleet.count_demand(batch.rows), ["count"]
        )
        self.store.overwrite(serving.DEMAND, counts)

    def _alerts(self, batch: _MicroBatch) -> None:
        """Append new alerts. The store cannot identify partial appends, so a retry rewrites all alerts from a log."""
        alerts = battery.low_range_alerts(batch.rows, self.fleet.low_range_m)
        alert_log = AppendTable(
            self.spark, f"{batch.series.folder}/alerts", OBSERVATION
        )
        alert_log.append(alerts, batch.load_id)
        if (
            register_load_attempt(self.spark, self.folder, batch.load_id)
            and not batch.starts_over
        ):
            self.store.append(serving.IDLE_ALERTS, alerts)
        else:
            self.store.overwrite(serving.IDLE_ALERTS, alert_log.read().drop("load_id"))

    def _ghosts(self, batch: _MicroBatch) -> None:
        table = self._state["bikes"]
        table.write(
            increments.latest_by_bike(batch.stored(table), batch.rows, _TIE_BREAK),
            batch.version,
        )
        latest_df = (
            table.read().select("bike_id", "latest.*").select(*OBSERVATION_COLUMNS)
        )
        self.store.overwrite(
            serving.GHOST_BIKES, bikes.ghost_bikes(latest_df, batch.as_of)
        )

    def _crowding_and_churn(self, batch: _MicroBatch) -> None:
        def update_crowding() -> DataFrame:
            expired_df = (
                self.history.expired.read()
                if batch.starts_over
                else self.history.expired.empty()
            )
            counts = self._add(
                "crowding",
                batch,
                stations.crowding_with_expired(batch.rows, expired_df),
                ["bikes"],
            )
            self.store.overwrite(
                serving.STATION_CROWDING, self.fleet.with_capacity(counts)
            )
            return counts

        crowding, event_counts = run_concurrently(
            self.spark, [update_crowding, partial(self._recent_sightings, batch)]
        )
        self.store.overwrite(
            serving.STATION_CHURN,
            stations.churn_from_event_counts(event_counts, crowding),
        )

    def _recent_sightings(self, batch: _MicroBatch) -> DataFrame:
        """Update recent event counts per station and bike, reading history only between the old and new cutoffs."""
        table = self._state["sightings"]
        cutoff = batch.as_of - CHURN_LOOKBACK
        is_recent = col("ts") >= as_timestamp_column(cutoff)
        changed_df, state = batch.rows.filter(is_recent), batch.stored(table)
        if state is not None:
            # Empty state means no history rows are counted yet, so read everything from the new cutoff onward.
            previous_cutoff = [
                datetime.fromisoformat(value)
                for (value,) in state.select("recent_from").take(1)
            ]
            if previous_cutoff != [cutoff]:
                between_cutoffs_df = self.history.read_between(
                    *sorted([cutoff, *previous_cutoff])
                )
                changed_df = changed_df.unionByName(
                    between_cutoffs_df.filter(from_other_loads(batch.load_id))
                )
            state = state.drop("recent_from")
        deltas = stations.count_station_bike_events(
            changed_df, weight=when(is_recent, 1).otherwise(-1)
        )
        totals = increments.merge_increments(state, deltas, ["events"]).filter(
            col("events") > 0
        )
        table.write(
            totals.withColumn("recent_from", lit(cutoff.isoformat())), batch.version
        )
        return table.read()
