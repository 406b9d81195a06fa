"""An hourly decay table that is updated incrementally and stays exact with late-arriving reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from spokewise.operators.battery import mean_decay
from spokewise.operators.increments import compute_decay_corrections, latest_by_bike
from spokewise.parallel import run_concurrently
from spokewise.rules import FULL_RANGE_M
from spokewise.schemas import RECORD_ORDER
from spokewise.sources.bike_series import BikeSeries
from spokewise.sources.history import History
from spokewise.sources.stored import AppendTable, VersionedTable
from spokewise.workspace import materialize

_REVISIONS_SCHEMA = (
    "hour timestamp, load_no bigint, action string, drops bigint, lost_m bigint"
)


class DecayLedger:
    """A history table and its hourly decay, stored in one folder and updated by numbered loads.

    Each load writes one revision (an insert, update or delete) per affected hour and leaves all other
    hours unchanged. The decay table consists of the latest revision of each hour.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tie_break: Sequence[str] = RECORD_ORDER
    ):
        self.spark, self.tie_break = spark, tie_break
        self.history = History.inside(spark, folder)
        self.series = BikeSeries(spark, f"{folder}/bike_series", tie_break)
        self.revisions = AppendTable(
            spark, f"{folder}/decay_revisions", _REVISIONS_SCHEMA
        )
        self._index = VersionedTable(spark, f"{folder}/bike_index")

    def load(self, observations: DataFrame, load_no: int) -> None:
        """Apply a load. ``load_no`` must increase; rerunning a committed load is a no-op, and an interrupted one resumes."""
        if load_no <= self._index.version():
            return
        load_id = f"load-{load_no}"
        index = self._index.read()
        # Only the history and the index need every column; all other steps share one materialized projection.
        required_columns = {"bike_id", "ts", *self.tie_break, "range_m", "snapshot_ts"}
        ranges = materialize(
            observations.select(
                *(name for name in observations.columns if name in required_columns)
            )
        )

        def append_revisions() -> None:
            neighbours = self.series.neighbours(ranges, index, load_id)
            corrections = compute_decay_corrections(neighbours, ranges, self.tie_break)
            self.revisions.append(self._revise(corrections, load_no), load_id)

        append_history = partial(
            self.history.append, observations, load_id, outline=ranges
        )
        run_concurrently(
            self.spark,
            [
                append_revisions,
                append_history,
                partial(self.series.append, ranges, load_id),
            ],
        )
        # Publishing the index commits the load.
        self._index.write(latest_by_bike(index, observations, self.tie_break), load_no)

    def read(
        self, load_no: int | None = None, full_range_m: float = FULL_RANGE_M
    ) -> DataFrame:
        """Return ``drops`` and their mean decay per ``hour`` as of ``load_no`` (default: the last committed load)."""
        totals = self._totals(self._index.version() if load_no is None else load_no)
        return totals.select("hour", "drops", mean_decay(full_range_m))

    def _totals(self, load_no: int) -> DataFrame:
        return (
            self.revisions.read()
            .filter(col("load_no") <= load_no)
            .groupBy("hour")
            .agg(*(max_by(name, "load_no").alias(name) for name in ("drops", "lost_m")))
            .filter(col("drops") > 0)
        )

    def _revise(self, corrections: DataFrame, load_no: int) -> DataFrame:
        previous_totals = self._totals(load_no - 1).select(
            "hour", struct("drops", "lost_m").alias("old")
        )
        totals = {
            name: col(name) + coalesce(col("old")[name], lit(0))
            for name in ("drops", "lost_m")
        }
        action = (
            when(col("old").isNull(), "insert")
            .when(totals["drops"] == 0, "delete")
            .otherwise("update")
        )
        joined = corrections.join(previous_totals, "hour", "left")
        return joined.withColumns({**totals, "action": action, "load_no": lit(load_no)})
