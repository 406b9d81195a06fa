"""Build the dashboard's six serving tables from one set of observations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from spokewise.operators import battery, bikes, demand, stations
from spokewise.rules import FULL_RANGE_M, low_range_limit
from spokewise.schemas import RECORD_ORDER

DECAY_SUMMARY = "decay_summary"
DEMAND = "h3_demand"
IDLE_ALERTS = "idle_alerts"
STATION_CROWDING = "station_crowding"
GHOST_BIKES = "ghost_bikes"
STATION_CHURN = "station_churn"
# Table name prefix for the fleet-wide counterpart of a per-feed table.
FLEET_WIDE_PREFIX = "fleet_"


@dataclass(frozen=True)
class SummaryColumns:
    """Names of a serving table's entity, timestamp and primary metric columns."""

    item: str | None
    ts: str | None
    value: str


SUMMARY_COLUMNS = {
    DECAY_SUMMARY: SummaryColumns(None, "hour", "avg_decay_pct_h"),
    DEMAND: SummaryColumns("cell", None, "count"),
    IDLE_ALERTS: SummaryColumns("bike_id", "ts", "range_m"),
    STATION_CROWDING: SummaryColumns("station_id", None, "bikes"),
    GHOST_BIKES: SummaryColumns("bike_id", "ts", "range_m"),
    STATION_CHURN: SummaryColumns("station_id", None, "churn_rate"),
}
SERVING_TABLES = tuple(SUMMARY_COLUMNS)

# The demand table's cell id column is ``cell`` on the city grid and ``h3`` on the global grid.
DEMAND_GRIDS = {"city": demand.demand_by_cell, "h3": demand.demand_by_h3_cell}


@dataclass(frozen=True)
class FleetProfile:
    """Per-fleet configuration: full-battery range, demand grid and station list."""

    full_range_m: float = FULL_RANGE_M
    grid: str = "h3"
    stations: DataFrame | None = None

    def count_demand(
        self, observations: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Count observations per cell of the fleet's grid."""
        return DEMAND_GRIDS[self.grid](observations, by=by)

    def with_capacity(self, crowding: DataFrame) -> DataFrame:
        """Add ``capacity`` and ``pct_full`` to a crowding table if the fleet has a station list."""
        return (
            crowding
            if self.stations is None
            else stations.with_pct_full(crowding, self.stations)
        )

    @property
    def low_range_m(self) -> int:
        """The minimum range that does not trigger an alert."""
        return low_range_limit(self.full_range_m)


DEFAULT_FLEET = FleetProfile()
CITY_FLEET = FleetProfile(grid="city")


def serving_table(
    name: str,
    observations: DataFrame,
    as_of: datetime | Column,
    fleet: FleetProfile = DEFAULT_FLEET,
    tie_break: Sequence[str] = RECORD_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build one of :data:`SERVING_TABLES`, computed separately per group if ``by`` is given.

    ``as_of`` may be one of the ``by`` columns.
    """
    builders = {
        DECAY_SUMMARY: lambda: battery.decay_hourly(
            battery.range_drops(observations, fleet.full_range_m, tie_break, by), by=by
        ),
        DEMAND: lambda: fleet.count_demand(observations, by=by),
        IDLE_ALERTS: lambda: battery.low_range_alerts(
            observations, fleet.low_range_m, by
        ),
        STATION_CROWDING: lambda: fleet.with_capacity(
            stations.station_crowding(observations, by)
        ),
        GHOST_BIKES: lambda: bikes.ghost_bikes(
            bikes.get_latest_per_bike(observations, tie_break, by), as_of
        ),
        STATION_CHURN: lambda: stations.station_churn(observations, as_of, by=by),
    }
    return builders[name]()


def digest(tables: Mapping[str, DataFrame], history: DataFrame) -> DataFrame:
    """Union the serving tables in long format, plus one row with the row count of ``history``."""

    def to_long_format(
        name: str, table: DataFrame, columns: SummaryColumns
    ) -> DataFrame:
        return table.withColumnRenamed("h3", "cell").select(
            lit(name).alias("table_name"),
            (col(columns.item) if columns.item else lit(None))
            .cast("string")
            .alias("item"),
            (col(columns.ts) if columns.ts else lit(None))
            .cast("timestamp")
            .alias("ts"),
            col(columns.value).cast("double").alias("value"),
        )

    history_count = to_long_format(
        "telemetry", history.groupBy().count(), SummaryColumns(None, None, "count")
    )
    return reduce(
        DataFrame.unionByName,
        (to_long_format(name, tables[name], SUMMARY_COLUMNS[name]) for name in tables),
        history_count,
    )
