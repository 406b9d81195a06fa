"""Station metrics: crowding, bike churn and dwell time."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from spokewise.functions.times import MINUTE, elapsed, as_timestamp_column, add_duration
from spokewise.operators.skew import skew_join
from spokewise.operators.timeline import aggregate_runs, with_adjacent_reports
from spokewise.rules import CHURN_LOOKBACK
from spokewise.schemas import POLL


def is_docked() -> Column:
    """Return true if ``station_id`` is non-empty, false if it is empty and null if it is null."""
    return col("station_id") != ""


def station_crowding(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per station as ``bikes``. Rows without a station form their own group."""
    return observations.groupBy(*by, "station_id").agg(count("*").alias("bikes"))


def crowding_with_expired(observations: DataFrame, expired: DataFrame) -> DataFrame:
    """Compute :func:`station_crowding` over a history, including the ``expired_rows`` already removed from it."""
    counts = observations.select("station_id", lit(1).alias("expired_rows"))
    combined = counts.unionByName(expired.select(*counts.columns))
    return combined.groupBy("station_id").agg(F.sum("expired_rows").alias("bikes"))


def crowding_by_poll(snapshots: DataFrame) -> DataFrame:
    """Count ``bikes`` per feed, poll and station, deduplicating polls that were delivered more than once."""
    polls = snapshots.select(
        *POLL, col("features.properties.station_id").alias("listed")
    )
    exploded = polls.distinct().select(*POLL, explode("listed").alias("station_id"))
    return station_crowding(exploded, by=POLL)


def get_station_capacities(stations: DataFrame) -> DataFrame:
    """Return each station's maximum positive ``capacity``, omitting stations that have none."""
    return (
        stations.filter(col("capacity") > 0)
        .groupBy("station_id")
        .agg(F.max("capacity").alias("capacity"))
    )


def with_pct_full(crowding: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's ``capacity`` and ``pct_full``; both are null if the capacity is unknown."""
    return skew_join(
        crowding, get_station_capacities(stations), ["station_id"], "left"
    ).select(
        *crowding.columns,
        "capacity",
        (100 * col("bikes") / col("capacity")).alias("pct_full")
    )


def with_churn_rate(counts: DataFrame) -> DataFrame:
    """Add ``churn_rate``. Rows without a station have no inventory, so their ``current_bikes`` and rate are null."""
    current_bikes = when(col("station_id").isNotNull(), col("current_bikes"))
    return counts.withColumns(
        {
            "current_bikes": current_bikes,
            "churn_rate": col("distinct_bikes_24h") / current_bikes,
        }
    )


def station_churn(
    observations: DataFrame,
    as_of: datetime | Column | None = None,
    lookback: timedelta = CHURN_LOOKBACK,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute churn for each station with recent rows: distinct recent bikes divided by its all-time row count.

    Recent means at or after ``as_of`` minus ``lookback``, with no upper bound. The numerator and
    denominator come from a single scan and aggregation.
    """
    is_recent = _is_recent(as_of, lookback)
    counts = observations.groupBy(*by, "station_id").agg(
        count_distinct(when(is_recent, col("bike_id"))).alias("distinct_bikes_24h"),
        count_if(is_recent).alias("events_24h"),
        count("*").alias("current_bikes"),
    )
    return with_churn_rate(counts.filter(col("events_24h") > 0))


def churn_against(
    observations: DataFrame,
    crowding: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = CHURN_LOOKBACK,
) -> DataFrame:
    """Compute churn like :func:`station_churn`, using ``bikes`` from ``crowding`` as the denominator.

    Only recent observations are needed, so the time filter is pushed down to the scan.
    """
    return churn_from_event_counts(
        count_station_bike_events(observations.filter(_is_recent(as_of, lookback))),
        crowding,
    )


def count_station_bike_events(
    observations: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Count rows per station and bike as ``events``. Unlike distinct counts, these are additive and retractable."""
    return observations.groupBy("station_id", "bike_id").agg(
        F.sum(lit(weight)).alias("events")
    )


def churn_from_event_counts(
    recent_event_counts: DataFrame, crowding: DataFrame
) -> DataFrame:
    """Compute station churn from :func:`count_station_bike_events` over recent rows and ``bikes`` from ``crowding``."""
    recent_activity = recent_event_counts.groupBy("station_id").agg(
        count("bike_id").alias("distinct_bikes_24h"),
        F.sum("events").alias("events_24h"),
    )
    bike_counts = crowding.select("station_id", col("bikes").alias("current_bikes"))
    return with_churn_rate(recent_activity.join(bike_counts, "station_id", "left"))


def station_stays(observations: DataFrame) -> DataFrame:
    """Sessionize each bike's consecutive reports at one station into stays; ``left_ts`` is its next report's time."""
    stays = aggregate_runs(
        with_adjacent_reports(observations, ["station_id"]).filter(is_docked()),
        opens=~col("station_id").eqNullSafe(col("prev_station_id")),
        measures={
            "arrived_ts": (F.min, "ts"),
            "last": (F.max, struct("ts", "next_ts", "station_id")),
            "reports": (F.sum, lit(1)),
        },
    )
    return stays.select(
        "bike_id",
        "last.station_id",
        "arrived_ts",
        col("last.ts").alias("last_ts"),
        col("last.next_ts").alias("left_ts"),
        "reports",
        elapsed("arrived_ts", "last.ts", MINUTE).alias("minutes"),
    )


def _is_recent(as_of: datetime | Column | None, lookback: timedelta) -> Column:
    return col("ts") >= add_duration(as_timestamp_column(as_of), -lookback)
