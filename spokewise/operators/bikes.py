"""Per-bike state: last known position and detection of ghost (non-reporting) and idle bikes."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, struct, when

from spokewise.functions.geo import distance_m, has_gps_fix
from spokewise.functions.times import (
    HOUR,
    elapsed,
    as_timestamp_column,
    period_number,
    add_duration,
)
from spokewise.operators.timeline import with_adjacent_reports, with_final_report
from spokewise.rules import GHOST_THRESHOLD, LOW_RANGE_M
from spokewise.schemas import OBSERVATION_COLUMNS, READINGS, RECORD_ORDER


def get_latest_rows(
    observations: DataFrame,
    tie_break: Sequence[str] = RECORD_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest full row per bike, ordered by ``ts`` and then ``tie_break``. Nulls sort lowest.

    Uses an aggregation rather than a ranking window, so it is partially aggregated before the shuffle,
    can be reapplied to its own output, and supports streaming DataFrames.
    """
    keys = [*by, "bike_id"]
    value_cols = [
        name for name in observations.columns if name not in (*keys, "ts", *tie_break)
    ]
    latest = observations.groupBy(*keys).agg(
        F.max(struct("ts", *tie_break, *value_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*observations.columns)


def get_latest_per_bike(
    observations: DataFrame,
    tie_break: Sequence[str] = RECORD_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest observation for each bike. Rows with a null ``bike_id`` are treated as one bike."""
    df = observations.select(*by, *OBSERVATION_COLUMNS, *tie_break)
    return get_latest_rows(df, tie_break, by).drop(*tie_break)


def is_stale(
    as_of: datetime | Column | None = None, threshold: timedelta = GHOST_THRESHOLD
) -> Column:
    """True if ``ts`` is strictly more than ``threshold`` before ``as_of``."""
    return col("ts") < add_duration(as_timestamp_column(as_of), -threshold)


def ghost_bikes(
    latest: DataFrame,
    as_of: datetime | Column | None = None,
    threshold: timedelta = GHOST_THRESHOLD,
) -> DataFrame:
    """Filter :func:`get_latest_per_bike` output to bikes that have not reported for more than ``threshold``."""
    return latest.filter(is_stale(as_of, threshold))


def ghost_episodes(
    observations: DataFrame,
    as_of: datetime | None = None,
    threshold: timedelta = GHOST_THRESHOLD,
) -> DataFrame:
    """Return reporting gaps longer than ``threshold`` up to ``as_of``. ``next_ts`` is null for ongoing gaps.

    Such a gap cannot fit inside a period of length ``threshold``, so each bike's reports are first
    aggregated to the first and last timestamp per period, regardless of reporting frequency.
    """
    as_of_ts = as_timestamp_column(as_of)
    periods = (
        observations.filter(col("bike_id").isNotNull() & (col("ts") <= as_of_ts))
        .groupBy("bike_id", period_number("ts", threshold))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    next_ts = lead("first_ts").over(Window.partitionBy("bike_id").orderBy("first_ts"))
    gap_end = coalesce("next_ts", as_of_ts)
    return (
        periods.select("bike_id", "last_ts", next_ts.alias("next_ts"))
        .filter(gap_end > add_duration("last_ts", threshold))
        .withColumn("silent_hours", elapsed("last_ts", gap_end, HOUR))
    )


def idle_bikes(
    observations: DataFrame,
    radius_m: float = 50.0,
    threshold: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return bikes whose latest reports stay within ``radius_m`` of their last position for over ``threshold``."""
    reports = with_final_report(
        with_adjacent_reports(observations, READINGS, keep=has_gps_fix()), READINGS
    )
    is_outside_radius = distance_m("lon", "lat", "final.lon", "final.lat") > radius_m
    idle_periods = reports.groupBy("bike_id", "final").agg(
        coalesce(F.max(when(is_outside_radius, col("next_ts"))), F.min("ts")).alias(
            "idle_since"
        )
    )
    return idle_periods.filter(
        col("final.ts") > add_duration("idle_since", threshold)
    ).select(
        "bike_id",
        "idle_since",
        col("final.ts").alias("last_ts"),
        elapsed("idle_since", "final.ts", HOUR).alias("idle_hours"),
        *(f"final.{name}" for name in READINGS),
    )


def service_worklist(
    observations: DataFrame,
    as_of: datetime | None = None,
    ghost_threshold: timedelta = GHOST_THRESHOLD,
    low_range_m: int = LOW_RANGE_M,
    tie_break: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Return bikes that are currently stale or low on range, with their last valid position.

    The position can be older than the latest report if that report has no GPS fix.
    """
    bikes = (
        observations.filter(col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(
            F.max(struct("ts", *tie_break, "range_m", "station_id")).alias("latest"),
            F.max(when(has_gps_fix(), struct("ts", *tie_break, "lon", "lat"))).alias(
                "located"
            ),
        )
        .select("bike_id", "latest.*", "located")
    )
    is_ghost = is_stale(as_of, ghost_threshold)
    is_low = col("range_m") < low_range_m
    return bikes.filter(is_ghost | is_low).select(
        "bike_id",
        when(is_ghost & is_low, "both")
        .when(is_ghost, "ghost")
        .otherwise("low_range")
        .alias("reason"),
        "ts",
        "range_m",
        "station_id",
        "located.lon",
        "located.lat",
        col("located.ts").alias("located_ts"),
    )
