"""Infer trips from consecutive positions, since feeds report bike locations but not rides."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from spokewise.functions.geo import distance_m, has_gps_fix
from spokewise.functions.times import HOUR, MINUTE, elapsed, utc_date
from spokewise.operators.timeline import (
    aggregate_runs,
    is_report,
    with_adjacent_reports,
)
from spokewise.schemas import READINGS


@dataclass(frozen=True)
class RideRules:
    """Thresholds that classify a step between two reports as riding, not GPS drift, a data gap or van transport."""

    min_step_m: float = 50.0
    max_step_time: timedelta = timedelta(minutes=15)
    max_speed_kmh: float = 60.0

    def is_ridden(self, metres: Column, hours: Column) -> Column:
        """Return whether a step of this distance and duration counts as riding; false if either is null."""
        within_thresholds = (
            (hours <= self.max_step_time / HOUR)
            & (metres > self.min_step_m)
            & (metres / 1000 <= self.max_speed_kmh * hours)
        )
        return coalesce(within_thresholds, lit(False))


RIDE_RULES = RideRules()


def step_metres() -> Column:
    """Return the distance in metres from the previous report."""
    return distance_m("prev_lon", "prev_lat", "lon", "lat")


def step_hours() -> Column:
    """Return the hours elapsed since the previous report."""
    return elapsed("prev_ts", "ts", HOUR)


def inferred_trips(observations: DataFrame, rules: RideRules = RIDE_RULES) -> DataFrame:
    """Sessionize consecutive ridden steps into one row per trip, with its endpoints, distance and range used."""
    reports = with_adjacent_reports(observations, READINGS, keep=has_gps_fix())
    ridden_from_prev = rules.is_ridden(step_metres(), step_hours())
    ridden_to_next = rules.is_ridden(
        distance_m("lon", "lat", "next_lon", "next_lat"), elapsed("ts", "next_ts", HOUR)
    )
    report = struct("ts", "station_id", "range_m")
    trips = aggregate_runs(
        reports.filter(ridden_from_prev | ridden_to_next).withColumn(
            "ridden_m", when(ridden_from_prev, step_metres())
        ),
        opens=col("ridden_m").isNull(),
        measures={
            "first": (F.min, report),
            "last": (F.max, report),
            "reports": (F.sum, lit(1)),
            "distance_m": (F.sum, "ridden_m"),
        },
    )
    return trips.select(
        "bike_id",
        col("first.ts").alias("start_ts"),
        col("last.ts").alias("end_ts"),
        col("first.station_id").alias("start_station_id"),
        col("last.station_id").alias("end_station_id"),
        (col("reports") - 1).alias("steps"),
        "distance_m",
        (col("first.range_m") - col("last.range_m")).alias("range_used_m"),
    )


def bike_daily_usage(observations: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate reports and trips per bike and UTC date. Each trip is attributed entirely to its start date."""
    daily_reports = (
        observations.filter(is_report())
        .groupBy("bike_id", utc_date("ts").alias("ts_date"))
        .agg(count_distinct("ts").alias("reports"))
    )
    daily_trips = trips.groupBy("bike_id", utc_date("start_ts").alias("ts_date")).agg(
        count("*").alias("trips"),
        F.sum("distance_m").alias("distance_m"),
        F.sum(elapsed("start_ts", "end_ts", MINUTE)).alias("ride_minutes"),
    )
    return daily_reports.join(daily_trips, ["bike_id", "ts_date"], "left").fillna(
        0, ["trips", "distance_m", "ride_minutes"]
    )


def detect_position_jumps(
    observations: DataFrame,
    min_jump_m: float = 500.0,
    max_speed_kmh: float = RIDE_RULES.max_speed_kmh,
) -> DataFrame:
    """Return steps exceeding both the distance and speed thresholds. A GPS outlier yields two rows: out and back."""
    steps = with_adjacent_reports(
        observations, ["lon", "lat"], keep=has_gps_fix()
    ).select("bike_id", "prev_ts", "ts", step_metres().alias("distance_m"))
    steps = steps.withColumn("speed_kmh", col("distance_m") / 1000 / step_hours())
    return steps.filter(
        (col("distance_m") > min_jump_m) & (col("speed_kmh") > max_speed_kmh)
    )
