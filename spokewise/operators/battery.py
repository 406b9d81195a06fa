"""Battery analytics: discharge rates, low-range alerts and time until recharge.

Functions that accept ``by`` process each group of those columns as an independent history.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    unix_seconds,
)

from spokewise.functions.times import (
    HOUR,
    elapsed,
    hour_start,
    period_number,
    period_start,
    utc_date,
)
from spokewise.operators.ranking import exact_median
from spokewise.operators.timeline import (
    aggregate_runs,
    with_adjacent_reports,
    get_time_transitions,
)
from spokewise.rules import FULL_RANGE_M, LOW_RANGE_M, MIN_CHARGE_M, low_range_limit
from spokewise.schemas import OBSERVATION_COLUMNS, RECORD_ORDER
from spokewise.workspace import materialize

# Scales a median absolute deviation to a standard deviation (Iglewicz and Hoaglin's modified z-score).
_MODIFIED_Z_FACTOR = 0.6745


def range_drops(
    observations: DataFrame,
    full_range_m: float = FULL_RANGE_M,
    tie_break: Sequence[str] = RECORD_ORDER,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return observations with a lower range and a later epoch second than the bike's previous observation.

    ``d_m`` is the (negative) change in metres; ``d_s`` and ``d_h`` are the elapsed time in whole
    seconds and in hours. ``decay_pct_h`` is the loss as a percentage of the full range; despite its
    name it is not divided by elapsed time. ``carry`` lists additional columns to pass through.
    """
    keys = [*by, "bike_id"]
    series = observations.select(*keys, "ts", *tie_break, "range_m", *carry)
    deltas = get_time_transitions(series, keys, tie_break).select(
        *series.columns,
        col("prev_range_m").alias("prev_range"),
        "prev_ts",
        (col("range_m") - col("prev_range_m")).alias("d_m"),
        (unix_seconds("ts") - unix_seconds("prev_ts")).alias("d_s"),
    )
    return deltas.filter(
        (col("range_m") < col("prev_range")) & (col("d_s") > 0)
    ).withColumns(
        {"d_h": col("d_s") / 3600, "decay_pct_h": -col("d_m") / full_range_m * 100}
    )


def decay_hourly(
    drops: DataFrame,
    per_hour: bool = False,
    period: timedelta = HOUR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the mean loss per drop for each ``period``, or the mean loss per elapsed hour if ``per_hour``."""
    decay = col("decay_pct_h") / col("d_h") if per_hour else col("decay_pct_h")
    start = period_start(period_number("ts", period), period)
    return drops.groupBy(*by, start.alias("hour")).agg(
        avg(decay).alias("avg_decay_pct_h")
    )


def decay_totals(drops: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Sum ``drops`` and ``lost_m`` per ``hour``. Unlike means, these merge exactly across incremental loads."""
    return drops.groupBy(hour_start("ts").alias("hour")).agg(
        F.sum(lit(weight)).alias("drops"), F.sum(-col("d_m") * weight).alias("lost_m")
    )


def mean_decay(full_range_m: float = FULL_RANGE_M) -> Column:
    """Compute ``avg_decay_pct_h`` from the columns of :func:`decay_totals`; null if there are no drops."""
    return (try_divide("lost_m", "drops") / full_range_m * 100).alias("avg_decay_pct_h")


def decay_by_bike(drops: DataFrame, full_range_m: float = FULL_RANGE_M) -> DataFrame:
    """Return the total range loss, elapsed time, loss rate and largest drop for each non-null ``bike_id``."""
    lost_m = F.sum(-col("d_m"))
    hours = F.sum("d_s") / 3600
    return (
        drops.filter(col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(
            count("*").alias("drops"),
            lost_m.alias("lost_m"),
            hours.alias("hours"),
            (lost_m / full_range_m * 100 / hours).alias("pct_per_hour"),
            F.max(-col("d_m")).alias("worst_drop_m"),
        )
    )


def low_range_alerts(
    observations: DataFrame, low_range_m: int = LOW_RANGE_M, by: Sequence[str] = ()
) -> DataFrame:
    """Return all observations with a range below ``low_range_m``, regardless of age."""
    return observations.filter(col("range_m") < low_range_m).select(
        *by, *OBSERVATION_COLUMNS
    )


def is_low_range_onset(low_range_m: int = LOW_RANGE_M) -> Column:
    """True for a low-range report whose previous report, if any, was not low. Requires ``prev_range_m``."""
    was_low = coalesce(col("prev_range_m") < low_range_m, lit(False))
    return (col("range_m") < low_range_m) & ~was_low


def low_range_episodes(
    observations: DataFrame, low_range_m: int = LOW_RANGE_M
) -> DataFrame:
    """Group each bike's consecutive low-range reports into episodes, with the time to the next non-low report."""
    reports = with_adjacent_reports(
        observations, ["range_m"], keep=col("range_m").isNotNull()
    )
    episodes = aggregate_runs(
        reports.filter(col("range_m") < low_range_m),
        opens=is_low_range_onset(low_range_m),
        measures={
            "start_ts": (F.min, "ts"),
            "reports": (F.sum, lit(1)),
            "min_range_m": (F.min, "range_m"),
            "last": (F.max, struct("ts", "next_ts")),
        },
    )
    return episodes.select(
        "bike_id",
        "start_ts",
        "reports",
        "min_range_m",
        col("last.next_ts").alias("recovered_ts"),
        elapsed("start_ts", "last.next_ts", HOUR).alias("hours_to_recover"),
    )


def discharge_cycles(
    observations: DataFrame,
    full_range_m: int = FULL_RANGE_M,
    min_charge_m: int = MIN_CHARGE_M,
) -> DataFrame:
    """Split each bike's history into cycles at range gains of at least ``min_charge_m`` (charge or battery swap).

    Out-of-bounds range values are filtered out first, so sensor error codes are not mistaken for charges.
    """
    reports = with_adjacent_reports(
        observations, ["range_m"], keep=col("range_m").between(0, full_range_m)
    )
    report = struct("ts", "range_m", "next_ts")
    cycles = aggregate_runs(
        reports,
        opens=col("prev_ts").isNull()
        | (col("range_m") - col("prev_range_m") >= min_charge_m),
        measures={
            "first": (F.min, report),
            "last": (F.max, report),
            "reports": (F.sum, lit(1)),
        },
    )
    return cycles.select(
        "bike_id",
        col("run_no").alias("cycle_no"),
        col("first.ts").alias("start_ts"),
        col("last.ts").alias("end_ts"),
        col("first.range_m").alias("start_range_m"),
        col("last.range_m").alias("end_range_m"),
        "reports",
        col("last.next_ts").isNull().alias("is_open"),
    )


def charges_daily(
    observations: DataFrame,
    full_range_m: int = FULL_RANGE_M,
    min_charge_m: int = MIN_CHARGE_M,
) -> DataFrame:
    """Aggregate the charges that start :func:`discharge_cycles` by date and station of the first post-charge report.

    A charge is ``too_late`` if the bike was already low on range, and ``too_early`` if it was at least half full.
    """
    reports = with_adjacent_reports(
        observations,
        ["range_m", "station_id"],
        keep=col("range_m").between(0, full_range_m),
    )
    prev_range = col("prev_range_m")
    range_gain = col("range_m") - col("prev_range_m")
    return (
        reports.filter(range_gain >= min_charge_m)
        .groupBy(utc_date("ts").alias("ts_date"), "station_id")
        .agg(
            count("*").alias("charges"),
            count_if(prev_range < low_range_limit(full_range_m)).alias("too_late"),
            count_if(2 * prev_range >= full_range_m).alias("too_early"),
            F.sum(range_gain).alias("gained_m"),
        )
    )


def battery_outliers(
    trips: DataFrame,
    full_range_m: int = FULL_RANGE_M,
    min_trips: int = 3,
    max_score: float = 3.5,
) -> DataFrame:
    """Score each bike's median range consumption per metre against the fleet and flag high outliers.

    The score is the modified z-score, which uses medians so that outliers do not skew the baseline.
    It is null if more than half of the bikes have identical consumption.
    """
    range_used = col("range_used_m")
    consumption = trips.filter((range_used > 0) & (range_used <= full_range_m)).select(
        "bike_id", (range_used / col("distance_m")).alias("use")
    )
    bike_stats = materialize(
        exact_median(materialize(consumption), ["bike_id"], "use")
        .select(
            "bike_id", col("count").alias("trips"), col("median").alias("use_per_m")
        )
        .filter(col("trips") >= min_trips)
    )

    def compute_fleet_median(value: Column) -> Column:
        median_row = exact_median(
            bike_stats.select(value.alias("value")), [], "value"
        ).first()
        return lit(median_row and median_row["median"]).cast("double")

    deviation = col("use_per_m") - compute_fleet_median(col("use_per_m"))
    score = try_divide(
        _MODIFIED_Z_FACTOR * deviation, compute_fleet_median(F.abs(deviation))
    )
    return bike_stats.withColumns(
        {"score": score, "is_outlier": coalesce(score > max_score, lit(False))}
    )
