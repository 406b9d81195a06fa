"""Point-in-time station metrics for each past hour.

Neither function explodes a row to every hour it contributes to. Each row instead emits a positive
delta at the start of its interval and a negative delta at the end; running sums per station
then give the hourly metrics. Timestamps outside the requested range are first clamped to its bounds,
so no window partition holds more than one row per hour.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spokewise.functions.times import (
    HOUR,
    hour_number,
    as_timestamp_column,
    period_number,
    period_start,
    add_duration,
)
from spokewise.operators.stations import with_churn_rate
from spokewise.operators.timeline import is_report, latest_report_agg
from spokewise.rules import CHURN_LOOKBACK, GHOST_THRESHOLD, LOW_RANGE_M


def station_churn_rolling(
    observations: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    lookback: timedelta = CHURN_LOOKBACK,
) -> DataFrame:
    """Compute exact station churn ``as_of`` each whole hour in a range, using the rows before that hour."""
    if lookback % HOUR or lookback < HOUR:
        raise ValueError(f"lookback must be a whole number of hours, not {lookback}")
    first = hour_number(first_hour)
    last = hour_number(last_hour)
    lookback_hours = lookback // HOUR
    valid_from = greatest(period_number("ts", HOUR) + 1, lit(first - lookback_hours))
    event_counts = (
        observations.filter(col("ts") < as_timestamp_column(last_hour))
        .groupBy("station_id", "bike_id", valid_from.alias("hour_no"))
        .count()
    )
    hour_no = col("hour_no")
    row_count = col("count")
    next_seen_hour = lead(hour_no).over(
        Window.partitionBy("station_id", "bike_id").orderBy(hour_no)
    )
    hourly_metrics = _sum_intervals_by_hour(
        event_counts.withColumn(
            "superseded", least(next_seen_hour, hour_no + lookback_hours)
        ),
        [
            (
                hour_no,
                {"distinct_bikes_24h": col("bike_id").isNotNull()},
                col("superseded"),
            ),
            (hour_no, {"events_24h": row_count}, hour_no + lookback_hours),
            (hour_no, {"current_bikes": row_count}, lit(last + 1)),
        ],
        present="events_24h",
        hours=range(first, last + 1),
    )
    return with_churn_rate(hourly_metrics.withColumnRenamed("hour", "as_of"))


def station_occupancy_hourly(
    observations: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    low_range_m: int = LOW_RANGE_M,
    ghost_after: timedelta = GHOST_THRESHOLD,
) -> DataFrame:
    """Count total, low-range and ghost bikes per station, using each bike's latest report as of each whole hour."""
    first = hour_number(first_hour)
    last = hour_number(last_hour)
    ceil_hour = period_number(add_duration("ts", -timedelta(microseconds=1)), HOUR) + 1
    states = (
        observations.filter(is_report() & (col("ts") <= as_timestamp_column(last_hour)))
        .groupBy("bike_id", greatest(ceil_hour, lit(first)).alias("hour_no"))
        .agg(latest_report_agg(["station_id", "range_m"]).alias("state"))
    )
    hour_no = col("hour_no")
    valid_until = col("until")
    next_report_hour = lead(hour_no, default=last + 1).over(
        Window.partitionBy("bike_id").orderBy(hour_no)
    )
    ghost_from = greatest(
        period_number(add_duration("ts", ghost_after), HOUR) + 1, hour_no
    )
    return _sum_intervals_by_hour(
        states.select("hour_no", "state.*", next_report_hour.alias("until")),
        [
            (
                hour_no,
                {"bikes": lit(1), "low_range_bikes": col("range_m") < low_range_m},
                valid_until,
            ),
            (ghost_from, {"ghost_bikes": lit(1)}, valid_until),
        ],
        present="bikes",
        hours=range(first, last + 1),
    )


def _sum_intervals_by_hour(
    df: DataFrame,
    intervals: Sequence[tuple[Column, dict[str, Column], Column]],
    present: str,
    hours: range,
) -> DataFrame:
    """Sum amounts per station and hour, keeping the hours where the metric named by ``present`` is positive.

    For each interval ``(start, amounts, end)``, a row adds the amounts to the metrics of the same names
    from hour number ``start`` (inclusive) to ``end`` (exclusive).
    """
    metric_names = [name for _, amounts, _ in intervals for name in amounts]

    def build_delta(hour_no: Column, amounts: dict[str, Column], sign: int) -> Column:
        values = (
            sign * coalesce(lit(amounts.get(name)).cast("long"), lit(0))
            for name in metric_names
        )
        return struct(
            hour_no.alias("hour_no"),
            *(value.alias(name) for name, value in zip(metric_names, values)),
        )

    deltas = [
        when(start < end, build_delta(hour_no, amounts, sign))
        for start, amounts, end in intervals
        for hour_no, sign in ((start, 1), (end, -1))
    ]
    net_deltas = (
        df.select("station_id", inline(array(*deltas)))
        .filter(col("hour_no") < hours.stop)
        .groupBy("station_id", "hour_no")
        .agg(*(F.sum(name).alias(name) for name in metric_names))
    )
    station_window = Window.partitionBy("station_id").orderBy("hour_no")
    running_totals = net_deltas.select(
        "station_id",
        greatest("hour_no", lit(hours.start)).alias("since"),
        (lead("hour_no", default=hours.stop).over(station_window) - 1).alias("through"),
        *(F.sum(name).over(station_window).alias(name) for name in metric_names),
    ).filter((col(present) > 0) & (col("since") <= col("through")))
    hourly = running_totals.withColumn("hour_no", explode(sequence("since", "through")))
    return hourly.select(
        period_start(col("hour_no"), HOUR).alias("hour"), "station_id", *metric_names
    )
