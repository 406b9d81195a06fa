"""Hourly forecast of the number of distinct bikes at each station."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    var_pop,
)

from spokewise.functions.times import (
    DAY,
    HOUR,
    hour_number,
    in_time_range,
    period_number,
    period_start,
)


def forecast_station_demand(
    observations: DataFrame, start: datetime, hours: int = 24, days: int = 7
) -> DataFrame:
    """Return ``predicted`` and ``actual`` distinct bikes per station for up to 24 hours from the hour ``start``.

    The forecast is the station's hour-of-day mean over the preceding ``days``, shrunk towards its
    overall mean by the fraction of the hourly variance attributable to noise (James-Stein shrinkage).
    Stations with no rows in that lookback window are omitted. Rows from ``start`` on only affect ``actual``.
    """
    if not 1 <= hours <= 24 or days < 2:
        raise ValueError(
            "a forecast covers 1 to 24 hours and needs at least 2 days to learn from"
        )
    start_hour = hour_number(start)
    time_filter = in_time_range(col("ts"), start - days * DAY, start + hours * HOUR)
    demand = (
        observations.filter(time_filter & col("station_id").isNotNull())
        .groupBy("station_id", (period_number("ts", HOUR) - start_hour).alias("offset"))
        .agg(count_distinct("bike_id").alias("bikes"))
    )
    # Each station's map is bounded: at most one entry per hour in the time range.
    demand_by_offset = map_from_entries(collect_list(struct("offset", "bikes")))
    stations = demand.groupBy("station_id").agg(
        demand_by_offset.alias("demand"), F.min("offset").alias("seen_from")
    )
    slots = stations.filter(col("seen_from") < 0).withColumn(
        "slot", explode(sequence(lit(0), lit(23)))
    )

    def get_lagged_demand(lag_days: int) -> Column:
        return coalesce(
            try_element_at("demand", (col("slot") - 24 * lag_days).cast("long")), lit(0)
        )

    lagged_demand = [get_lagged_demand(day) for day in range(1, days + 1)]
    slots = slots.select(
        "station_id",
        "slot",
        get_lagged_demand(0).alias("actual"),
        (sum(lagged_demand) / days).alias("mean"),
        (sum(count * count for count in lagged_demand) / days).alias("mean_square"),
    )
    station_window = Window.partitionBy("station_id")
    slot_mean = col("mean")
    station_mean = avg(slot_mean).over(station_window)
    between_slot_var = var_pop(slot_mean).over(station_window)
    noise_var = avg(col("mean_square") - slot_mean * slot_mean).over(station_window) / (
        days - 1
    )
    slot_weight = least(
        greatest(1 - try_divide(noise_var, between_slot_var), lit(0.0)), lit(1.0)
    )
    hour = period_start(col("slot").cast("long") + start_hour, HOUR)
    return (
        slots.withColumn(
            "predicted", (1 - slot_weight) * station_mean + slot_weight * slot_mean
        )
        .filter(col("slot") < hours)
        .select("station_id", hour.alias("hour"), "actual", "predicted")
    )
