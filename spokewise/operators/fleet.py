"""Fleet-wide aggregates: daily KPIs, approximate distinct counts and quantiles, and heavy hitters."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    explode,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    stack,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from spokewise.functions.times import (
    HOUR,
    hour_start,
    period_number,
    period_start,
    utc_date,
)
from spokewise.rules import CHURN_LOOKBACK, LOW_RANGE_M
from spokewise.workspace import materialize

# 2^12 registers give a standard error of 1.6%. Small sets are stored as lists, so their counts are nearly exact.
_HLL_LG_CONFIG_K = 12


def fleet_kpis_daily(
    observations: DataFrame, drops: DataFrame, low_range_m: int = LOW_RANGE_M
) -> DataFrame:
    """Compute fleet size, docking, low-battery and battery decay metrics per UTC date.

    Bikes and stations are counted in separate column-pruned scans, because a single aggregation with
    three distinct counts would expand every row into four.
    """
    with_date = observations.filter(col("ts").isNotNull()).withColumn(
        "ts_date", utc_date("ts")
    )
    bike_stats = (
        with_date.groupBy("ts_date", "bike_id")
        .agg(F.min("range_m").alias("least_range_m"))
        .groupBy("ts_date")
        .agg(
            count("bike_id").alias("bikes"),
            count(when(col("least_range_m") < low_range_m, col("bike_id"))).alias(
                "low_range_bikes"
            ),
        )
    )
    docking_stats = with_date.groupBy("ts_date").agg(
        count("*").alias("observations"),
        count_distinct("station_id").alias("stations"),
        (100 * count("station_id") / count("*")).alias("docked_pct"),
    )
    decay_stats = drops.groupBy(utc_date("ts").alias("ts_date")).agg(
        count("*").alias("drops"), avg("decay_pct_h").alias("avg_decay_pct_h")
    )
    daily_kpis = (
        docking_stats.join(bike_stats, "ts_date")
        .join(decay_stats, "ts_date", "left")
        .fillna(0, ["drops"])
    )
    return daily_kpis.select(
        "ts_date",
        "observations",
        "bikes",
        "low_range_bikes",
        "stations",
        "docked_pct",
        "drops",
        "avg_decay_pct_h",
    )


def build_bike_sketches(observations: DataFrame, period: Column) -> DataFrame:
    """Count ``observations`` and build a mergeable HyperLogLog ``sketch`` of bike IDs per station and ``period``."""
    # Hash the IDs first because the sketch ignores empty strings.
    bike_hash = when(col("bike_id").isNotNull(), xxhash64("bike_id"))
    grouped = observations.filter(col("ts").isNotNull()).groupBy(
        "station_id", period.alias("period"), bike_hash.alias("bike")
    )
    return (
        grouped.count()
        .groupBy("station_id", "period")
        .agg(
            F.sum("count").alias("observations"),
            hll_sketch_agg("bike", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def distinct_bikes_rollup(observations: DataFrame) -> DataFrame:
    """Estimate distinct bikes per station and day, per station, per day and overall.

    The observations are scanned once; coarser levels merge the station-day sketches.
    """
    levels = lit(["station_day", "station", "day", "all"])
    return (
        build_bike_sketches(observations, utc_date("ts"))
        .cube("station_id", "period")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("observations").alias("observations"),
            _merged_estimate().alias("bikes"),
        )
        .select(
            "level",
            "station_id",
            col("period").alias("ts_date"),
            "observations",
            "bikes",
        )
    )


def sliding_station_churn(
    hourly_sketches: DataFrame, window_duration: timedelta = CHURN_LOOKBACK
) -> DataFrame:
    """Count rows and estimate distinct bikes per station in windows of ``window_duration`` that slide hourly.

    Time is split into blocks of that duration, so each window is a suffix of one block plus a prefix of the next.
    Suffixes and prefixes are cumulative unions that merge each hour once, however many windows contain it.
    """
    block_hours = window_duration // HOUR
    block = col("block")
    start = col("start")
    start_hours = explode(sequence(block * block_hours, (block + 1) * block_hours - 1))
    at_start, at_end = (
        try_element_at("hours", hour_index)
        for hour_index in (start, start + block_hours)
    )
    boundaries = (
        _group_hours_by_block(hourly_sketches, block_hours)
        .withColumn("start", start_hours)
        .select(
            "station_id", block, start, at_start.alias("first"), at_end.alias("beyond")
        )
    )
    block_window = Window.partitionBy("station_id", block)
    suffix = block_window.orderBy(start.desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix = block_window.orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    suffix_count = F.sum("first.observations").over(suffix)
    prefix_count = F.sum("beyond.observations").over(prefix)
    sketch = hll_union(
        hll_union_agg("first.sketch").over(suffix),
        hll_union_agg("beyond.sketch").over(prefix),
    )
    windows = boundaries.select(
        period_start(start, HOUR).alias("window_start"),
        "station_id",
        coalesce(suffix_count + prefix_count, suffix_count, prefix_count).alias(
            "events_24h"
        ),
        hll_sketch_estimate(sketch).alias("distinct_bikes_24h"),
    )
    return windows.filter(col("events_24h").isNotNull())


def range_quantiles_hourly(
    observations: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate hourly percentiles of the remaining range, with a relative rank error of at most ``1 / accuracy``."""
    hourly_stats = (
        observations.filter(col("ts").isNotNull() & col("range_m").isNotNull())
        .groupBy(hour_start("ts").alias("hour"))
        .agg(
            count("*").alias("observations"),
            percentile_approx(
                "range_m", [pct / 100 for pct in percentiles], accuracy
            ).alias("values"),
        )
    )
    percentile_columns = (
        get("values", index).alias(f"p{pct:02d}_m")
        for index, pct in enumerate(percentiles)
    )
    return hourly_stats.select("hour", "observations", *percentile_columns)


def heavy_reporters(observations: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return the bikes and stations that account for at least ``min_percent`` of all rows, with exact counts."""
    ids = explode(
        create_map(lit("bike"), "bike_id", lit("station"), "station_id")
    ).alias("kind", "id")
    counts = materialize(
        observations.select(ids)
        .groupBy("kind", "id")
        .agg(count("*").alias("observations"))
    )
    total = counts.filter(col("kind") == "bike").agg(F.sum("observations")).scalar()
    return counts.filter(
        col("id").isNotNull() & (100 * col("observations") >= min_percent * total)
    )


def _group_hours_by_block(hourly_sketches: DataFrame, block_hours: int) -> DataFrame:
    """Build an ``hours`` map per station and ``block``, keyed by hour index and covering that block and the next.

    A busy station may have many sketches for the same hour, so these are merged first to bound the map size.
    """
    hour_index = period_number("period", HOUR).alias("hour_no")
    merged = struct(
        F.sum("observations").alias("observations"),
        hll_union_agg("sketch").alias("sketch"),
    )
    hourly = (
        hourly_sketches.dropna(subset="period")
        .groupBy("station_id", hour_index)
        .agg(merged.alias("hour"))
    )
    block = floor(col("hour_no") / block_hours)
    entry = struct("hour_no", "hour")
    return (
        hourly.select(
            "station_id",
            stack(lit(2), block - 1, block).alias("block"),
            entry.alias("entry"),
        )
        .groupBy("station_id", "block")
        .agg(map_from_entries(collect_list("entry")).alias("hours"))
    )


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
