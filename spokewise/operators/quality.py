"""Data quality checks for invalid observations, late-arriving reports, bike id variants and station list errors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from spokewise.functions.geo import distance_m, has_gps_fix
from spokewise.functions.text import ascii_lower
from spokewise.functions.times import MINUTE, elapsed
from spokewise.operators.skew import skew_join
from spokewise.operators.stations import is_docked
from spokewise.operators.timeline import is_report
from spokewise.rules import FULL_RANGE_M

# Upper bounds of the delay buckets, from one polling interval to three days.
DELAY_LIMITS_MINUTES = (2, 10, 30, 60, 120, 360, 1_440, 4_320)
# Grid cell size, about 100 m, used to bucket positions when estimating a station's location.
_GRID_CELL_DEGREES = 0.001


def with_failure_reasons(
    observations: DataFrame, full_range_m: int = FULL_RANGE_M
) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the checks that a row fails; empty if it is valid."""
    checks = {
        "no_bike": trim("bike_id") != "",
        "no_time": col("ts").isNotNull(),
        "future_time": ~(col("ts") > col("snapshot_ts")).eqNullSafe(True),
        "bad_range": col("range_m").between(0, full_range_m),
        "bad_position": has_gps_fix(),
    }
    return observations.withColumn("reasons", _failed_checks(checks))


def report_delay_distribution(
    observations: DataFrame, limits_minutes: Sequence[int] = DELAY_LIMITS_MINUTES
) -> DataFrame:
    """Count distinct ``reports`` per delay bucket, ``within_minutes``, based on when each was first polled.

    ``covered_pct`` is the percentage of reports that a stream would accept with that allowed lateness. The
    null bucket holds reports beyond the largest limit. As in streaming, polls before a report's event time are ignored.
    """
    delay = elapsed("ts", F.min("snapshot_ts"), MINUTE).alias("delay")
    valid_reports = observations.filter(is_report() & (col("ts") <= col("snapshot_ts")))
    delay_bucket = coalesce(
        *(when(col("delay") <= limit, limit) for limit in sorted(limits_minutes))
    )
    bucket_counts = (
        valid_reports.groupBy("bike_id", "ts")
        .agg(delay)
        .groupBy(delay_bucket.alias("within_minutes"))
        .count()
    )
    # Both unpartitioned windows process only one row per bucket.
    cumulative_count = F.sum("count").over(
        Window.orderBy(asc_nulls_last("within_minutes"))
    )
    covered_pct = 100 * cumulative_count / F.sum("count").over(Window.partitionBy())
    return bucket_counts.select(
        "within_minutes",
        col("count").alias("reports"),
        covered_pct.alias("covered_pct"),
    )


def find_bike_id_variants(observations: DataFrame) -> DataFrame:
    """Find ids that differ from the most frequent spelling, ``usual_id``, only in case or surrounding spaces.

    Analyses compare ids exactly, so each variant splits a bike's history and soon appears as a ghost bike.
    Frequency ties go to the spelling that sorts first by code point.
    """
    id_counts = (
        observations.filter(col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(count("*").alias("observations"))
        .withColumn("plain", ascii_lower(trim("bike_id")))
    )
    canonical_id = min_by("bike_id", struct(-col("observations"), "bike_id")).alias(
        "usual_id"
    )
    matched = skew_join(
        id_counts, id_counts.groupBy("plain").agg(canonical_id), ["plain"]
    )
    return matched.filter(col("bike_id") != col("usual_id")).select(
        "bike_id", "usual_id", "observations"
    )


def estimate_station_locations(observations: DataFrame) -> DataFrame:
    """Estimate each active station's ``lon`` and ``lat`` from its docked bikes, and count its ``observations``.

    The estimate is the mean position in the grid cell with the most observations, so GPS outliers
    do not affect it. Both coordinates are null if the station has no valid positions.
    """
    grid_cell = when(
        has_gps_fix(),
        struct(*(floor(col(axis) / _GRID_CELL_DEGREES) for axis in ("lon", "lat"))),
    )
    cell_stats = (
        observations.filter(is_docked())
        .groupBy("station_id", grid_cell.alias("square"))
        .agg(count("*").alias("rows"), avg("lon").alias("lon"), avg("lat").alias("lat"))
    )
    densest_cell = F.max(
        when(col("square").isNotNull(), struct("rows", "square", "lon", "lat"))
    )
    locations = cell_stats.groupBy("station_id").agg(
        F.sum("rows").alias("observations"), densest_cell.alias("site")
    )
    return locations.select("station_id", "observations", "site.lon", "site.lat")


def audit_station_list(
    locations: DataFrame, stations: DataFrame, max_offset_m: float = 100.0
) -> DataFrame:
    """Find errors in the manually maintained station list by comparing it with :func:`estimate_station_locations`.

    ``problems`` names each error: the station is ``unlisted``, ``unused``, has ``conflicting``
    entries, has ``no_capacity`` or ``no_position``, or is ``misplaced`` because ``offset_m``, the distance
    from its estimated location to its nearest listed position, exceeds ``max_offset_m``.
    """
    estimated = locations.withColumnsRenamed({"lon": "site_lon", "lat": "site_lat"})
    offset_m = when(has_gps_fix(), distance_m("lon", "lat", "site_lon", "site_lat"))
    entries_by_station = skew_join(
        stations.distinct(), estimated, ["station_id"], "left"
    ).groupBy("station_id")
    entry_stats = entries_by_station.agg(
        count("*").alias("entries"),
        bool_or(col("capacity") > 0).alias("has_capacity"),
        bool_or(has_gps_fix()).alias("has_position"),
        F.min(offset_m).alias("offset_m"),
    )
    checks = {
        "unused": col("observations") > 0,
        "conflicting": col("entries") == 1,
        "no_capacity": col("has_capacity"),
        "no_position": col("has_position"),
        "misplaced": coalesce(col("offset_m") <= max_offset_m, lit(True)),
    }
    problems = when(col("entries").isNull(), "unlisted").otherwise(
        _failed_checks(checks)
    )
    audited = (
        locations.join(entry_stats, "station_id", "full")
        .fillna(0, ["observations"])
        .withColumn("problems", problems)
    )
    return audited.filter(col("problems") != "").select(
        *locations.columns, "offset_m", "problems"
    )


def _failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the checks that evaluate to false or null."""
    return concat_ws(
        ",", *(when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    )
