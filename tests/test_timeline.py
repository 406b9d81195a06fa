"""Tests for hot-key detection and per-bike timeline operators, with and without hot-key splitting."""

import random
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from spokewise.operators import battery, bikes, stations, trips
from spokewise.operators.skew import MIN_ROWS_SETTING, HotKeys, find_hot_keys
from spokewise.operators.timeline import aggregate_runs, with_adjacent_reports
from spokewise.session import default_setting
from tests.builders import NOW, ago, at, north, rows, seen, telemetry


def test_only_keys_with_large_row_share_are_hot(spark):
    row_id = col("id")
    bike_id = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 600).cast("string")
    )
    observations_df = spark.range(60_000).select(bike_id.alias("bike_id"))
    assert find_hot_keys(observations_df, ["bike_id"]) is None
    for min_rows in (10, 5_000):
        with default_setting(spark, MIN_ROWS_SETTING, min_rows):
            hot_df = observations_df.filter(
                find_hot_keys(observations_df, ["bike_id"]).is_hot
            )
        assert rows(hot_df.distinct(), "bike_id") == [None, "hot"]


@pytest.mark.parametrize("cuts", [[3], [1, 4, 5], [0, 2, 4, 6]])
def test_slice_number_counts_boundaries_at_or_below_value(spark, cuts):
    slice_no = HotKeys(lit(True), np.array(cuts)).slice_of(col("id"))
    assert rows(spark.range(-1, 8).select("id", slice_no)) == [
        (n, sum(c <= n for c in cuts)) for n in range(-1, 8)
    ]


@pytest.mark.parametrize(
    ("clock", "largest_share"),
    [(timestamp_seconds, 1 / 6), (timestamp_micros, 1 / 4)],
    ids=["steady", "burst"],
)
def test_hot_key_is_distributed_across_partitions(spark, clock, largest_share):
    reports_df = spark.range(150_000).select(
        lit("hot").alias("bike_id"),
        clock("id").alias("ts"),
        col("id").alias("record_id"),
    )
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        by_partition = with_adjacent_reports(reports_df, []).groupBy(
            spark_partition_id()
        )
        partition_sizes = rows(by_partition.agg(count("prev_ts").alias("size")), "size")
    assert sum(partition_sizes) == 149_999
    assert max(partition_sizes) < 150_000 * largest_share


def test_aggregate_runs_matches_python_reference(spark, whole_and_split):
    rng = random.Random(3)
    observations, expected = [], []
    for bike_id, size in (("hot", 1_500), ("cold", 30)):
        ts, state, reports = NOW, 0, []
        for _ in range(size):
            ts += timedelta(seconds=rng.choice([1, 2, 5, 20, 200]))
            state = rng.choices([state, state + 1], weights=[3, 1])[0]
            is_valid = rng.random() < 0.8
            observations += [
                seen(bike_id, ts, state if is_valid else None),
                seen(bike_id, ts, -5),
            ]
            reports += [(ts, state)] * is_valid
        runs = [
            [ts for ts, _ in run]
            for _, run in groupby(reports, key=lambda report: report[1])
        ]
        next_starts = [run[0] for run in runs[1:]] + [None]
        expected += [
            (bike_id, n + 1, run[0], len(run), next_starts[n])
            for n, run in enumerate(runs)
        ]

    timeline_df = with_adjacent_reports(
        telemetry(spark, observations), ["range_m"], keep=col("range_m").isNotNull()
    )
    aggregations = {
        "start": (F.min, "ts"),
        "size": (F.sum, lit(1)),
        "last": (F.max, struct("ts", "next_ts")),
    }
    runs_df = aggregate_runs(
        timeline_df, ~col("range_m").eqNullSafe(col("prev_range_m")), aggregations
    )
    assert rows(
        runs_df, "bike_id", "run_no", "start", "size", "last.next_ts"
    ) == sorted(expected)


def test_trip_ends_at_stop_reporting_gap_or_position_jump(spark, whole_and_split):
    waypoints = [
        ("10:00", 0),
        ("10:05", 900),
        ("10:20", 1_500),
        ("10:22", 1_540),
        ("10:38", 2_000),
        ("10:39", 3_100),
    ]
    waypoints += [("10:41", 3_500)]
    reports = [
        seen("b", at(time), 9_000 - metres, lat=north(metres))
        for time, metres in waypoints
    ]
    observations_df = telemetry(
        spark, [*reports, seen("b", at("10:06"), lon=0.0, lat=0.0)]
    )
    actual = rows(
        trips.inferred_trips(observations_df),
        "start_ts",
        "end_ts",
        "steps",
        "distance_m",
        "range_used_m",
    )
    assert actual == [
        (at("10:00"), at("10:20"), 2, pytest.approx(1_500), 1_500),
        (at("10:39"), at("10:41"), 1, pytest.approx(400), 400),
    ]
    assert rows(trips.detect_position_jumps(observations_df), "ts", "speed_kmh") == [
        (at("10:39"), pytest.approx(66))
    ]


def test_discharge_cycles_and_low_range_episodes(spark, whole_and_split):
    ranges = [3_000, 2_249, None, -1, 65_535, 6_748, 2_000, 6_500, 100]
    observations_df = telemetry(
        spark,
        [seen("b", at(f"0{hour}:00"), value) for hour, value in enumerate(ranges)],
    )
    cycles = rows(
        battery.discharge_cycles(observations_df),
        "cycle_no",
        "start_range_m",
        "reports",
        "is_open",
    )
    assert cycles == [(1, 3_000, 4, False), (2, 6_500, 2, True)]
    episodes = rows(
        battery.low_range_episodes(observations_df),
        "start_ts",
        "reports",
        "hours_to_recover",
    )
    assert episodes == [
        (at("01:00"), 2, 3.0),
        (at("06:00"), 1, 1.0),
        (at("08:00"), 1, None),
    ]


def test_charges_are_classified_by_previous_range(spark, whole_and_split):
    ranges = [2_249, 65_535, 6_749, 11_248, 22_500, 45_000]
    observations_df = telemetry(
        spark,
        [seen("b", at(f"0{hour}:00"), value) for hour, value in enumerate(ranges)],
    )
    assert rows(battery.charges_daily(observations_df)) == [
        (NOW.date(), None, 3, 1, 1, 4_500 + 11_252 + 22_500)
    ]


def test_station_stay_spans_reporting_gap_but_ends_at_empty_station_id(
    spark, whole_and_split
):
    visits = [("01:00", "S1"), ("09:00", "S1"), ("09:30", ""), ("10:00", "S1")]
    observations_df = telemetry(
        spark, [seen("b", at(time), station_id=station) for time, station in visits]
    )
    stays = rows(
        stations.station_stays(observations_df), "arrived_ts", "left_ts", "minutes"
    )
    assert stays == [(at("01:00"), at("09:30"), 480.0), (at("10:00"), None, 0.0)]


def test_idle_time_is_measured_relative_to_latest_position(spark, whole_and_split):
    paths = {
        "resting": [(30, 0), (20, 900), (9, 45), (2, 0)],
        "creeping": [(12, 80), (8, 40), (4, 0)],
        "on the limit": [(6, 0), (0, 0)],
    }
    observations = [
        seen(bike, ago(hours=hours), lat=north(m))
        for bike, path in paths.items()
        for hours, m in path
    ]
    assert rows(
        bikes.idle_bikes(telemetry(spark, observations)), "bike_id", "idle_hours"
    ) == [("resting", 7.0)]
