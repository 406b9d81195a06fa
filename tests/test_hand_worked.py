"""Test catalog queries on small edge-case inputs with hand-calculated expected results."""

import json
import math
from datetime import date, timedelta

import pytest
from pytest import approx

from spokewise import schemas
from spokewise.plans.catalog import QUERIES
from tests.builders import (
    LAT,
    LON,
    NOW,
    ago,
    at,
    collection,
    feature,
    key,
    north,
    rows,
    seen,
    table,
    telemetry,
)

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given telemetry or other tables and returns sorted rows."""

    def run_query(query_name, observations=(), query_kwargs=None, **tables):
        telemetry(spark, observations).write.parquet(
            f"{tmp_path}/telemetry.parquet", mode="ignore"
        )
        for table_name, records in tables.items():
            input_df = table(spark, records, getattr(schemas, table_name.upper()))
            input_df.write.parquet(f"{tmp_path}/{table_name}.parquet", mode="ignore")
        return rows(QUERIES[query_name](spark, str(tmp_path), **(query_kwargs or {})))

    return run_query


def make_observation_in_cell(bike_id, q, r, ts=NOW):
    x = 200.786 * math.sqrt(3) * (q + r / 2)
    y = 200.786 * 1.5 * r
    return seen(
        bike_id,
        ts,
        lon=x / (111_320 * math.cos(math.radians(53.3498))) - 6.2603,
        lat=y / 110_574 + 53.3498,
    )


def docked(bike_id, *visits):
    return [
        seen(bike_id, at(time_str), station_id=station_id)
        for time_str, station_id in visits
    ]


def test_poll_gap_requires_even_minute_strictly_between_polls(run):
    keys = [
        key(time_str)
        for time_str in ("10:00", "10:02", "10:03", "10:05", "10:06", "10:12")
    ]
    files = [
        (object_key, NOW, "")
        for object_key in (*keys, key("10:08", "south"), "north/notes.txt")
    ]
    assert run("poll_gaps", raw_files=files) == [
        ("north", at("10:03"), at("10:05"), 1),
        ("north", at("10:06"), at("10:12"), 2),
    ]


def test_snapshot_changes_between_consecutive_polls(run):
    first = [
        feature("stays", "t1"),
        feature("renews", "t1"),
        feature("forgets", "t1"),
        feature("goes"),
        feature(None),
    ]
    second = [
        feature("stays", "t1"),
        feature("renews", "t2"),
        feature("forgets", None),
        *[feature("comes")] * 2,
    ]
    feature_lists = [first, second, second, second[::-1], [], None]
    polls = [
        ("north", at(f"10:0{minute}"), features)
        for minute, features in enumerate(feature_lists)
    ]
    assert [
        row[2:] for row in run("snapshot_changes", snapshots=polls + polls[1:2])
    ] == [
        (4, None, None, None, None),
        (4, 1, 1, 1, False),
        (4, 0, 0, 0, True),
        (4, 0, 0, 0, False),
        (0, 0, 4, 0, False),
        (0, 0, 0, 0, False),
    ]


def test_schema_drift_counts_null_properties_and_ignores_nested_keys(run):
    payloads = {
        key("10:00"): collection(
            {"properties": {"bike_id": None, "Lock": {"code": 1}}},
            {"properties": {"Lock": 0}},
        ),
        key("10:02"): collection({"properties": {"bike_id": "b"}}, None, indent=1),
        key("10:04"): json.dumps({"features": [{"properties": {"cut": 1}}]})[:-1],
    }
    assert run(
        "feed_schema_drift",
        raw_files=[
            (object_key, NOW, payload) for object_key, payload in payloads.items()
        ],
    ) == [
        ("north", "Lock", 2, 0, 1, key("10:00"), key("10:00"), False),
        ("north", "bike_id", 2, 1, 2, key("10:00"), key("10:02"), True),
    ]


def test_compaction_deduplicates_only_identical_observations(run):
    duplicates = [
        seen(None, None, None, snapshot_ts=at(time_str))
        for time_str in ("10:02", "10:00", "10:02")
    ]
    compacted = run(
        "history_compaction", [*duplicates, seen("b", NOW, 1), seen("b", NOW, 2)]
    )
    assert [(row[2], *row[6:]) for row in compacted] == [
        (None, at("10:00"), at("10:02"), 3),
        (1, NOW, NOW, 1),
        (2, NOW, NOW, 1),
    ]


def test_decay_by_bike_ignores_recharges_nulls_and_subsecond_drops(run):
    ranges = {
        "10:00:00": 9_000,
        "10:00:00.9": 8_000,
        "10:30": 7_100,
        "11:00": None,
        "11:30": 50,
        "12:00": 9_000,
    }
    observations = [
        seen(bike_id, at(time_str), range_m)
        for time_str, range_m in {**ranges, "13:30": 5_400}.items()
        for bike_id in ("b", None)
    ]
    assert run("decay_by_bike", observations) == [("b", 2, 4_500, 2.0, 5.0, 3_600)]


def test_battery_outliers_flags_consumption_far_above_median(run):
    def make_rides(bike_id, range_drops):
        starts = [seen(bike_id, at(f"1{n}:00"), 9_000) for n in range(len(range_drops))]
        return starts + [
            seen(bike_id, at(f"1{n}:05"), 9_000 - drop_m, lat=north(100))
            for n, drop_m in enumerate(range_drops)
        ]

    drops_by_bike = {
        "a": [100, 100, 900],
        "b": [200] * 3,
        "c": [300] * 3,
        "d": [2_000] * 3,
        "few": [100, 100, 0],
    }
    actual = run(
        "battery_outliers",
        [
            row
            for bike_drops in drops_by_bike.items()
            for row in make_rides(*bike_drops)
        ],
    )
    # Median consumption is 2.5; the absolute deviations are 1.5, 0.5, 0.5 and 17.5, so their median (MAD) is 1.
    expected = zip("abcd", (1, 2, 3, 20))
    assert actual == [
        (bike_id, 3, approx(rate), approx(0.6745 * (rate - 2.5)), bike_id == "d")
        for bike_id, rate in expected
    ]


def test_ghost_episode_requires_reporting_gap_over_six_hours(run):
    report_times = {
        "back": [at("01:00"), at("07:00"), at("13:00") + ONE_MICROSECOND, at("15:00")],
        "gone": [at("12:00"), NOW + ONE_MICROSECOND],
    }
    assert run(
        "ghost_episodes",
        [
            seen(bike_id, ts)
            for bike_id, timestamps in report_times.items()
            for ts in timestamps * 2
        ],
    ) == [
        ("back", at("07:00"), at("13:00") + ONE_MICROSECOND, approx(6)),
        ("gone", at("12:00"), None, 9.0),
    ]


def test_service_worklist_reports_reason_and_last_valid_position(run):
    excluded = [
        seen("edge", ago(hours=6), 2_250),
        seen("unknown", None, None),
        seen(None, ago(days=1), 0),
    ]
    needs_service = [
        seen("both", ago(hours=9), lat=53.0),
        seen("both", ago(hours=7), 2_249, lon=0.0, lat=0.0, station_id="S"),
    ]
    needs_service += [
        seen("ghost", ago(hours=6) - ONE_MICROSECOND, None, lat=None),
        seen("low", None, 0),
    ]
    assert run("service_worklist", excluded + needs_service) == [
        ("both", "both", ago(hours=7), 2_249, "S", LON, 53.0, ago(hours=9)),
        (
            "ghost",
            "ghost",
            ago(hours=6) - ONE_MICROSECOND,
            None,
            None,
            None,
            None,
            None,
        ),
        ("low", "low_range", None, 0, None, LON, LAT, None),
    ]


def test_smoothing_spreads_each_row_over_seven_cells(run):
    actual = run(
        "demand_smoothed",
        [make_observation_in_cell("b", 0, 0)] * 7
        + [make_observation_in_cell("b", 1, 0)] * 14
        + [seen("b", NOW, lon=181.0)],
    )
    expected = {
        "0_0": 3,
        "1_0": 3,
        "0_1": 3,
        "1_-1": 3,
        "-1_0": 1,
        "-1_1": 1,
        "0_-1": 1,
        "2_0": 2,
        "1_1": 2,
        "2_-1": 2,
    }
    assert actual == sorted(
        (cell, {"0_0": 7, "1_0": 14}.get(cell, 0), mean)
        for cell, mean in expected.items()
    )


def test_hotspots_rank_by_distinct_bikes_then_lexicographic_cell_id(run):
    single_bike_rows = [
        make_observation_in_cell("b", q, 0, at("10:59:59")) for q in range(16)
    ] + [make_observation_in_cell("b", 9, 0, at("10:00"))] * 5
    extra_rows = [
        make_observation_in_cell("B", 7, 0, at("10:30")),
        make_observation_in_cell(None, 8, 0, at("10:30")),
        make_observation_in_cell("b", 9, 0, at("11:00")),
    ]
    actual = run("demand_hotspots_hourly", single_bike_rows + extra_rows)
    assert [row[2] for row in actual[:-1]] == [
        f"{q}_0" for q in (7, 0, 10, 11, 12, 13, 14, 15, 1, 2, 3, 4, 5, 6, 8)
    ]
    assert (actual[0], actual[-1]) == (
        (at("10:00"), 1, "7_0", 2, 2),
        (at("11:00"), 1, "9_0", 1, 1),
    )


def test_hotspot_regions_connect_only_cells_with_at_least_ten_bikes(run):
    bike_counts = {(9, 0): 10, (10, -1): 11, (11, -1): 9, (12, -1): 10, (8, -1): 10}
    observations = [
        make_observation_in_cell(f"b{n}", *cell)
        for cell, count in bike_counts.items()
        for n in [0, *range(count)]
    ]
    assert run("demand_hotspot_regions", observations) == [
        ("10_-1", 11, "10_-1", 2),
        ("12_-1", 10, "12_-1", 1),
        ("8_-1", 10, "8_-1", 1),
        ("9_0", 10, "10_-1", 2),
    ]


def test_occupancy_pct_per_poll_and_across_latest_polls(run):
    def make_features(*station_ids):
        return [feature("b", station_id=station_id) for station_id in station_ids]

    polls = [("a", at("10:02"), make_features("S", "S", "S", "T", None))] * 2 + [
        ("b", at("10:00"), make_features("S", "U"))
    ]
    polls += [("c", at("10:00"), make_features("T")), ("c", at("10:02"), [])]
    stations = [
        (*entry, None, None) for entry in (("S", 1), ("S", 2), ("T", 0), ("U", 4))
    ]
    assert [
        (row[0], *row[2:])
        for row in run("crowding_pct", snapshots=polls, stations=stations)
    ] == [
        ("a", None, 1, None, None),
        ("a", "S", 3, 2, 150.0),
        ("a", "T", 1, None, None),
        ("b", "S", 1, 2, 50.0),
        ("b", "U", 1, 4, 25.0),
        ("c", "T", 1, None, None),
    ]
    expected_ranking = [
        (1, "S", 4, 2, 200.0),
        (2, "U", 1, 4, 25.0),
        (3, "T", 1, None, None),
        (4, None, 1, None, None),
    ]
    assert run("top_stations_by_pct_full") == expected_ranking


def test_churn_is_relative_to_current_occupancy(run):
    boundary_rows = [
        seen("edge", ago(hours=24), station_id="S"),
        seen("old", ago(hours=24) - ONE_MICROSECOND, station_id="S"),
    ]
    moving_rows = docked(
        "a", ("10:00", "S"), ("10:00", "S"), ("11:00", "T"), ("12:00", None)
    )
    assert run(
        "station_churn_current",
        boundary_rows + moving_rows + docked("b", ("10:00", "S"), ("10:00", None)),
    ) == [
        (None, 2, 2, None, None),
        ("S", 3, 4, 2, 1.5),
        ("T", 1, 1, None, None),
    ]


def test_rolling_window_includes_start_and_excludes_end(run):
    reports = [
        ("a", at("09:00", day=1)),
        ("a", at("10:00", day=7)),
        ("b", at("10:00")),
        ("b", at("10:30")),
    ]
    time_range = {"first_hour": at("10:00"), "as_of": at("11:00")}
    assert run(
        "station_churn_rolling",
        [seen(*row, station_id="S") for row in reports],
        time_range,
    ) == [
        (at("10:00"), "S", 1, 1, 2, 0.5),
        (at("11:00"), "S", 1, 2, 4, 0.25),
    ]


def test_hourly_occupancy_uses_latest_report_as_of_each_hour(run):
    stale_rows = [
        seen("a", at("04:00"), 2_249, station_id="S"),
        seen("a", at("04:00"), station_id="copy"),
    ]
    moving_rows = docked("b", ("10:00", "S"), ("10:00:01", None)) + docked(
        "c", ("11:00:01", "S")
    )
    assert run(
        "station_occupancy_hourly",
        stale_rows + moving_rows,
        {"first_hour": at("10:00"), "as_of": at("11:00")},
    ) == [
        (at("10:00"), "S", 2, 1, 0),
        (at("11:00"), None, 1, 0, 0),
        (at("11:00"), "S", 1, 1, 1),
    ]


def test_ride_spanning_midnight_is_attributed_to_start_date(run):
    positions = [
        (at("23:55", day=7), 0),
        (at("23:55", day=7), 0),
        (at("00:05:30"), 600),
        (at("00:10"), 640),
    ]
    assert run(
        "bike_daily_usage",
        [seen("b", ts, lat=north(metres)) for ts, metres in positions],
    ) == [
        ("b", date(2025, 8, 7), 1, 1, approx(600), 10.5),
        ("b", date(2025, 8, 8), 2, 0, 0.0, 0.0),
    ]


def test_flows_turnover_and_service_areas_are_derived_from_moves(run):
    observations = [
        *docked(
            "a",
            ("09:00", "S"),
            ("09:59", "S"),
            ("10:05", None),
            ("10:07", ""),
            ("10:09", "T"),
            ("13:09", "U"),
        ),
        *docked("b", ("09:30", "S"), ("09:50", "T")),
        *docked("c", ("06:00", "U"), ("09:00:01", "T")),
    ]
    expected_flows = [
        ("S", "T", 2, 2, 15.0),
        ("T", "U", 1, 1, 180.0),
        ("U", "T", 1, 1, approx(180 + 1 / 60)),
    ]
    assert run("station_flows", observations) == expected_flows
    assert run("station_turnover_hourly") == [
        ("S", at("09:00"), 0, 2, -2),
        ("T", at("09:00"), 2, 0, 2),
        ("T", at("10:00"), 1, 1, 0),
        ("U", at("06:00"), 0, 1, -1),
        ("U", at("13:00"), 1, 0, 1),
    ]
    assert run("station_service_areas") == [("S", "S", 2), ("T", "S", 2), ("U", "U", 1)]


def test_parking_cluster_requires_five_connected_end_of_day_positions(run):
    clustered = [
        seen(f"b{n % 2}", at("20:00", day=n + 1), lat=north(29.9 * n)) for n in range(5)
    ]
    excluded = [
        seen("apart", NOW, lat=north(-30.1)),
        seen("docked", NOW, station_id="S"),
        seen("left", at("08:00")),
    ]
    excluded += [
        seen(bike_id, NOW, lat=north(900)) for bike_id in ("left", "x", "y", "z")
    ]
    assert run("undocked_parking_clusters", clustered + excluded) == [
        (1, 5, 2, approx(LON), approx(north(59.8), abs=1e-9))
    ]


def test_daily_kpis_attribute_range_drop_to_date_of_later_report(run):
    observations = [
        seen("a", at("23:00", day=7), 2_250, station_id=""),
        *[seen("a", at("01:00"), 1_800)] * 2,
    ]
    observations += [
        seen(None, at("02:00"), 0, station_id="S"),
        seen("b", at("02:00"), None),
        seen("c", None),
    ]
    assert run("fleet_kpis_daily", observations) == [
        (date(2025, 8, 7), 1, 1, 0, 1, 100.0, 0, None),
        (date(2025, 8, 8), 4, 2, 1, 1, 25.0, 1, 1.0),
    ]


def test_heavy_reporters_account_for_at_least_two_percent_of_rows(run):
    reporter_rows = [
        seen("x", NOW, station_id="rare"),
        seen("x", NOW),
        seen("rare", NOW, station_id="x"),
    ]
    observations = [
        *reporter_rows,
        seen(None, NOW, station_id="x"),
        *[seen(None, NOW)] * 96,
    ]
    assert run("heavy_reporters", observations) == [
        ("bike", "x", 2),
        ("station", "x", 2),
    ]
