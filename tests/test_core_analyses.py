"""Test the six serving analyses and their dashboard views against hand-computed results for a 14-row fixture."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import rand

from spokewise import schemas
from spokewise.operators import battery, bikes, dashboard, demand, stations
from spokewise.rules import low_range_limit
from tests.builders import NOW, at, rows, seen, table, telemetry


@pytest.fixture(scope="module")
def fleet(spark):
    return telemetry(
        spark,
        [
            seen("b1", at("18:10"), 40_000, station_id="S1"),
            seen("b1", at("18:40"), 38_200, station_id="S1"),
            seen("b1", at("19:10"), 38_200, station_id="S1"),
            seen("b1", at("19:40"), 37_300),
            seen("b2", at("18:20"), 9_000, station_id="S2"),
            seen("b2", at("18:50"), 4_500, station_id="S2"),
            seen("b2", at("20:30"), 2_200, station_id="S1"),
            seen("b3", at("10:00"), 30_000, station_id="S2"),
            seen("b4", at("20:59:59", day=7), 2_250),
            seen("b5", at("21:00", day=7), 20_000, station_id="S1"),
            seen("b5", at("15:00"), 44_000, station_id="S1"),
            seen("b6", None, 1_000, station_id="S2"),
            seen("b7", at("18:00"), 10_000),
            seen("b7", at("18:00"), 9_000),
        ],
    )


def test_decay_is_mean_loss_per_drop(fleet, whole_and_split):
    decay = battery.decay_hourly(battery.range_drops(fleet))
    assert dict(rows(decay)) == pytest.approx(
        {at("18:00"): 7.0, at("19:00"): 2.0, at("20:00"): 46 / 9}
    )


def test_decay_per_elapsed_hour(fleet):
    decay = battery.decay_hourly(battery.range_drops(fleet), per_hour=True)
    assert dict(rows(decay)) == pytest.approx(
        {at("18:00"): 14.0, at("19:00"): 4.0, at("20:00"): 46 / 15}
    )


def test_decay_with_custom_full_range_and_period(fleet):
    decay = battery.decay_hourly(
        battery.range_drops(fleet, full_range_m=10_000), period=timedelta(hours=2)
    )
    assert dict(rows(decay)) == pytest.approx({at("18:00"): 24.0, at("20:00"): 23.0})


def test_no_drop_within_same_second_or_across_null_range(spark, whole_and_split):
    series = [
        seen("b", at("10:00:00.1"), 900),
        seen("b", at("10:00:00.9"), 800),
        seen("b", at("10:00:01.0"), 700),
        seen("b", at("10:05"), None),
        seen("b", at("10:10"), 100),
    ]
    assert rows(
        battery.range_drops(telemetry(spark, series)), "prev_range", "range_m", "d_s"
    ) == [(800, 700, 1)]


def test_low_range_threshold_is_exclusive(fleet):
    assert rows(battery.low_range_alerts(fleet), "bike_id") == ["b2", "b6"]
    assert rows(
        battery.low_range_alerts(fleet, low_range_limit(45_001)), "bike_id"
    ) == ["b2", "b4", "b6"]


def test_crowding_counts_rows_including_null_station(fleet):
    assert rows(stations.station_crowding(fleet)) == [(None, 4), ("S1", 6), ("S2", 4)]


def test_latest_per_bike_breaks_ties_by_record_and_keeps_null_timestamps(fleet):
    latest = dict(
        rows(bikes.get_latest_per_bike(fleet.orderBy(rand(1))), "bike_id", "range_m")
    )
    assert latest == {
        "b1": 37_300,
        "b2": 2_200,
        "b3": 30_000,
        "b4": 2_250,
        "b5": 44_000,
        "b6": 1_000,
        "b7": 9_000,
    }


def test_ghost_bike_threshold_is_exclusive(fleet):
    assert rows(
        bikes.ghost_bikes(bikes.get_latest_per_bike(fleet), NOW), "bike_id"
    ) == ["b3", "b4"]


def test_as_of_defaults_to_current_time(spark):
    now = datetime.now(UTC)
    latest = telemetry(
        spark,
        [seen("old", now - timedelta(hours=7)), seen("new", now - timedelta(hours=5))],
    )
    assert rows(bikes.ghost_bikes(latest), "bike_id") == ["old"]


def test_churn_cutoff_is_inclusive_and_null_station_has_null_rate(fleet):
    expected = [(None, 2, 3, None, None), ("S1", 3, 6, 6, 0.5), ("S2", 2, 3, 4, 0.5)]
    assert rows(stations.station_churn(fleet, NOW)) == expected
    assert (
        rows(stations.churn_against(fleet, stations.station_crowding(fleet), NOW))
        == expected
    )


def test_churn_window_is_24_hours_across_dst_transition(spark):
    as_of = datetime(2025, 11, 2, 12, tzinfo=UTC)
    history = telemetry(
        spark, [seen("b", as_of - timedelta(hours=24, minutes=30), station_id="S1")]
    )
    assert rows(stations.station_churn(history, as_of)) == []


def test_demand_groups_by_cell_with_null_cell_for_invalid_coordinates(spark):
    coords = [
        (-6.2603, 53.3498),
        (-6.2604, 53.3497),
        (-6.2551, 53.3498),
        (None, 1.0),
        (float("nan"), 1.0),
        (181, 0),
    ]
    observations = telemetry(
        spark, [seen("b", NOW, lon=lon, lat=lat) for lon, lat in coords]
    )
    assert rows(demand.demand_by_cell(observations)) == [
        (None, 3),
        ("0_0", 2),
        ("1_0", 1),
    ]


def test_crowding_tab_ranks_by_bike_count_unless_pct_full_is_available(spark, fleet):
    crowding = stations.station_crowding(fleet)
    assert rows(dashboard.most_crowded(crowding)) == [
        (1, "S1", 6),
        (2, "S2", 4),
        (3, None, 4),
    ]
    capacities = table(
        spark, [("S1", 12), ("S1", 3), ("S2", 2), ("S2", -1)], schemas.STATIONS
    )
    ranked = dashboard.most_crowded(stations.with_pct_full(crowding, capacities), k=2)
    assert rows(ranked, "pos", "station_id", "pct_full") == [
        (1, "S2", 200.0),
        (2, "S1", 50.0),
    ]


@pytest.mark.parametrize(
    ("lacking", "percent"),
    [([], 50.0), (["churn_rate"], 50.0), (["churn_rate", "current_bikes"], None)],
)
def test_churn_tab_handles_missing_columns(fleet, lacking, percent):
    ranked = dashboard.highest_churn(stations.station_churn(fleet, NOW).drop(*lacking))
    assert rows(ranked, "pos", "station_id", "churn_pct") == [
        (1, "S1", percent),
        (2, "S2", percent),
        (3, None, None),
    ]


def test_newest_first_parses_string_timestamps(spark):
    records = [
        ("a", "2025-08-08T10:30:00+01:00"),
        ("b", "2025-08-08 10:00:00"),
        ("c", "unknown"),
    ]
    result = dashboard.newest_first(table(spark, records, "bike_id string, ts string"))
    assert rows(result) == [
        (1, "b", at("10:00")),
        (2, "a", at("09:30")),
        (3, "c", None),
    ]
