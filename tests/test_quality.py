"""Tests for data quality reports, using small inputs with synthetic errors and hand-computed expected results."""

import pytest

from spokewise import schemas
from spokewise.operators import feeds, quality
from tests.builders import (
    LAT,
    LON,
    NOW,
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


def test_report_delay_uses_earliest_poll(spark):
    polls_by_bike = {
        "prompt": ["10:02", "15:00"],
        "slow": ["10:02:00.5"],
        "early clock": ["09:00", "10:00"],
        "lost": ["20:00"],
    }
    observations = [
        seen(bike_id, at("10:00"), snapshot_ts=at(poll_time))
        for bike_id, times in polls_by_bike.items()
        for poll_time in times
    ]
    delays = quality.report_delay_distribution(
        telemetry(spark, [*observations, seen(None, NOW), seen("b", None)]), [60, 2]
    )
    assert rows(delays) == [(None, 1, 100.0), (2, 2, 50.0), (60, 1, 75.0)]


def test_bike_id_variants_map_to_most_frequent_spelling(spark):
    bike_ids = ["b1", "b1", "b1", "B1", " b1", " b1", "x", "X", "b 1", "alone", None]
    variants = quality.find_bike_id_variants(
        telemetry(spark, [seen(bike_id, NOW) for bike_id in bike_ids])
    )
    assert rows(variants) == [(" b1", "b1", 2), ("B1", "b1", 1), ("x", "X", 1)]


def test_station_location_estimate_ignores_gps_outliers(spark):
    coords = [
        (LON, north(10)),
        (LON, north(20)),
        (LON, north(9_000)),
        *[(0.0, 0.0)] * 3,
    ]
    observations = [
        seen("b", NOW, lon=lon, lat=lat, station_id="dock") for lon, lat in coords
    ]
    locations = quality.estimate_station_locations(
        telemetry(spark, [*observations, seen("b", NOW, lon=None, station_id="no fix")])
    )
    assert rows(locations) == [
        ("dock", 6, LON, pytest.approx(north(15), abs=1e-9)),
        ("no fix", 1, None, None),
    ]


def test_station_audit_reports_all_problems_per_station(spark):
    observed_ids = ["fine", "new", "moved", "twice", "blank"]
    locations = quality.estimate_station_locations(
        telemetry(
            spark,
            [
                seen("b", NOW, station_id=station_id)
                for station_id in [*observed_ids, "", None]
            ],
        )
    )
    stations = [("fine", 5, LON, north(99))] * 2 + [
        ("twice", 5, LON, LAT),
        ("twice", 0, LON, north(900)),
    ]
    stations += [
        ("moved", 5, LON, north(101)),
        ("blank", None, 0.0, 0.0),
        ("closed", 5, LON, LAT),
    ]
    audit = quality.audit_station_list(
        locations, table(spark, stations, schemas.STATIONS)
    )
    assert rows(audit, "station_id", "problems") == [
        ("blank", "no_capacity,no_position"),
        ("closed", "unused"),
        ("moved", "misplaced"),
        ("new", "unlisted"),
        ("twice", "conflicting"),
    ]


def test_scorecard_aggregates_file_metrics_per_feed(spark):
    files = [
        (key("20:00"), at("20:02"), collection(feature("b"), None)),
        (key("20:02"), at("20:04:01"), collection()),
        (key("20:04"), at("20:04:05"), collection(feature("b"), indent=2)),
        ("south/notes.txt", NOW, "hello"),
    ]
    scores = feeds.feed_scorecard(table(spark, files, schemas.RAW_FILES))
    assert rows(scores) == [
        ("north", 3, 1, 1, 1, 121.0, 2),
        ("south", 1, 1, 0, 0, None, 0),
    ]
