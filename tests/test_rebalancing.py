"""Check the rebalancing plan against a sequential greedy reference implementation."""

import math
import random

import pytest

from spokewise import schemas
from spokewise.operators.rebalancing import plan_moves, compute_station_balances
from tests.builders import LAT, LON, NOW, north, rows, seen, table, telemetry

BALANCES_SCHEMA = "station_id string, lon double, lat double, surplus bigint"


def rebalance_sequentially(stations):
    def haversine_m(a, b):
        (lon_a, lat_a), (lon_b, lat_b) = (
            map(math.radians, station[1:3]) for station in (a, b)
        )
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return (
            2
            * 6_371_000
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
        )

    surplus = {station[0]: station[3] for station in stations}
    for distance, source, target in sorted(
        (haversine_m(a, b), a[0], b[0]) for a in stations for b in stations
    ):
        if (
            distance <= 2_000
            and (bike_count := min(surplus[source], -surplus[target])) > 0
        ):
            surplus[source], surplus[target] = (
                surplus[source] - bike_count,
                surplus[target] + bike_count,
            )
            yield source, target, bike_count, pytest.approx(distance, abs=1e-6)


@pytest.mark.parametrize(
    "pairs_per_station", [256, 3], ids=["all at once", "nearest first"]
)
def test_plan_matches_sequential_greedy_reference(spark, pairs_per_station):
    rng = random.Random(0)
    coords = [
        (LON + rng.gauss(0, stddev), LAT + rng.gauss(0, stddev))
        for stddev in [0.02, 0.0005] * 40
    ]
    stations = [
        (f"s{n}", *rng.choice(coords), rng.randint(-9, 8)) for n in range(150)
    ] + [("hub", LON, LAT, 90)]
    plan_df = plan_moves(
        table(spark, stations, BALANCES_SCHEMA), pairs_per_station=pairs_per_station
    )
    assert rows(plan_df) == sorted(
        rebalance_sequentially(stations), key=lambda move: move[:2]
    )


def test_moves_are_limited_to_2_km_and_can_cross_antimeridian(spark):
    stations = [
        ("full", LON, LAT, 9),
        ("near", LON, north(1_999.99), -1),
        ("far", LON, north(-2_000.01), -1),
    ]
    stations += [("east", 179.999, 0.0, 2), ("west", -179.999, 0.0, -5)]
    plan_df = plan_moves(table(spark, stations, BALANCES_SCHEMA))
    assert rows(plan_df.drop("distance_m")) == [
        ("east", "west", 2),
        ("full", "near", 1),
    ]


def test_balances_use_max_valid_station_record_and_ignore_null_bike_ids(spark):
    records = [
        ("a", 2, 1.0, 5.0),
        ("a", 2, 3.0, 4.0),
        ("a", 9, 0.0, 0.0),
        ("empty", 4, LON, LAT),
        ("none", 0, LON, LAT),
    ]
    latest_df = telemetry(
        spark,
        [seen(bike_id, NOW, station_id="a") for bike_id in ("b1", "b2", "b3", None)],
    )
    balances_df = compute_station_balances(
        latest_df, table(spark, records, schemas.STATIONS)
    )
    assert rows(balances_df) == [("a", 3.0, 4.0, 1), ("empty", LON, LAT, -4)]
