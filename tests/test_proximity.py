"""Tests for proximity searches against brute force, in dense clusters, near a pole and across the antimeridian."""

import numpy as np
import pytest

from spokewise import schemas
from spokewise.operators import proximity
from tests.builders import (
    LAT,
    LON,
    METRES_PER_DEGREE,
    NOW,
    rows,
    seen,
    table,
    telemetry,
)


def generate_random_points(
    rng: np.random.Generator,
    size: int,
    stddev_m: float,
    lon: float = LON,
    lat: float = LAT,
) -> np.ndarray:
    east_offset, north_offset = rng.normal(0, stddev_m / METRES_PER_DEGREE, (2, size))
    return np.column_stack(
        [
            (lon + east_offset / np.cos(np.radians(lat)) + 180) % 360 - 180,
            np.minimum(lat + north_offset, 90),
        ]
    )


def compute_pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(a).T[:, :, np.newaxis], np.radians(b).T
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))


@pytest.mark.parametrize("crowded_above", [10**6, 8], ids=["plain", "refined"])
def test_nearest_station_matches_brute_force(spark, crowded_above):
    rng = np.random.default_rng(1)

    def sample_all_regions(size: int) -> np.ndarray:
        dense_points = generate_random_points(rng, 4 * size, 5)
        sparse_points = generate_random_points(rng, 2 * size, 900)
        return np.vstack(
            [
                dense_points,
                sparse_points,
                generate_random_points(rng, size, 700, lon=180),
                generate_random_points(rng, size, 300, lat=89.998),
            ]
        )

    station_coords = sample_all_regions(25)
    bike_coords = sample_all_regions(150)
    stations = [
        (f"S{n:03d}{suffix}", 5, *point)
        for n, point in enumerate(station_coords.tolist())
        for suffix in ("b", "a")
    ]
    observations = telemetry(
        spark,
        [
            seen("b", NOW, lon=lon, lat=lat)
            for lon, lat in [*bike_coords.tolist(), (0, 0)]
        ],
    )
    actual = proximity.nearest_station(
        observations,
        table(spark, stations, schemas.STATIONS),
        crowded_above=crowded_above,
    )

    nearest = [
        (f"S{distances.argmin():03d}a", distances.min())
        for distances in compute_pairwise_distances(bike_coords, station_coords)
    ]
    expected = [
        (
            (station_id, pytest.approx(distance_m, abs=1e-6))
            if distance_m <= 500
            else (None, None)
        )
        for station_id, distance_m in nearest
    ]
    assert [row[1:] for row in rows(actual)] == [*expected, (None, None)]


def test_nearest_station_breaks_ties_by_lowest_id(spark):
    lon_delta = 2**-9
    station_pairs = [(10.0, "a", "b"), (20.0, "d", "c")]
    stations = [
        (station_id, 5, lon + offset, LAT)
        for lon, *ids in station_pairs
        for station_id, offset in zip(ids, (-lon_delta, lon_delta))
    ]
    observations = telemetry(
        spark, [seen("b", NOW, lon=lon) for lon, *_ in station_pairs]
    )
    actual = proximity.nearest_station(
        observations, table(spark, stations, schemas.STATIONS)
    )
    assert rows(actual, "nearest_station_id") == ["a", "c"]


@pytest.mark.parametrize("max_pairs", [10**9, 100], ids=["plain", "refined"])
def test_cluster_by_distance_matches_brute_force(spark, max_pairs):
    rng = np.random.default_rng(2)
    dense_groups = [
        generate_random_points(rng, 60, 2.0, lat=LAT + offset_m / METRES_PER_DEGREE)
        for offset_m in np.cumsum(range(33, 45))
    ]
    sparse_points = generate_random_points(rng, 200, 200, lon=LON + 1)
    edge_case_groups = [
        generate_random_points(rng, 60, 60, lon=180),
        generate_random_points(rng, 30, 40, lat=89.9995),
    ]
    coords = np.vstack(
        [*dense_groups, sparse_points, *edge_case_groups, dense_groups[0]]
    )
    point_rows = [(n, *point) for n, point in enumerate(coords.tolist())]
    points = table(spark, point_rows, "record_id bigint, lon double, lat double")

    adjacency = compute_pairwise_distances(coords, coords) <= 30
    labels = np.arange(len(coords))
    while (
        (min_labels := np.where(adjacency, labels, len(coords)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    assert 1 < len(set(labels[:720])) < len(dense_groups)
    clusters = proximity.cluster_by_distance(points, link_m=30, max_pairs=max_pairs)
    assert rows(clusters, "record_id", "cluster_id") == list(enumerate(labels))
