"""K-means clustering of stations by their hour-of-day arrival profiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    map_from_entries,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from spokewise.functions.expressions import array_literal
from spokewise.functions.times import hour_of_day
from spokewise.workspace import materialize

_HOURS = 24
# Shares and costs are summed as fixed-point integers at this precision, so sums do not depend on row order.
_PRECISION = 1e-9
# Stop iterating when no k-means run reduces its cost by more than this fraction.
_CONVERGENCE_TOLERANCE = 0.01


def build_arrival_profiles(moves: DataFrame, min_arrivals: int = 20) -> DataFrame:
    """Return each station's ``arrivals``, ``peak_hour`` (earliest on ties) and arrival ``shares`` by UTC hour."""
    hour = col("hour")
    arrivals = moves.select(
        col("to_station_id").alias("station_id"),
        hour_of_day("arrived_ts").alias("hour"),
    )
    stations = (
        arrivals.groupBy("station_id", hour)
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("arrivals"),
            max_by(hour, struct("count", -hour)).alias("peak_hour"),
            map_from_entries(collect_list(struct(hour, "count"))).alias("counts"),
        )
    )
    shares = transform(
        sequence(lit(0), lit(_HOURS - 1)),
        lambda slot: coalesce(try_element_at("counts", slot), lit(0)) / col("arrivals"),
    )
    return (
        stations.filter(col("arrivals") >= min_arrivals)
        .withColumn("shares", shares)
        .drop("counts")
    )


def cluster_profiles(profiles: DataFrame, k: int = 3, num_runs: int = 16) -> DataFrame:
    """Replace ``shares`` with each station's zero-based k-means ``cluster``.

    A single run can converge to a poor local optimum, so several k-means++ runs share the same scans
    and the lowest-cost one is selected. Sampling uses hashes of the station id, so unlike with MLlib
    the result does not depend on partitioning.
    """
    profiles = materialize(profiles)
    centroids = _init_centroids(profiles, k, num_runs)
    costs = np.full(num_runs, np.inf)
    while True:
        prev_costs, (centroids, costs) = costs, _update_centroids(profiles, centroids)
        if (costs >= (1 - _CONVERGENCE_TOLERANCE) * prev_costs).all():
            break
    distances = _squared_distances(array_literal(centroids[costs.argmin()]))
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("cluster", nearest_cluster.cast("int")).drop("shares")


def _init_centroids(profiles: DataFrame, k: int, num_runs: int) -> np.ndarray:
    """Sample each run's centroids, weighted by squared distance to the nearest one already chosen (k-means++)."""
    centroids = np.zeros((num_runs, k, _HOURS))
    for cluster in range(k):
        candidates = profiles.select(
            "*",
            posexplode(array_literal(centroids[:, :cluster])).alias("start", "chosen"),
        )
        uniform = (
            pmod(xxhash64("station_id", "start", lit(cluster)), lit(2**40)) + 0.5
        ) / 2**40
        sampling_key = coalesce(
            array_min(_squared_distances(col("chosen"))), lit(1.0)
        ) / -log(uniform)
        samples = candidates.groupBy("start").agg(
            max_by("shares", struct(sampling_key, "station_id"))
        )
        for run, shares in samples.collect():
            centroids[run, cluster] = shares
    return centroids


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply one iteration of Lloyd's algorithm to all runs. Return the new centroids and pre-update costs."""
    num_runs, k, _ = centroids.shape
    shape = (num_runs, k, _HOURS + 2)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            shares = batch["shares"].flatten().to_numpy().reshape(-1, _HOURS)
            for run in range(num_runs):
                distances = ((shares[:, np.newaxis] - centroids[run]) ** 2).sum(axis=2)
                point_stats = np.column_stack(
                    [shares, distances.min(axis=1), np.ones(len(shares))]
                )
                np.add.at(
                    sums[run],
                    distances.argmin(axis=1),
                    np.rint(point_stats / _PRECISION).astype(np.int64),
                )
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})

    partial_sums = profiles.select("shares").mapInArrow(
        compute_partial_sums, "place bigint, amount bigint"
    )
    totals = sorted(partial_sums.groupBy("place").sum("amount").collect())
    sums = (
        np.reshape([amount * _PRECISION for _, amount in totals], shape)
        if totals
        else np.zeros(shape)
    )
    share_sums, costs, cluster_sizes = np.split(sums, [_HOURS, _HOURS + 1], axis=2)
    return np.divide(
        share_sums, cluster_sizes, out=centroids.copy(), where=cluster_sizes > 0
    ), costs.sum(axis=(1, 2))


def _squared_distances(centroids: Column) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with("shares", centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(centroids, squared_distance_to)
