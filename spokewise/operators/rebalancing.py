"""Plan bike moves from over-capacity stations to nearby stations with spare capacity."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from spokewise.functions.geo import has_gps_fix
from spokewise.operators.proximity import (
    count_candidate_pairs,
    find_pairs_within_radius,
)
from spokewise.workspace import write_through

_FROM, _TO = "from_station_id", "to_station_id"
_PAIR_SORT_KEY = ("distance_m", _FROM, _TO)
# Stations closer than this are always planned together, regardless of the number of pairs.
_MIN_RADIUS_M = 0.01


def compute_station_balances(
    latest_reports: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each station's position and ``surplus``: bikes with a non-null id last seen there, minus its capacity.

    Uses each station's largest entry with a positive capacity and a valid position; stations with none are omitted.
    """
    valid_stations = stations.filter((col("capacity") > 0) & has_gps_fix())
    deduplicated = valid_stations.groupBy("station_id").agg(
        F.max(struct("capacity", "lon", "lat")).alias("dock")
    )
    bike_counts = latest_reports.groupBy("station_id").agg(
        count("bike_id").alias("bikes")
    )
    surplus = (coalesce("bikes", lit(0)) - col("dock.capacity")).alias("surplus")
    return deduplicated.join(bike_counts, "station_id", "left").select(
        "station_id", "dock.lon", "dock.lat", surplus
    )


def plan_moves(
    balances: DataFrame, max_distance_m: float = 2_000.0, pairs_per_station: int = 256
) -> DataFrame:
    """Plan moves (``bikes``, ``distance_m``) until no surplus has spare capacity within ``max_distance_m``.

    The result matches a sequential greedy allocation ordered by distance and then station ids, where each
    pair moves as many bikes as possible. In dense areas a smaller radius is processed first, which
    eliminates most stations before the ``pairs_per_station`` limit is exceeded.
    """
    moves, processed_radius_m = [], _MIN_RADIUS_M
    while True:
        balances = write_through(balances.filter(col("surplus") != 0))
        sources = balances.filter(col("surplus") > 0)
        targets = balances.filter(col("surplus") < 0)
        radius_m = max_distance_m
        max_pairs = pairs_per_station * balances.count()
        while (
            radius_m / 4 > processed_radius_m
            and count_candidate_pairs(sources, targets, radius_m) > max_pairs
        ):
            radius_m /= 4
        moves.append(
            _allocate_moves(find_pairs_within_radius(sources, targets, radius_m))
        )
        if radius_m == max_distance_m:
            return reduce(DataFrame.unionByName, moves)
        balances = _apply_moves(balances, moves[-1])
        processed_radius_m = radius_m


def _allocate_moves(nearby_pairs: DataFrame) -> DataFrame:
    """Allocate bikes to all station pairs in a few parallel passes instead of sequentially.

    Each pair is guaranteed whatever remains if all earlier pairs sharing one of its stations take their maximum.
    Each pass allocates that amount, then drops pairs with no surplus or no spare capacity left.
    """
    pairs = nearby_pairs.select(
        col("one.station_id").alias(_FROM),
        col("other.station_id").alias(_TO),
        "distance_m",
        col("one.surplus").alias("excess"),
        (-col("other.surplus")).alias("room"),
    )
    windows = {"excess": Window.partitionBy(_FROM), "room": Window.partitionBy(_TO)}
    max_bikes = least("excess", "room")

    def compute_min_remaining(col_name: str) -> Column:
        return (
            col(col_name)
            + max_bikes
            - F.sum(max_bikes).over(windows[col_name].orderBy(*_PAIR_SORT_KEY))
        )

    pass_results = []
    while not (pass_results and pairs.isEmpty()):
        allocated = pairs.withColumn(
            "bikes", greatest(least(*map(compute_min_remaining, windows)), lit(0))
        )
        remaining = {
            col_name: col(col_name) - F.sum("bikes").over(window)
            for col_name, window in reversed(windows.items())
        }
        pass_results.append(write_through(allocated.withColumns(remaining)))
        pairs = pass_results[-1].filter(max_bikes > 0)
    moves = reduce(DataFrame.unionByName, pass_results).filter(col("bikes") > 0)
    return moves.groupBy(_FROM, _TO).agg(
        F.sum("bikes").alias("bikes"), F.min("distance_m").alias("distance_m")
    )


def _apply_moves(balances: DataFrame, moves: DataFrame) -> DataFrame:
    deltas = moves.select(
        explode(create_map(_FROM, -col("bikes"), _TO, "bikes")).alias(
            "station_id", "change"
        )
    )
    joined = balances.join(
        deltas.groupBy("station_id").agg(F.sum("change").alias("change")),
        "station_id",
        "left",
    )
    return joined.withColumn(
        "surplus", col("surplus") + coalesce("change", lit(0))
    ).drop("change")
