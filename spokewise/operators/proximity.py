"""Exact distance searches implemented as equi-joins on a grid of cubes in Earth-centred coordinates.

Chord distance preserves the ordering of great-circle distance and never exceeds it, so the grid can
prune pairs anywhere on the globe. Dense cubes are subdivided until few pairs remain in each, rather
than comparing all pairs or capping the number of candidates.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
)

from spokewise.functions.geo import (
    EARTH_RADIUS_M,
    to_cartesian,
    distance_m,
    has_gps_fix,
)
from spokewise.functions.times import utc_date
from spokewise.operators.graph import with_component
from spokewise.operators.skew import skew_join
from spokewise.operators.timeline import is_report, latest_report_agg
from spokewise.workspace import materialize, write_through

_AXES = ("x", "y", "z")
_CUBE_KEY = ["cube_x", "cube_y", "cube_z"]
# Stop subdividing below this side length, where rounding error would start to affect cube assignment.
_MIN_CUBE_SIDE_M = 1e-4
# Conservative bound on the rounding error in the dot product of two Earth-centred positions.
_ROUNDING_TOLERANCE_M2 = 1.0
_CUBES_PER_BLOCK = 8


def nearest_station(
    observations: DataFrame,
    stations: DataFrame,
    radius_m: float = 500.0,
    crowded_above: int = 64,
) -> DataFrame:
    """Find the nearest station within ``radius_m`` for each observation without one; null if none is in range.

    A station is a candidate in every cube where it could be the nearest, and cubes with more than
    ``crowded_above`` candidates are subdivided. Each observation is then joined to its cube's
    candidate array, so the join never fans out.
    """
    coordinates = {
        axis: when(has_gps_fix(), value) for axis, value in to_cartesian().items()
    }
    points = (
        observations.filter(col("station_id").isNull())
        .select("record_id", "lon", "lat")
        .withColumns(coordinates)
    )
    station_points = (
        stations.filter(has_gps_fix())
        .groupBy("lon", "lat")
        .agg(F.min("station_id").alias("id"))
    )
    station_points = station_points.withColumns(to_cartesian())

    side_m = radius_m / 2
    station_cubes = _explode_to_nearby_cubes(station_points, radius_m, side_m).filter(
        _intersects_surface(side_m)
    )
    candidates = _prune_candidates(
        station_cubes.select(*_CUBE_KEY, struct(*station_points.columns).alias("dock")),
        side_m,
    )
    matches = []
    while True:
        points, candidates = points.withColumns(_cube_indices(side_m)), write_through(
            candidates
        )
        dense_cubes = (
            candidates.groupBy(*_CUBE_KEY).count().filter(col("count") > crowded_above)
        )
        if side_m < _MIN_CUBE_SIDE_M or dense_cubes.isEmpty():
            return reduce(
                DataFrame.unionByName,
                matches,
                _match_nearest_candidate(points, candidates, radius_m),
            )
        sparse_inputs = (
            skew_join(df, dense_cubes, _CUBE_KEY, "left_anti")
            for df in (points, candidates)
        )
        matches.append(_match_nearest_candidate(*sparse_inputs, radius_m))
        points = write_through(skew_join(points, dense_cubes, _CUBE_KEY, "left_semi"))
        side_m /= 4
        candidates = _subdivide_candidates(points, candidates, side_m)


def find_pairs_within_radius(
    left: DataFrame, right: DataFrame, radius_m: float
) -> DataFrame:
    """Return all row pairs within ``radius_m`` as structs ``one`` and ``other``, with their ``distance_m``.

    The output grows quadratically in dense areas, so check :func:`count_candidate_pairs` first.
    """
    left_keyed, right_keyed = _prepare_spatial_join(left, right, radius_m)
    distance = distance_m("one.lon", "one.lat", "other.lon", "other.lat").alias(
        "distance_m"
    )
    return (
        skew_join(left_keyed, right_keyed, _CUBE_KEY)
        .select("one", "other", distance)
        .filter(col("distance_m") <= radius_m)
    )


def count_candidate_pairs(left: DataFrame, right: DataFrame, radius_m: float) -> float:
    """Count the pairs that :func:`find_pairs_within_radius` would compare, without generating them."""
    left_counts, right_counts = (
        df.groupBy(*_CUBE_KEY).count()
        for df in _prepare_spatial_join(left, right, radius_m)
    )
    joined = left_counts.join(
        right_counts.withColumnRenamed("count", "visitors"), _CUBE_KEY
    )
    return (
        joined.agg(F.sum(col("count").cast("double") * col("visitors"))).first()[0]
        or 0.0
    )


def overnight_parking(observations: DataFrame) -> DataFrame:
    """Return each bike's last report per UTC date, if it has a valid position and no station."""
    return (
        observations.filter(is_report())
        .groupBy("bike_id", utc_date("ts"))
        .agg(latest_report_agg(["record_id", "lon", "lat", "station_id"]).alias("last"))
        .select("bike_id", "last.*")
        .filter(col("station_id").isNull() & has_gps_fix())
        .select("record_id", "bike_id", "lon", "lat")
    )


def undocked_parking_clusters(
    observations: DataFrame, link_m: float = 30.0, min_points: int = 5
) -> DataFrame:
    """Find locations where bikes were parked undocked overnight at least ``min_points`` times."""
    return (
        cluster_by_distance(overnight_parking(observations), link_m)
        .groupBy("cluster_id")
        .agg(
            count("*").alias("points"),
            count_distinct("bike_id").alias("bikes"),
            avg("lon").alias("lon"),
            avg("lat").alias("lat"),
        )
        .filter(col("points") >= min_points)
    )


def cluster_by_distance(
    points: DataFrame, link_m: float, max_pairs: int = 4_096
) -> DataFrame:
    """Add a single-linkage ``cluster_id``: the minimum ``record_id`` reachable by hops of at most ``link_m``.

    Cubes are small enough that all points in one are linked, so each cube is a single graph node
    regardless of its point count. Two cubes are compared point by point only if that takes at
    most ``max_pairs`` comparisons; otherwise they are subdivided first.
    """
    side_m = 0.99 * link_m / math.sqrt(3)
    indexed_points = materialize(
        points.withColumns(to_cartesian()).withColumns(_cube_indices(side_m))
    )
    cubes = materialize(_summarize_cubes(indexed_points))
    edges = _find_linked_cube_pairs(
        _find_candidate_cube_pairs(cubes, link_m, side_m),
        indexed_points,
        link_m,
        side_m,
        max_pairs,
    )
    clusters = with_component(
        cubes.select(*_CUBE_KEY, col("sample.record_id").alias("node")), edges
    )
    return skew_join(indexed_points, clusters, _CUBE_KEY).select(
        *points.columns, col("component").alias("cluster_id")
    )


def _prepare_spatial_join(
    left: DataFrame, right: DataFrame, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Key each ``left`` row by its own cube and replicate each ``right`` row to every cube within ``radius_m``."""
    left_keyed = (
        left.withColumn("one", struct("*"))
        .withColumns(to_cartesian())
        .withColumns(_cube_indices(radius_m))
    )
    right_keyed = _explode_to_nearby_cubes(
        right.withColumn("other", struct("*")).withColumns(to_cartesian()),
        radius_m,
        radius_m,
    )
    return left_keyed.select(*_CUBE_KEY, "one"), right_keyed.select(*_CUBE_KEY, "other")


def _cube_indices(side_m: float) -> dict[str, Column]:
    return {index: floor(col(axis) / side_m) for axis, index in zip(_AXES, _CUBE_KEY)}


def _centre_of_cube(side_m: float) -> dict[str, Column]:
    return {axis: (col(index) + 0.5) * side_m for axis, index in zip(_AXES, _CUBE_KEY)}


def _intersects_surface(side_m: float) -> Column:
    """Return false for cubes too far above or below the Earth's surface to contain a position."""
    altitude = (
        sqrt(sum(centre * centre for centre in _centre_of_cube(side_m).values()))
        - EARTH_RADIUS_M
    )
    return F.abs(altitude) <= side_m


def _explode_to_nearby_cubes(
    points: DataFrame, radius_m: float, side_m: float
) -> DataFrame:
    """Explode each point into one row per cube that lies at least partly within ``radius_m`` of it."""
    gaps = []
    for axis, index in zip(_AXES, _CUBE_KEY):
        coord = col(axis)
        indices = sequence(
            floor((coord - radius_m) / side_m), floor((coord + radius_m) / side_m)
        )
        points = points.withColumn(index, explode(indices))
        gaps.append(
            greatest(F.abs(coord - (col(index) + 0.5) * side_m) - side_m / 2, lit(0.0))
        )
    return points.filter(
        sum(gap * gap for gap in gaps) <= (radius_m + _MIN_CUBE_SIDE_M) ** 2
    )


def _match_nearest_candidate(
    points: DataFrame, candidates: DataFrame, radius_m: float
) -> DataFrame:
    """Match each point to the nearest of its cube's candidate stations.

    The nearest station has the largest dot product with the point. Great-circle distance costs several
    times as much, so it is computed only for candidates within rounding tolerance of that maximum.
    """

    def score_candidate(station: Column) -> Column:
        distance = distance_m("lon", "lat", station["lon"], station["lat"])
        return struct(
            distance.alias("distance_m"), station["id"].alias("nearest_station_id")
        )

    candidates_by_cube = candidates.groupBy(*_CUBE_KEY).agg(
        collect_list("dock").alias("docks")
    )
    top_candidates = F.filter(
        "docks",
        lambda _, i: col("products")[i] >= col("greatest") - _ROUNDING_TOLERANCE_M2,
    )
    within_radius = (
        col("greatest") >= EARTH_RADIUS_M**2 - radius_m**2 / 2 - _ROUNDING_TOLERANCE_M2
    )
    best_match = when(col("best.distance_m") <= radius_m, col("best"))
    return (
        skew_join(points, candidates_by_cube, _CUBE_KEY, "left")
        .withColumn(
            "products",
            transform(
                "docks",
                lambda station: reduce(add, (col(a) * station[a] for a in _AXES)),
            ),
        )
        .withColumn("greatest", array_max("products"))
        .withColumn(
            "best",
            when(within_radius, array_min(transform(top_candidates, score_candidate))),
        )
        .select(
            "record_id",
            *(
                best_match[name].alias(name)
                for name in ("nearest_station_id", "distance_m")
            ),
        )
    )


def _subdivide_candidates(
    points: DataFrame, candidates: DataFrame, side_m: float
) -> DataFrame:
    """Return the candidates for each non-empty child cube with side length ``side_m``."""
    child_key = struct(
        *(index.alias(name) for name, index in _cube_indices(side_m).items())
    )
    child_cubes = points.select(*_CUBE_KEY, child_key.alias("part")).distinct()
    return _prune_candidates(
        skew_join(candidates, child_cubes, _CUBE_KEY).select("part.*", "dock"), side_m
    )


def _prune_candidates(candidates: DataFrame, side_m: float) -> DataFrame:
    """Keep the candidates that could be the nearest station somewhere in their cube.

    A station is dropped if the one nearest to the cube's centre is closer even at the corner that
    favours it most: the filtering test of Kanungo et al., "An Efficient k-Means Clustering Algorithm".
    """
    offsets = [
        col(f"dock.{axis}") - centre for axis, centre in _centre_of_cube(side_m).items()
    ]
    with_distance = candidates.withColumn(
        "squared", sum(offset * offset for offset in offsets)
    )
    nearest_to_centre = with_distance.groupBy(*_CUBE_KEY).agg(
        F.min(struct("squared", "dock")).alias("central")
    )
    l1_distance = sum(
        F.abs(col(f"dock.{axis}") - col(f"central.dock.{axis}")) for axis in _AXES
    )
    tolerance = 1e-7 * (sqrt("squared") + side_m)
    can_be_nearest = (
        col("squared") - col("central.squared") <= side_m * l1_distance + tolerance
    )
    return (
        skew_join(with_distance, nearest_to_centre, _CUBE_KEY)
        .filter(can_be_nearest)
        .select(*_CUBE_KEY, "dock")
    )


def _summarize_cubes(indexed_points: DataFrame) -> DataFrame:
    sample = F.min(struct("record_id", "lon", "lat"))
    return indexed_points.groupBy(*_CUBE_KEY).agg(
        count("*").alias("size"), sample.alias("sample")
    )


def _find_candidate_cube_pairs(
    cubes: DataFrame, link_m: float, side_m: float
) -> DataFrame:
    """Find cube pairs ``one``, ``other`` that may be linked, by joining on fixed-size blocks of cubes."""
    centres = cubes.withColumns(
        {"one": struct(*cubes.columns), **_centre_of_cube(side_m)}
    ).select("one", *_AXES)
    block_side_m = _CUBES_PER_BLOCK * side_m
    neighbours = _explode_to_nearby_cubes(centres, 2 * link_m, block_side_m).select(
        *_CUBE_KEY, col("one").alias("other")
    )
    pairs = centres.withColumns(_cube_indices(block_side_m)).join(neighbours, _CUBE_KEY)
    a = col("one.sample.record_id")
    b = col("other.sample.record_id")
    return pairs.filter((a < b) & _cubes_within_distance(link_m, side_m)).select(
        a.alias("a"), b.alias("b"), "one", "other"
    )


def _cubes_within_distance(link_m: float, side_m: float) -> Column:
    gaps = [
        greatest(F.abs(col("one")[index] - col("other")[index]) - 1, lit(0))
        for index in _CUBE_KEY
    ]
    return sum(gap * gap for gap in gaps) <= (link_m / side_m) ** 2


def _find_linked_cube_pairs(
    pairs: DataFrame,
    indexed_points: DataFrame,
    link_m: float,
    side_m: float,
    max_pairs: int,
) -> DataFrame:
    """Return the cube pairs ``a``, ``b`` connected by two points within ``link_m`` of each other.

    Most pairs are resolved by their sample points. The rest are compared exhaustively if they are small,
    or else replaced by pairs of their octants, until one such pair is linked or none remain.
    """

    def is_linked(left: str, right: str) -> Column:
        return (
            distance_m(f"{left}.lon", f"{left}.lat", f"{right}.lon", f"{right}.lat")
            <= link_m
        )

    def expand_pairs(cube_pairs: DataFrame, contents: DataFrame) -> DataFrame:
        for endpoint in ("one", "other"):
            joined = cube_pairs.select(
                "*", *(f"{endpoint}.{index}" for index in _CUBE_KEY)
            ).join(contents, _CUBE_KEY)
            cube_pairs = joined.withColumn(endpoint, col("content")).select(
                "a", "b", "one", "other"
            )
        return cube_pairs

    samples_linked = is_linked("one.sample", "other.sample")
    edge_dfs = []
    while True:
        pairs = write_through(pairs)
        num_comparisons = col("one.size").cast("double") * col("other.size")
        is_small = (num_comparisons <= max_pairs) | lit(side_m < _MIN_CUBE_SIDE_M)
        positions = indexed_points.select(
            *_CUBE_KEY, struct("lon", "lat").alias("content")
        ).distinct()
        point_pairs = expand_pairs(
            pairs.filter(~samples_linked & is_small), positions
        ).filter(is_linked("one", "other"))
        edge_dfs.append(
            pairs.filter(samples_linked)
            .select("a", "b")
            .unionByName(point_pairs.select("a", "b"))
        )
        unresolved = pairs.filter(~samples_linked & ~is_small)
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        side_m /= 2
        indexed_points = indexed_points.withColumns(_cube_indices(side_m))
        octants = _summarize_cubes(indexed_points).select(
            struct("*").alias("content"),
            *(shiftright(index, 1).alias(index) for index in _CUBE_KEY),
        )
        pairs = expand_pairs(
            unresolved.join(edge_dfs[-1], ["a", "b"], "left_anti"), octants
        ).filter(_cubes_within_distance(link_m, side_m))
