"""Bike movements between stations: origin-destination flows, turnover, service areas and PageRank."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from spokewise.functions.times import MINUTE, elapsed, hour_start, add_duration
from spokewise.operators.graph import label_components, page_rank
from spokewise.operators.ranking import exact_median
from spokewise.operators.stations import is_docked
from spokewise.operators.timeline import with_adjacent_reports
from spokewise.workspace import materialize

_ROUTE_KEY = ["from_station_id", "to_station_id"]


def detect_station_moves(observations: DataFrame) -> DataFrame:
    """Return every station change between a bike's consecutive docked reports, regardless of duration."""
    docked = with_adjacent_reports(observations, ["station_id"], keep=is_docked())
    return docked.filter(col("station_id") != col("prev_station_id")).select(
        "bike_id",
        col("prev_station_id").alias("from_station_id"),
        col("prev_ts").alias("left_ts"),
        col("station_id").alias("to_station_id"),
        col("ts").alias("arrived_ts"),
    )


def station_flows(moves: DataFrame) -> DataFrame:
    """Compute the move count, distinct bikes and exact median minutes per origin-destination pair."""
    durations = materialize(
        moves.select(
            *_ROUTE_KEY,
            "bike_id",
            elapsed("left_ts", "arrived_ts", MINUTE).alias("minutes")
        )
    )
    bike_counts = durations.groupBy(*_ROUTE_KEY).agg(
        count_distinct("bike_id").alias("bikes")
    )
    return (
        exact_median(durations, _ROUTE_KEY, "minutes")
        .join(bike_counts, _ROUTE_KEY)
        .select(
            *_ROUTE_KEY,
            col("count").alias("moves"),
            "bikes",
            col("median").alias("median_minutes")
        )
    )


def station_turnover_hourly(moves: DataFrame) -> DataFrame:
    """Compute arrivals, departures and net inflow per station and hour."""
    departure = struct(
        col("from_station_id").alias("station_id"), col("left_ts").alias("ts")
    )
    arrival = struct(
        col("to_station_id").alias("station_id"), col("arrived_ts").alias("ts")
    )
    events = moves.select(
        posexplode(array(departure, arrival)).alias("arrives", "event")
    )
    return (
        events.groupBy("event.station_id", hour_start("event.ts").alias("hour"))
        .agg(
            F.sum("arrives").alias("arrivals"),
            F.sum(1 - col("arrives")).alias("departures"),
        )
        .withColumn("net_bikes", col("arrivals") - col("departures"))
    )


def station_service_areas(
    observations: DataFrame,
    min_moves: int = 2,
    max_ride_duration: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Group active stations into service areas, the connected components of the ride graph.

    Two stations share an edge if at least ``min_moves`` moves between them, in either direction, each took
    at most ``max_ride_duration``; slower moves are likely operator transport. The area ID is the minimum
    station ID in the area.
    """
    docked = with_adjacent_reports(observations, ["station_id"], keep=is_docked())
    ride_origin = when(
        col("ts") <= add_duration("prev_ts", max_ride_duration), col("prev_station_id")
    )
    # A report that does not end a ride becomes a self-loop, so its station is still included as a node.
    edges = materialize(
        docked.groupBy(
            least("station_id", ride_origin).alias("a"),
            greatest("station_id", ride_origin).alias("b"),
        ).count()
    )
    stations = edges.select(explode(array("a", "b")).alias("node")).distinct()
    return label_components(stations, edges.filter(col("count") >= min_moves)).select(
        col("node").alias("station_id"),
        col("component").alias("area_id"),
        col("component_size").alias("area_stations"),
    )


def compute_station_page_rank(
    moves: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each station's inbound and outbound move counts and its PageRank (long-run share of bikes)."""
    routes = materialize(
        moves.groupBy(*_ROUTE_KEY).count().toDF("source", "target", "weight")
    )
    endpoints = routes.select(
        "weight", posexplode(array("source", "target")).alias("arrives", "node")
    )
    traffic = endpoints.groupBy("node").agg(
        F.sum(col("weight") * col("arrives")).alias("moves_in"),
        F.sum(col("weight") * (1 - col("arrives"))).alias("moves_out"),
    )
    scores = page_rank(routes, damping, tolerance).hint("shuffle_hash")
    return traffic.join(scores, "node").withColumnRenamed("node", "station_id")
