"""Flatten nested snapshots and raw file bodies into observations, one row per listed bike."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, posexplode_outer, when

from spokewise.functions import geojson
from spokewise.functions.expressions import evaluate_once
from spokewise.functions.times import parse_iso_time

# File statuses that the loader reads by default: a single-line JSON object.
READABLE_STATUSES = ("ok", "no_features")
# File statuses that are opt-in: a JSON object pretty-printed over multiple lines.
PRETTY_PRINTED_STATUSES = ("multi_line",)


def flatten_snapshots(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``features`` into one observation per element, with ``feature_pos`` and the poll's other columns.

    Missing feature fields become null and the row is kept. With ``keep_empty``, a poll without features
    produces one placeholder row with a null ``feature_pos``. Also supports streaming DataFrames.
    """
    poll_columns = [name for name in snapshots.columns if name != "features"]
    explode = posexplode_outer if keep_empty else posexplode
    properties = col("feature.properties")
    coordinates = col("feature.geometry.coordinates")
    return snapshots.select(
        *poll_columns, explode("features").alias("feature_pos", "feature")
    ).select(
        *poll_columns,
        "feature_pos",
        properties["bike_id"].cast("string").alias("bike_id"),
        parse_iso_time(properties["last_updated_dt"]).alias("ts"),
        properties["current_range_meters"].alias("range_m"),
        get(coordinates, 0).alias("lon"),
        get(coordinates, 1).alias("lat"),
        properties["station_id"].cast("string").alias("station_id"),
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` and add ``status`` and ``features``, the latter typed as in a decoded snapshot."""
    body = col("body")
    collection = col("collection")
    parsed = files.withColumn(
        "collection", evaluate_once(geojson.parse_feature_collection(body))
    )
    status = geojson.classify_body(body, collection)
    return parsed.select(*files.columns, status.alias("status"), "collection.features")


def files_as_snapshots(
    files: DataFrame, statuses: Collection[str] = READABLE_STATUSES
) -> DataFrame:
    """Filter files to the given statuses and replace ``body`` with the parsed ``features``."""
    return (
        decode_files(files).filter(col("status").isin(*statuses)).drop("body", "status")
    )


def flatten_files(
    files: DataFrame, statuses: Collection[str] = READABLE_STATUSES
) -> DataFrame:
    """Return the observations from files that have one of the given statuses."""
    return flatten_snapshots(files_as_snapshots(files, statuses))


def flatten_files_with_status(
    files: DataFrame, statuses: Collection[str] = READABLE_STATUSES
) -> DataFrame:
    """Like :func:`flatten_files`, but add a per-file ``ok`` flag and emit at least one row for every file."""
    is_readable = col("status").isin(*statuses)
    decoded = decode_files(files).withColumns(
        {"ok": is_readable, "features": when(is_readable, col("features"))}
    )
    return flatten_snapshots(decoded.drop("body", "status"), keep_empty=True)


def is_observation() -> Column:
    """Return a predicate that excludes the placeholder rows of polls without observations."""
    return col("feature_pos").isNotNull()
