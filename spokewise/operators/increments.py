"""Incrementally update stored results with new observations, without reprocessing the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from spokewise.operators.battery import decay_totals, range_drops
from spokewise.operators.bikes import get_latest_per_bike
from spokewise.schemas import OBSERVATION_COLUMNS, READINGS
from spokewise.workspace import materialize


def merge_increments(
    existing: DataFrame | None, increments: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to the ``sum_columns`` of the existing table, grouping by all other columns."""
    if existing is None:
        return increments
    keys = [name for name in increments.columns if name not in sum_columns]
    return (
        existing.unionByName(increments)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Return one row per distinct observation, with its first and last poll times and its number of ``copies``."""
    return observations.groupBy(*OBSERVATION_COLUMNS).agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        count("*").alias("copies"),
    )


def upsert_latest(
    existing: DataFrame | None, observations: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    """Upsert the latest observation for each non-null ``bike_id`` and record the ``action`` taken.

    Only a strictly newer report replaces an existing row, so out-of-order and duplicate reports are ignored.
    """
    candidates = get_latest_per_bike(
        observations.filter(col("bike_id").isNotNull()), tie_break
    )
    if existing is None:
        return candidates.withColumn("action", lit("inserted"))
    report = struct("ts", *READINGS)
    joined = existing.select("bike_id", report.alias("old")).join(
        candidates.select("bike_id", report.alias("new")), "bike_id", "full"
    )
    is_newer = coalesce(col("new.ts") > col("old.ts"), col("new.ts").isNotNull())
    action = (
        when(col("old").isNull(), "inserted")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    latest = when(action == "kept", col("old")).otherwise(col("new"))
    return joined.select("bike_id", latest.alias("row"), action.alias("action")).select(
        "bike_id", "row.*", "action"
    )


def latest_by_bike(
    existing: DataFrame | None, observations: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    """Merge new observations into a previous result, keeping the ``latest`` observation per ``bike_id``."""
    new_rows = observations.select(
        "bike_id", struct("ts", *tie_break, *READINGS).alias("latest")
    )
    candidates = new_rows if existing is None else new_rows.unionByName(existing)
    return candidates.groupBy("bike_id").agg(F.max("latest").alias("latest"))


def compute_decay_corrections(
    context_rows: DataFrame, new_rows: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    """Compute the deltas to ``drops`` and ``lost_m`` per ``hour`` from inserting ``new_rows`` into the history.

    A new row pairs with each of its two neighbours, replacing the pair that they formed. It is therefore
    enough to count drops with and without the new rows over any existing ``context_rows`` that include
    those neighbours: all other pairs cancel out.

    ``new_rows`` is scanned up to three times, so it should be checkpointed or read from storage.
    """
    signed_context = materialize(context_rows.withColumn("sign", explode(lit([-1, 1]))))
    series = signed_context.unionByName(
        new_rows.select(*context_rows.columns, lit(1).alias("sign"))
    )
    deltas = decay_totals(
        range_drops(series, tie_break=tie_break, by=["sign"]), weight=col("sign")
    )
    return deltas.filter((col("drops") != 0) | (col("lost_m") != 0))
