"""Build the fleet-wide dashboard from the latest valid poll of each feed."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, row_number, struct

from spokewise.jobs.refresh import TablePlans, plan_serving_tables, publish_tables
from spokewise.operators import battery, serving
from spokewise.operators.flatten import flatten_files_with_status, is_observation
from spokewise.operators.serving import DEFAULT_FLEET, FleetProfile
from spokewise.schemas import PLACE_IN_ZONE
from spokewise.sources import raw_zone
from spokewise.sources.serving_store import ServingStore
from spokewise.sources.stored import VersionedTable
from spokewise.workspace import materialize, write_through

# If a feed's latest files are all unreadable, each retry multiplies the number of files read by this factor.
_LOOKBACK_GROWTH_FACTOR = 8


def run_fleet_dashboard(
    spark: SparkSession,
    raw_root: str,
    output_dir: str,
    as_of: datetime | None = None,
    fleet: FleetProfile = DEFAULT_FLEET,
    since: date | None = None,
) -> None:
    """Overwrite the six serving tables with results computed over the latest readable file of every feed.

    Only files newer than a feed's last successful load are read, latest first, and that load is retained until
    one of them is readable. If the fleet has a station list, crowding includes ``capacity`` and ``pct_full``.
    """
    current = VersionedTable(spark, f"{output_dir}/fleet_polls")
    polls = raw_zone.with_poll_metadata(
        raw_zone.list_files(spark, raw_root, since)
    ).filter(col("snapshot_ts").isNotNull())
    if (stored := current.read()) is not None:
        watermarks = stored.groupBy("feed_id").agg(F.max("snapshot_ts").alias("loaded"))
        is_newer = coalesce(col("snapshot_ts") > col("loaded"), lit(True))
        polls = (
            polls.join(watermarks, "feed_id", "left").filter(is_newer).drop("loaded")
        )
    current.write(get_latest_valid_polls(_read_until_valid(polls, raw_root), stored))
    publish_tables(
        ServingStore.configured(spark, output_dir),
        plan_fleet_wide_tables(current.read(), as_of or datetime.now(UTC), fleet),
    )


def get_latest_valid_polls(runs: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return the rows of each feed's latest valid (``ok``) file, from the flattened ``runs`` and any ``stored`` rows."""
    valid_rows = (
        runs.filter("ok") if stored is None else runs.filter("ok").unionByName(stored)
    )
    latest_key = max_by("object_key", struct("snapshot_ts", "object_key")).alias(
        "object_key"
    )
    return valid_rows.join(
        valid_rows.groupBy("feed_id").agg(latest_key), "object_key", "left_semi"
    )


def plan_fleet_wide_tables(
    polls: DataFrame, as_of: datetime | Column, fleet: FleetProfile
) -> TablePlans:
    """Plan the six serving tables across feeds. Every observation counts, but a bike in two feeds is treated as one bike.

    Alerts retain their file key and position, which their dashboard tab uses to break timestamp ties.
    """
    observations = polls.filter(is_observation())
    alerts = partial(
        battery.low_range_alerts, observations, fleet.low_range_m, by=PLACE_IN_ZONE
    )
    return plan_serving_tables(observations, as_of, fleet, PLACE_IN_ZONE) | {
        serving.IDLE_ALERTS: alerts
    }


def _read_until_valid(polls: DataFrame, raw_root: str) -> DataFrame:
    """Read and flatten each feed's files in batches, latest first, until one is readable or none remain."""
    recency_rank = row_number().over(
        Window.partitionBy("feed_id").orderBy(desc("snapshot_ts"))
    )
    pending = write_through(polls)
    all_runs = None
    batch_size = _LOOKBACK_GROWTH_FACTOR // 2
    while all_runs is None or not pending.isEmpty():
        batch = (
            pending.withColumn("age", recency_rank)
            .filter(col("age") <= batch_size)
            .drop("age")
        )
        runs = materialize(
            flatten_files_with_status(raw_zone.read_listed_files(batch, raw_root))
        )
        all_runs = runs if all_runs is None else all_runs.unionByName(runs)
        batch_size = batch_size * _LOOKBACK_GROWTH_FACTOR
        unresolved = pending.join(
            runs.filter("ok").select("feed_id").distinct(), "feed_id", "left_anti"
        )
        pending = write_through(
            unresolved.join(runs.filter(~col("ok")), "object_key", "left_anti")
        )
    return all_runs
