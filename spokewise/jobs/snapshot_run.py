"""Scheduled job that runs after every poll and analyses each new snapshot file independently."""

import time
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from spokewise.functions.times import utc_date
from spokewise.jobs.fleet_dashboard import (
    get_latest_valid_polls,
    plan_fleet_wide_tables,
)
from spokewise.jobs.history_sync import sync_if_enabled
from spokewise.jobs.refresh import plan_serving_tables, publish_tables
from spokewise.operators import serving
from spokewise.operators.flatten import flatten_files_with_status, is_observation
from spokewise.operators.serving import DEFAULT_FLEET, FLEET_WIDE_PREFIX, FleetProfile
from spokewise.parallel import run_concurrently
from spokewise.rules import POLL_INTERVAL
from spokewise.sources import raw_zone
from spokewise.sources.history import History
from spokewise.sources.serving_store import ServingStore
from spokewise.sources.stored import (
    AppendTable,
    VersionedTable,
    collect_partition_values,
)
from spokewise.workspace import materialize

# Maps each serving table to the run log column that records its row count.
ROW_COUNT_COLUMNS = {
    serving.DECAY_SUMMARY: "decay_rows",
    serving.DEMAND: "demand_rows",
    serving.IDLE_ALERTS: "idle_rows",
    serving.STATION_CROWDING: "crowding_rows",
    serving.GHOST_BIKES: "ghost_rows",
    serving.STATION_CHURN: "churn_rows",
}
_ALL_COUNT_COLUMNS = ["telemetry_rows", *ROW_COUNT_COLUMNS.values()]
_FILE_ORDER_COLUMNS = ("feature_pos",)


def run_log(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the run log: one row per run with its ``ok`` flag, row counts (if successful) and file state at run time."""
    count_fields = ", ".join(f"{name} bigint" for name in _ALL_COUNT_COLUMNS)
    schema = f"object_key string, ok boolean, {count_fields}, file_state string, poll_date date"
    return AppendTable(spark, f"{output_dir}/run_log", schema, partition_by="poll_date")


def run_snapshots(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    fleet: FleetProfile = DEFAULT_FLEET,
    arrivals: DataFrame | None = None,
    since: date | None = None,
) -> DataFrame:
    """Process one snapshot file, or all new files in a folder, and return each run's outcome and row counts.

    Each file is one run, evaluated as of its modification time unless ``arrivals`` overrides ``stored_at``
    for its key, which is needed for files restored from an archive. A successful run appends its rows
    to the history. The serving tables reflect each feed's latest valid poll, so a late-arriving file cannot
    overwrite newer results. Six additional ``fleet_*`` tables combine these polls across all feeds.

    A file that is not one single-line JSON object, including an empty file, is logged as failed and has
    no other effect. It is retried once it changes. Other previously processed files are not read again.

    All files are processed together as one load. Its rows are staged before any table is modified,
    so the next call completes an interrupted load regardless of its own input files.
    """
    staged, current = (
        VersionedTable(spark, f"{output_dir}/{name}")
        for name in ("staged_runs", "current_polls")
    )
    resumed_reports = (
        [_commit_load(staged, current, output_dir, fleet)]
        if staged.version() > current.version()
        else []
    )
    listing = raw_zone.list_files(spark, input_path, since)
    listing = listing.withColumn(
        "file_state", concat_ws(" ", "size", unix_micros("stored_at"))
    )
    if arrivals is not None:
        joined = listing.join(
            arrivals.select("object_key", col("stored_at").alias("arrived")),
            "object_key",
            "left",
        )
        listing = joined.withColumn("stored_at", coalesce("arrived", "stored_at")).drop(
            "arrived"
        )
    files = raw_zone.read_listed_files(
        _find_pending_files(listing, run_log(spark, output_dir)), input_path
    )
    staged.write(
        flatten_files_with_status(files.withColumnRenamed("stored_at", "as_of")).hint(
            "rebalance"
        )
    )
    return reduce(
        DataFrame.unionByName,
        resumed_reports,
        _commit_load(staged, current, output_dir, fleet),
    )


def watch_snapshots(
    spark: SparkSession,
    raw_root: str,
    output_dir: str,
    fleet: FleetProfile = DEFAULT_FLEET,
    every: timedelta | None = POLL_INTERVAL,
    since: date | None = None,
) -> None:
    """Call :func:`run_snapshots` on a raw zone periodically without a scheduler, or once if ``every`` is None or zero."""
    while True:
        start_time = time.monotonic()
        run_snapshots(spark, raw_root, output_dir, fleet, since=since)
        if not every:
            return
        time.sleep(max(start_time + every.total_seconds() - time.monotonic(), 0))


def _find_pending_files(listing: DataFrame, log: AppendTable) -> DataFrame:
    """Return the listed files with no successful run, excluding those that failed and have not changed since."""
    files = materialize(
        raw_zone.with_poll_metadata(listing).withColumn(
            "poll_date", utc_date("snapshot_ts")
        )
    )
    logged_runs = log.read_partitions(collect_partition_values(files, col("poll_date")))
    not_loaded = files.join(logged_runs.filter("ok"), "object_key", "left_anti")
    return not_loaded.join(
        logged_runs.filter(~col("ok")), ["object_key", "file_state"], "left_anti"
    )


def _commit_load(
    staged: VersionedTable,
    current: VersionedTable,
    output_dir: str,
    fleet: FleetProfile,
) -> DataFrame:
    """Write all results of the staged runs, then commit the load by advancing ``current`` to the staged version."""
    spark = staged.spark
    runs = staged.read()
    version = staged.version()
    history = History.inside(spark, output_dir)
    store = ServingStore.configured(spark, output_dir)
    load_id = f"snapshot-run-{version}"
    has_valid_runs = not runs.filter("ok").isEmpty()

    def publish_latest() -> DataFrame:
        latest_polls = materialize(get_latest_valid_polls(runs, current.read()))
        if has_valid_runs:
            observations = latest_polls.filter(is_observation())
            per_feed = plan_serving_tables(
                observations,
                col("as_of"),
                fleet,
                _FILE_ORDER_COLUMNS,
                ["feed_id", "as_of"],
            )
            last_arrival = timestamp_micros(
                lit(latest_polls.agg(unix_micros(F.max("as_of"))).first()[0])
            )
            fleet_wide = {
                FLEET_WIDE_PREFIX + name: plan
                for name, plan in plan_fleet_wide_tables(
                    latest_polls, last_arrival, fleet
                ).items()
            }
            publish_tables(store, per_feed | fleet_wide)
        return latest_polls

    def append_history() -> None:
        if has_valid_runs:
            history.append(
                history.without_backfilled(runs.filter(is_observation())), load_id
            )
            sync_if_enabled(runs.filter(is_observation()), history, store)

    published_polls, report, _ = run_concurrently(
        spark,
        [publish_latest, lambda: materialize(_report(runs, fleet)), append_history],
    )
    run_log(spark, output_dir).append(report, load_id)
    current.write(published_polls, version)
    return report.select("object_key", "ok", *_ALL_COUNT_COLUMNS)


def _report(runs: DataFrame, fleet: FleetProfile) -> DataFrame:
    """Build the run log entries by computing the six serving tables per file and counting their rows."""
    observations = runs.filter(is_observation())
    results = {"telemetry_rows": observations}
    for name, count_col in ROW_COUNT_COLUMNS.items():
        results[count_col] = serving.serving_table(
            name,
            observations,
            col("as_of"),
            fleet,
            _FILE_ORDER_COLUMNS,
            ["object_key", "as_of"],
        )
    file_columns = ("ok", "file_state", "poll_date")
    tagged = (
        rows.select("object_key", lit(kind).alias("kind"))
        for kind, rows in results.items()
    )
    combined = runs.select("object_key", *file_columns).unionByName(
        reduce(DataFrame.unionByName, tagged), True
    )
    counts = (
        when(F.max("ok"), count_if(col("kind") == count_col)).alias(count_col)
        for count_col in _ALL_COUNT_COLUMNS
    )
    return combined.groupBy("object_key").agg(
        *(F.max(name).alias(name) for name in file_columns), *counts
    )
