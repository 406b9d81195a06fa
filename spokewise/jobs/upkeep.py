"""Maintenance jobs that merge, compact, expire, upsert and quarantine stored observations."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from spokewise.functions.times import day_start, as_timestamp_column, utc_date
from spokewise.operators.bikes import get_latest_rows
from spokewise.operators.increments import deduplicate_observations, upsert_latest
from spokewise.operators.quality import with_failure_reasons
from spokewise.operators.timeline import deduplicate_reports, is_report
from spokewise.parallel import run_concurrently
from spokewise.rules import FULL_RANGE_M
from spokewise.schemas import FILE_ORDER
from spokewise.sources.files import Location
from spokewise.sources.history import History, in_date_partitions
from spokewise.sources.stored import (
    PartitionValue,
    VersionedTable,
    collect_partition_values,
    write_parquet,
)
from spokewise.workspace import materialize


def merge_reports(
    observations: DataFrame,
    reports: History,
    quarantine: History,
    tie_break: Sequence[str],
) -> None:
    """Insert new reports, deduplicated on ``bike_id`` and ``ts``, and quarantine rows missing either key.

    Among duplicates, the first row by ``tie_break`` is kept. Stored reports are never updated.
    Both inserts skip existing rows, so the merge is idempotent and safe to rerun after an interruption.
    """
    grouped = materialize(_group_reports_by_day(observations, tie_break))
    report_days = grouped.filter(col("_report"))
    incomplete = grouped.filter(~col("_report"))
    new_reports = deduplicate_reports(observations.filter(is_report()), tie_break)
    insert_tasks = [
        partial(
            reports.insert_missing, new_reports, ["bike_id", "ts"], outline=report_days
        ),
        partial(
            quarantine.insert_missing,
            incomplete.dropDuplicates(list(tie_break)),
            tie_break,
            outline=incomplete,
        ),
    ]
    run_concurrently(reports.spark, insert_tasks)


def _group_reports_by_day(
    observations: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    """Collapse reports to one ``_report`` row per poll date and report date. Incomplete rows keep their values."""
    day_starts = {name: day_start(name) for name in ("ts", "snapshot_ts")}
    columns = (
        when(is_report(), day_starts.get(name)).otherwise(col(name)).alias(name)
        for name in observations.columns
    )
    masked = observations.select(is_report().alias("_report"), *columns)
    # Exclude the coordinates from the deduplication key, where Spark would normalize -0.0 to 0.0.
    return masked.dropDuplicates(
        [
            name
            for name in masked.columns
            if name in tie_break or name not in ("lon", "lat")
        ]
    )


def compact_history(observations: DataFrame, path: str) -> DataFrame:
    """Publish and return a date-partitioned copy of the history with identical observations deduplicated.

    The source is not modified, and any previous version at ``path`` stays readable until the new one is complete.
    """
    compacted = VersionedTable(observations.sparkSession, path, partition_by="ts_date")
    compacted.write(
        deduplicate_observations(observations).withColumn("ts_date", utc_date("ts"))
    )
    return compacted.read()


def merge_small_files(
    history: History, max_files: int = 32, small_file_bytes: int = 16 << 20
) -> set[PartitionValue]:
    """Compact partitions that frequent loads have left with many small files and return their dates. Rows are unchanged."""
    history.finish_rewrite()
    folders = {
        date: Location(history.spark, history.partition_folder(date))
        for date in history.partitions()
    }
    dates = {
        date
        for date, folder in folders.items()
        if folder.file_count() > max(max_files, folder.size() / small_file_bytes)
    }
    history.rewrite(dates, history.read_partitions(dates))
    return dates


def expire_history(history: History, cutoff: datetime) -> None:
    """Replace rows older than ``cutoff`` with counts per date and station in ``history.expired``.

    A row expires if its poll time is before the cutoff and its report time is also before it or null. Each
    bike's latest row is always retained, so ghost bike, crowding and churn results are unaffected. Rows and
    counts are updated in one staged rewrite, so an interruption cannot lose or double-count rows.
    """
    history.finish_rewrite()
    cutoff_ts = as_timestamp_column(cutoff)
    is_old = coalesce(
        (col("snapshot_ts") < cutoff_ts) & (coalesce("ts", "snapshot_ts") < cutoff_ts),
        lit(False),
    )
    exempt_rows = materialize(
        get_latest_rows(history.read(), FILE_ORDER).filter(is_old)
    )
    count_deltas = (
        history.read()
        .filter(is_old)
        .withColumn("rows", lit(1))
        .unionByName(exempt_rows.withColumn("rows", lit(-1)))
    )
    counts = count_deltas.groupBy("ts_date", "station_id").agg(
        F.sum("rows").alias("expired_rows")
    )
    expired_counts = materialize(
        counts.filter(col("expired_rows") > 0).withColumn("cutoff", cutoff_ts)
    )
    if dates := collect_partition_values(expired_counts, col("ts_date")):
        history.note_edit()
        retained = (
            history.read_partitions(dates)
            .filter(~is_old)
            .unionByName(exempt_rows.filter(in_date_partitions(dates)))
        )
        history.rewrite(dates, retained, expired=expired_counts)


def retention_summary(history: History) -> DataFrame:
    """Return the history's ``kept_rows`` and ``expired_rows`` counts per date and station."""
    retained = history.read().select("ts_date", "station_id", lit(1).alias("kept"))
    combined = retained.unionByName(
        history.expired.read(), allowMissingColumns=True
    ).fillna(0, ["expired_rows"])
    return combined.groupBy("ts_date", "station_id").agg(
        count("kept").alias("kept_rows"), F.sum("expired_rows").alias("expired_rows")
    )


def upsert_latest_state(
    observations: DataFrame, state: VersionedTable, tie_break: Sequence[str]
) -> None:
    """Atomically upsert each bike's latest observation into the state table."""
    state.write(upsert_latest(state.read(), observations, tie_break))


def quarantine_observations(
    observations: DataFrame,
    clean_path: str,
    quarantine_path: str,
    full_range_m: int = FULL_RANGE_M,
) -> DataFrame:
    """Split observations into new clean and quarantine tables and return the quarantined rows with their ``reasons``."""
    spark = observations.sparkSession
    validated = with_failure_reasons(observations, full_range_m)
    is_valid = col("reasons") == ""
    tables = {
        clean_path: validated.filter(is_valid).drop("reasons"),
        quarantine_path: validated.filter(~is_valid),
    }
    run_concurrently(
        spark, (partial(write_parquet, rows, path) for path, rows in tables.items())
    )
    return spark.read.schema(validated.schema).parquet(quarantine_path)
