"""Raw zone jobs that land polls, validate files and load observations."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, to_json, when

from spokewise.functions.object_keys import build_object_key
from spokewise.functions.times import as_utc
from spokewise.operators.feeds import summarize_files
from spokewise.operators.flatten import (
    READABLE_STATUSES,
    decode_files,
    files_as_snapshots,
    flatten_files,
    flatten_snapshots,
)
from spokewise.sources import raw_zone
from spokewise.sources.history import History
from spokewise.sources.stored import AppendTable, write_parquet
from spokewise.workspace import materialize


def land_snapshots(snapshots: DataFrame, root: str) -> None:
    """Write the latest poll for each feed and minute as a gzipped, single-line GeoJSON file."""
    polls = snapshots.groupBy(
        build_object_key("feed_id", "snapshot_ts").alias("object_key")
    ).agg(max_by("features", "snapshot_ts").alias("features"))
    body = to_json(struct(lit("FeatureCollection").alias("type"), "features"))
    raw_zone.write_files(polls.select("object_key", body.alias("body")), root)


def summarize_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``features`` count, ``docked`` count and total range for each raw file."""
    files = decode_files(raw_zone.read_files(spark, root)).select(
        "object_key", "features"
    )
    return (
        flatten_snapshots(files, keep_empty=True)
        .groupBy("object_key")
        .agg(
            count("feature_pos").alias("features"),
            count("station_id").alias("docked"),
            F.sum("range_m").alias("range_sum_m"),
        )
    )


def validate_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Classify every file and quarantine the unreadable ones with their bodies, without inserting duplicates."""
    is_unreadable = ~col("status").isin(*READABLE_STATUSES)
    report = summarize_files(decode_files(files.select("object_key", "body")))
    report = materialize(report.withColumn("body", when(is_unreadable, col("body"))))
    quarantine = AppendTable(
        files.sparkSession,
        quarantine_path,
        "object_key string, status string, body string",
    )
    quarantine.insert_missing(
        report.filter(is_unreadable), key=["object_key", "status"]
    )
    return report.select("object_key", "status", "features", "body_bytes")


def load_observations(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    statuses: Collection[str] = READABLE_STATUSES,
) -> DataFrame:
    """Flatten the files at ``raw_path`` into a new Parquet table of observations and return it.

    Unreadable files yield no rows. Pass ``PRETTY_PRINTED_STATUSES`` as ``statuses`` to recover pretty-printed files.
    """
    observations = flatten_files(
        raw_zone.read_files(spark, raw_path).drop("stored_at"), statuses
    )
    write_parquet(observations.hint("rebalance"), table_path)
    return spark.read.schema(observations.schema).parquet(table_path)


def backfill(
    root: str,
    history: History,
    start: datetime,
    end: datetime,
    statuses: Collection[str] = READABLE_STATUSES,
) -> None:
    """Reload the polls from ``start`` up to ``end``, replacing their history rows with the current file contents.

    A poll whose file is missing or unreadable keeps its stored rows, so a wrong path or an expired raw
    zone cannot empty the history. A loader that processes these files later will not duplicate their rows.
    """
    if (cutoff := history.expired_before()) and as_utc(start) < cutoff:
        raise ValueError(
            f"polls before {cutoff} have expired; reloading them would count their rows twice"
        )
    files = raw_zone.with_poll_metadata(
        raw_zone.read_range(history.spark, root, start, end)
    )
    reloaded = flatten_snapshots(files_as_snapshots(files, statuses), keep_empty=True)
    history.replace_polls(reloaded, start, end, load_id="backfill")
