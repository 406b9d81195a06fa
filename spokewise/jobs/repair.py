"""Reconcile a history table against its source raw zone and repair it in place.

The history should contain one row per feature of each readable file. A stored row matches a feature
if the file key, feature position and all values are equal.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct, when

from spokewise.functions.times import as_timestamp_column
from spokewise.operators.flatten import (
    READABLE_STATUSES,
    flatten_files_with_status,
    is_observation,
)
from spokewise.schemas import OBSERVATION_COLUMNS, PLACE_IN_ZONE
from spokewise.sources import raw_zone
from spokewise.sources.history import History, get_partition_dates, in_date_partitions
from spokewise.workspace import materialize

# Load id assigned to rows inserted by a repair.
REPAIR_LOAD = "repair"
# Statuses of files whose stored rows cannot be verified.
UNVERIFIED_STATUSES = ("absent", "unreadable")
_MATCH_COLUMNS = (*PLACE_IN_ZONE, *OBSERVATION_COLUMNS)


def reconcile(
    files: DataFrame, stored: DataFrame, statuses: Collection[str] = READABLE_STATUSES
) -> DataFrame:
    """Return the reconciliation ``status`` and row counts for each object key in ``files`` or ``stored``.

    The status is ``absent``, ``unreadable``, ``ok`` or ``differs``. ``missing_rows`` counts unmatched ``file_rows``
    and ``surplus_rows`` unmatched ``stored_rows``. Without a readable file, all counts but ``stored_rows`` are null.
    """
    return _summarize_by_file(
        _compare_row_counts(_build_expected_rows(files, statuses), stored)
    )


def repair_history(
    raw_root: str, history: History, statuses: Collection[str] = READABLE_STATUSES
) -> DataFrame:
    """Repair the history to match every readable file and return the pre-repair :func:`reconcile` report.

    Each feature keeps its matching row with the lowest record id, or is inserted if it has no match. All
    other rows with a readable file's key move to ``history.removed``. Rows from absent or unreadable files
    and from polls before the expiry cutoff are retained. Only date partitions that lose a row are rewritten.
    An interrupted repair loses no valid rows and is completed by the next run.
    """
    history.finish_rewrite()
    listing = raw_zone.with_poll_metadata(raw_zone.list_files(history.spark, raw_root))
    stored = history.read()
    if cutoff := history.expired_before():
        is_unexpired = coalesce(
            col("snapshot_ts") >= as_timestamp_column(cutoff), lit(True)
        )
        listing = listing.filter(is_unexpired)
        stored = stored.filter(is_unexpired)
    expected = materialize(
        _build_expected_rows(raw_zone.read_listed_files(listing, raw_root), statuses)
    )
    row_counts = materialize(_compare_row_counts(expected, stored))
    readable_keys = expected.filter("ok").select("object_key").distinct()

    surplus = row_counts.filter(col("stored") > col("expected")).join(
        readable_keys, "object_key", "left_semi"
    )
    missing = raw_zone.with_poll_metadata(
        row_counts.filter(col("stored") < col("expected"))
    )
    missing = missing.withColumn(
        "feed_id", when(col("snapshot_ts").isNotNull(), col("feed_id"))
    )
    if (dates := get_partition_dates(surplus)) or not missing.isEmpty():
        history.note_edit()
        history.mark_backfilled(missing)
        inserts = history.conform(missing, REPAIR_LOAD)
        history.insert(inserts.filter(~in_date_partitions(dates)))
        retained, removed = _split_surplus_rows(history.read_partitions(dates), surplus)
        audit_rows = removed.withColumnRenamed("load_id", "loaded_by")
        history.rewrite(
            dates,
            retained.unionByName(inserts.filter(in_date_partitions(dates))),
            removed=audit_rows,
        )
    return _summarize_by_file(row_counts)


def _build_expected_rows(files: DataFrame, statuses: Collection[str]) -> DataFrame:
    return flatten_files_with_status(files.select("object_key", "body"), statuses)


def _compare_row_counts(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the ``expected`` and ``stored`` occurrences of each distinct row. Rows from a file carry its ``ok`` flag."""
    file_rows = expected.select(
        *_MATCH_COLUMNS, "ok", is_observation().alias("expected")
    )
    stored_rows = stored.filter(col("object_key").isNotNull()).select(
        *_MATCH_COLUMNS, lit(True).alias("stored")
    )
    grouped = file_rows.unionByName(stored_rows, allowMissingColumns=True).groupBy(
        *_MATCH_COLUMNS
    )
    return grouped.agg(
        F.max("ok").alias("ok"),
        *(count_if(side).alias(side) for side in ("expected", "stored")),
    )


def _summarize_by_file(row_counts: DataFrame) -> DataFrame:
    is_readable = F.max("ok")
    matched = F.sum(least("expected", "stored"))
    missing = F.sum("expected") - matched
    surplus = F.sum("stored") - matched
    status = (
        when(is_readable.isNull(), "absent")
        .when(~is_readable, "unreadable")
        .when(missing + surplus == 0, "ok")
    )
    return row_counts.groupBy("object_key").agg(
        status.otherwise("differs").alias("status"),
        when(is_readable, F.sum("expected")).alias("file_rows"),
        F.sum("stored").alias("stored_rows"),
        when(is_readable, missing).alias("missing_rows"),
        when(is_readable, surplus).alias("surplus_rows"),
    )


def _split_surplus_rows(
    stored: DataFrame, surplus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into retained and removed rows, given the distinct rows that occur more often than expected."""
    surplus_keys = surplus.select(
        struct(*_MATCH_COLUMNS).alias("match"), (col("expected") > 0).alias("wanted")
    )
    flagged = materialize(
        stored.withColumn("match", struct(*_MATCH_COLUMNS)).join(
            surplus_keys, "match", "left"
        )
    )
    sort_key = struct(
        col("record_id").isNull(), "record_id", struct(*stored.columns).alias("row")
    )
    deduplicated = (
        flagged.filter("wanted")
        .groupBy("match")
        .agg(F.min(sort_key).alias("first"))
        .select("first.row.*")
    )
    has_surplus = col("wanted").isNotNull()
    unaffected, affected = (
        flagged.filter(condition).select(*stored.columns)
        for condition in (~has_surplus, has_surplus)
    )
    return unaffected.unionByName(deduplicated), affected.exceptAll(deduplicated)
