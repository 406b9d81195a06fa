"""The observation history, stored as Parquet and partitioned by the UTC date of the report."""

import logging
import uuid
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64

from spokewise import schemas
from spokewise.functions.times import in_time_range, as_timestamp_column, utc_date
from spokewise.sources.files import Location
from spokewise.sources.stored import (
    AppendTable,
    PartitionValue,
    StagingArea,
    dates_between,
    format_partition_value,
    collect_partition_values,
    list_partition_values,
    write_parquet,
)
from spokewise.workspace import materialize

_log = logging.getLogger(__name__)

# Each row has a record id, lineage columns (source feed, file and position), or both.
HISTORY_SCHEMA = f"{schemas.ARCHIVE_HISTORY}, ts_date date"
EXPIRED_SCHEMA = (
    "ts_date date, station_id string, expired_rows bigint, cutoff timestamp"
)


def get_partition_dates(observations: DataFrame) -> set[PartitionValue]:
    """Return the history date partitions that the observations belong to."""
    return collect_partition_values(observations, utc_date("ts"))


def in_date_partitions(dates: set[PartitionValue]) -> Column:
    """Return a predicate matching rows in the given date partitions. It never evaluates to null."""
    in_dates = utc_date("ts").cast("string").isin(sorted(dates - {None}))
    return when(col("ts").isNull(), None in dates).otherwise(in_dates)


def as_telemetry(observations: DataFrame) -> DataFrame:
    """Convert stored or newly flattened rows to the telemetry schema. Also supports streaming DataFrames.

    A missing ``record_id`` is filled with a deterministic hash of the row's poll key and position,
    using the source file when the poll time is null.
    """
    file = when(
        col("snapshot_ts").isNull(),
        col("object_key") if "object_key" in observations.columns else "",
    )
    surrogate_key = xxhash64(*schemas.POLL_ORDER, file)
    record_id = (
        coalesce("record_id", surrogate_key)
        if "record_id" in observations.columns
        else surrogate_key
    )
    return observations.select(
        record_id.alias("record_id"), *schemas.OBSERVATION_COLUMNS, "snapshot_ts"
    )


class History(AppendTable):
    """The observation history table. Rows with a null timestamp have their own partition.

    Two side tables hold the rows deleted by repairs (``removed``) and the counts of expired rows (``expired``).
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY_SCHEMA, partition_by="ts_date")
        self.removed = AppendTable(
            spark, f"{path}_removed", f"{HISTORY_SCHEMA}, loaded_by string"
        )
        self.expired = AppendTable(spark, f"{path}_expired", EXPIRED_SCHEMA)
        self._backfilled = AppendTable(
            spark, f"{path}/_backfills/polls", "feed_id string, snapshot_ts timestamp"
        )
        self._staging = StagingArea(spark, f"{path}/_rewrite/staged")
        self._staged = AppendTable(
            spark, self._staging.path, HISTORY_SCHEMA, partition_by="ts_date"
        )

    @classmethod
    def inside(cls, spark: SparkSession, output_dir: str) -> "History":
        """Return the history at its default location in a job's output folder."""
        return cls(spark, f"{output_dir}/telemetry")

    def conform(self, df: DataFrame, load_id: str | None) -> DataFrame:
        """Conform ``df`` to the history schema and derive the ``ts_date`` partition column."""
        return super().conform(df, load_id).withColumn("ts_date", utc_date("ts"))

    def read(self) -> DataFrame:
        """Read the current rows, even if a rewrite is in progress or was interrupted."""
        return (
            self.read_partitions(self.partitions())
            if self._staging.is_pending()
            else super().read()
        )

    def partitions(self) -> set[PartitionValue]:
        """Return the date partitions that may contain rows."""
        return super().partitions() | self._pending_dates()

    def read_partitions(self, values: Collection[PartitionValue]) -> DataFrame:
        """Read the given date partitions, using the staged copy of any with a pending rewrite."""
        pending_dates = self._pending_dates().intersection(values)
        stored_rows = super().read_partitions(set(values) - pending_dates)
        return (
            stored_rows.unionByName(self._staged.read_partitions(pending_dates))
            if pending_dates
            else stored_rows
        )

    def read_between(self, start: datetime, end: datetime | None = None) -> DataFrame:
        """Read rows with ``ts`` in ``[start, end)``, pruning other partitions. Omit ``end`` for no upper bound."""
        df = self.read_partitions(dates_between(self.partitions(), start, end)).filter(
            col("ts") >= as_timestamp_column(start)
        )
        return df if end is None else df.filter(col("ts") < as_timestamp_column(end))

    def read_polled(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows polled in ``[start, end)``, using the poll index to prune partitions when available."""
        dates = self.partitions()
        if self._marker("_polls/indexed").exists():
            poll_days = dates_between(
                list_partition_values(self.spark, f"{self.path}/_polls/day=*"),
                start,
                end,
            )
            dates = {
                date
                for day in poll_days
                for date in list_partition_values(
                    self.spark, f"{self.path}/_polls/day={day}/date=*"
                )
            }
        return self.read_partitions(dates).filter(
            in_time_range(col("snapshot_ts"), start, end)
        )

    def insert(self, df: DataFrame, outline: DataFrame | None = None) -> None:
        """Append conformed rows after updating the index that maps poll days to date partitions.

        ``df`` is scanned twice unless ``outline`` supplies all of its ``snapshot_ts`` and ``ts`` date pairs.
        """
        self.finish_rewrite()
        index_marker = self._marker("_polls/indexed")
        new_rows = df if outline is None else self.conform(outline, None)
        unindexed_rows = (
            new_rows if index_marker.exists() else new_rows.unionByName(self.read())
        )
        date_pairs = unindexed_rows.select(
            utc_date("snapshot_ts").alias("day"), "ts_date"
        ).distinct()
        for day, date in date_pairs.selectExpr(
            "string(day)", "string(ts_date)"
        ).collect():
            self._marker(
                f"_polls/day={format_partition_value(day)}/date={format_partition_value(date)}"
            ).touch()
        index_marker.touch()
        super().insert(df)

    def edits(self) -> int:
        """Return the number of edits made outside the loader. Each edit invalidates running totals."""
        return len(self._marker("_edits/*").matches())

    def note_edit(self) -> None:
        """Increment the :meth:`edits` counter. Call this before making the change."""
        self._marker(f"_edits/{uuid.uuid4().hex}").touch()

    def expired_before(self) -> datetime | None:
        """Return the latest retention cutoff at which rows expired, if any. Earlier polls must not be reloaded."""
        if not self.expired.exists():
            return None
        (epoch_seconds,) = (
            self.expired.read().agg(F.max("cutoff").cast("double")).first()
        )
        return (
            None
            if epoch_seconds is None
            else datetime.fromtimestamp(epoch_seconds, UTC)
        )

    def replace_polls(
        self, reloaded: DataFrame, start: datetime, end: datetime, load_id: str
    ) -> None:
        """Replace the stored rows of the ``reloaded`` polls in ``[start, end)`` with their reloaded rows.

        A reloaded row with a null ``feature_pos`` represents a poll with no bikes. Missing rows are
        appended. Only partitions containing stale rows are rewritten, so filling a gap or rerunning
        the same replacement leaves existing files untouched.
        """
        self.finish_rewrite()
        reloaded = materialize(self.conform(reloaded, load_id))
        polls = reloaded.select(*schemas.POLL).distinct()
        rows = reloaded.filter(col("feature_pos").isNotNull())
        expected_rows = rows.drop("load_id")
        rows_in_range = self.read_polled(start, end)
        stored_rows = materialize(
            rows_in_range.join(polls, polls.columns, "left_semi").select(
                expected_rows.columns
            )
        )
        stale_dates = get_partition_dates(stored_rows.exceptAll(expected_rows))
        missing_rows = materialize(
            expected_rows.filter(~in_date_partitions(stale_dates)).exceptAll(
                stored_rows
            )
        )
        if stale_dates or not missing_rows.isEmpty():
            self.note_edit()
            self.insert(self.conform(missing_rows, load_id))
            unaffected_rows = self.read_partitions(stale_dates).join(
                polls, polls.columns, "left_anti"
            )
            self.rewrite(
                stale_dates,
                rows.filter(in_date_partitions(stale_dates)).unionByName(
                    unaffected_rows
                ),
            )
        self.mark_backfilled(rows)

    def mark_backfilled(self, observations: DataFrame) -> None:
        """Record these observations' polls as backfilled, so :meth:`without_backfilled` excludes them."""
        self._backfilled.insert_missing(
            observations.select(*schemas.POLL).dropna().distinct(), schemas.POLL
        )

    def without_backfilled(self, observations: DataFrame) -> DataFrame:
        """Filter out incoming rows from polls that a backfill has already stored."""
        if not self._backfilled.exists():
            return observations
        return observations.join(
            self._backfilled.read(), list(schemas.POLL), "left_anti"
        )

    def rewrite(
        self, dates: set[PartitionValue], df: DataFrame, **side_outputs: DataFrame
    ) -> None:
        """Overwrite the given date partitions with ``df``, and append ``side_outputs`` to ``removed`` or ``expired``.

        All data is staged first, so the rewrite is atomic: an interruption leaves either the old rows
        or the complete change. The input rows must have been read after :meth:`finish_rewrite`.
        """
        if not dates:
            return
        _log.info("rewriting %d dates of %s", len(dates), self.path)
        staging_dir = self._staging.path
        write_parquet(
            df.select(*self.schema.names), staging_dir, "overwrite", "ts_date"
        )
        for name, side_output in side_outputs.items():
            write_parquet(
                side_output, f"{staging_dir}/_beside/{name}/rewrite-{uuid.uuid4().hex}"
            )
        for date in dates:
            Location(
                self.spark, f"{staging_dir}/_dates/date={format_partition_value(date)}"
            ).touch()
        self._staging.commit()
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Apply the staged rewrite, if there is one. Every step is idempotent."""
        if not (dates := self._pending_dates()):
            return
        for name, table in {"removed": self.removed, "expired": self.expired}.items():
            for path in Location(
                self.spark, f"{self._staging.path}/_beside/{name}/*"
            ).matches():
                table.append(
                    self.spark.read.parquet(path), load_id=path.rpartition("/")[2]
                )
        writer = (
            self._staged.read()
            .hint("rebalance", "ts_date")
            .write.partitionBy("ts_date")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        for date in dates - self._staged.partitions():
            write_parquet(
                self.empty().drop("ts_date"), self.partition_folder(date), "overwrite"
            )
        self._staging.close()

    def _pending_dates(self) -> set[PartitionValue]:
        return (
            list_partition_values(self.spark, f"{self._staging.path}/_dates/date=*")
            if self._staging.is_pending()
            else set()
        )

    def _marker(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")
