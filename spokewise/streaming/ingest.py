"""Streaming ingestion from the raw zone into the history table, loading each new file exactly once."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spokewise.operators.flatten import (
    READABLE_STATUSES,
    files_as_snapshots,
    flatten_snapshots,
)
from spokewise.sources import raw_zone
from spokewise.sources.files import Location
from spokewise.sources.history import History
from spokewise.streaming.control import start, stream_parquet
from spokewise.workspace import materialize

# Starts a job on a stream of decoded snapshots. It triggers at the given interval or, if None, runs until caught up.
StartJob = Callable[[DataFrame, timedelta | None], StreamingQuery]


@dataclass(frozen=True)
class IngestOptions:
    """Selects the raw zone files to ingest: accepted statuses, earliest poll date and maximum files per batch."""

    statuses: Collection[str] = READABLE_STATUSES
    since: date | None = None
    max_files_per_batch: int | None = None


DEFAULT_INGEST_OPTIONS = IngestOptions()


class FileManifest:
    """A per-job manifest of the files discovered in a raw zone, used as the job's streaming source.

    Executors list the zone and compare it with the manifest, so no single process holds all file names.
    A file is new if its object key is not in the manifest, regardless of the key's age or the modification time.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str,
        path: str,
        options: IngestOptions = DEFAULT_INGEST_OPTIONS,
    ):
        self.spark = spark
        self.raw_root = raw_root
        self.intake = options
        self._ledger = f"{path}/_arrivals/files"
        Location(spark, self._ledger).make_folder()

    def discover(self) -> None:
        """List the raw zone and register new files. Zero-byte files are skipped until they have content."""
        self.announce(
            raw_zone.list_files(self.spark, self.raw_root, self.intake.since).filter(
                col("size") > 0
            )
        )

    def announce(self, listing: DataFrame) -> None:
        """Register the new files in ``listing``. Stores with file notifications can use this to skip a full listing."""
        known_files = self.spark.read.schema(raw_zone.LISTING).parquet(self._ledger)
        new_files = materialize(listing.join(known_files, "object_key", "left_anti"))
        if not new_files.isEmpty():
            writer = new_files.hint("rebalance").write.option(
                "maxRecordsPerFile", self.intake.max_files_per_batch or 0
            )
            writer.parquet(self._ledger, mode="append")

    def snapshots(self) -> DataFrame:
        """Read the registered files as a stream of decoded snapshots."""
        entries = stream_parquet(
            self.spark,
            self._ledger,
            raw_zone.LISTING,
            self.intake.max_files_per_batch and 1,
        )
        files = raw_zone.with_poll_metadata(
            raw_zone.read_listed_files(entries, self.raw_root)
        )
        return files_as_snapshots(files, self.intake.statuses)

    def follow(self, start_job: StartJob, every: timedelta | None = None) -> None:
        """Run a job on the available files. If ``every`` is set, keep polling for new files until the job stops."""
        self.discover()
        query = start_job(self.snapshots(), every)
        try:
            while every and not query.awaitTermination(every.total_seconds()):
                self.discover()
            query.awaitTermination()
        finally:
            query.stop()


def start_ingest(
    history: History, snapshots: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Stream decoded snapshots into the history table.

    A batch retried after a failure reuses its load ID, so no rows are written twice.
    """

    def append_batch(observations: DataFrame, batch_id: int) -> None:
        history.append(
            materialize(history.without_backfilled(observations)), f"ingest-{batch_id}"
        )

    return start(
        flatten_snapshots(snapshots).writeStream.foreachBatch(append_batch),
        history.path,
        every,
    )


def ingest_new_files(
    raw_root: str,
    history: History,
    options: IngestOptions = DEFAULT_INGEST_OPTIONS,
    every: timedelta | None = None,
) -> None:
    """Ingest the files that arrived since the last run. If ``every`` is set, keep ingesting at that interval."""
    FileManifest(history.spark, raw_root, history.path, options).follow(
        partial(start_ingest, history), every
    )
