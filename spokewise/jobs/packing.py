"""Compact the raw zone's small files into one compressed bundle per feed and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    sha2,
    url_encode,
    when,
)

from spokewise.functions.object_keys import parse_feed_id, parse_poll_time
from spokewise.functions.times import utc_date
from spokewise.sources import raw_zone
from spokewise.sources.stored import AppendTable, collect_partition_values
from spokewise.workspace import materialize

_BUNDLE_SCHEMA = (
    "object_key string, stored_at timestamp, body binary, poll_date date, feed string"
)
_QUARANTINE_SCHEMA = (
    "object_key string, stored_at timestamp, size bigint, status string, content binary"
)


class _BundleTable(AppendTable):
    def insert(self, rows: DataFrame) -> None:
        """Append one file to each bundle. Consecutive polls are similar, so sorting by key improves compression."""
        sorted_rows = rows.hint("rebalance", "poll_date", "feed").sortWithinPartitions(
            "poll_date", "feed", "object_key"
        )
        sorted_rows.write.partitionBy("poll_date", "feed").mode("append").parquet(
            self.path, compression="zstd"
        )


class BundleStore:
    """A folder of bundles (Parquet partitions of decompressed file bodies) and a quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.packed = _BundleTable(
            spark, f"{folder}/bundles", _BUNDLE_SCHEMA, partition_by="poll_date"
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def pack(self, raw_root: str, since: date | None = None) -> DataFrame:
        """Append new raw files to their bundles and return the ``status`` of every listed file.

        Files with an unparseable key (``bad_key``) or an invalid gzip archive (``damaged``) are quarantined
        with their raw bytes and retried once they change. A ``packed`` file is reported with its ``bundle``
        and the size and checksum of its body as read back from that bundle. Bundles are append-only,
        so the next run completes an interrupted one. The raw zone is not modified.
        """
        listing = materialize(
            _with_partition_columns(raw_zone.list_files(self.spark, raw_root, since))
        )
        dates = collect_partition_values(listing, col("poll_date"))
        not_packed = listing.join(
            self.packed.read_partitions(dates), "object_key", "left_anti"
        )
        pending = not_packed.join(
            self.quarantine.read(), list(raw_zone.FILE_STATE), "left_anti"
        )

        error_status = when(col("poll_date").isNull(), "bad_key").when(
            col("body").isNull(), "damaged"
        )
        files = raw_zone.open_files(pending, raw_root, keep_content=True).filter(
            col("content").isNotNull()
        )
        is_valid = error_status.isNull()
        files = materialize(
            files.withColumns(
                {"status": error_status, "content": when(~is_valid, col("content"))}
            )
        )
        for table, rows in (
            (self.packed, files.filter(is_valid)),
            (self.quarantine, files.filter(~is_valid)),
        ):
            if not rows.isEmpty():
                table.insert(table.conform(rows, None))
        return self._statuses(listing, self.packed.read_partitions(dates))

    def restore(self, object_key: str) -> bytes:
        """Return the body of a packed file, reading only its bundle."""
        partition = _with_partition_columns(
            self.spark.range(1).select(lit(object_key).alias("object_key"))
        ).first()
        bundle = self.packed.read_partitions({str(partition.poll_date)}).filter(
            col("feed") == partition.feed
        )
        if (
            row := bundle.filter(col("object_key") == object_key).select("body").first()
        ) is None:
            raise KeyError(f"{object_key} is not packed")
        return bytes(row.body)

    def _statuses(self, listing: DataFrame, packed: DataFrame) -> DataFrame:
        packed_metadata = packed.select(
            "object_key",
            lit("packed").alias("status"),
            regexp_replace(
                "object_key", r"/raw(/\d+/\d+/\d+)/[^/]+/[^/]+\z", "$1"
            ).alias("bundle"),
            length("body").cast("long").alias("body_bytes"),
            sha2("body", 256).alias("body_sha256"),
        )
        quarantined_files = self.quarantine.read().join(
            listing, list(raw_zone.FILE_STATE), "left_semi"
        )
        packed_files = packed_metadata.join(listing, "object_key", "left_semi")
        return packed_files.unionByName(
            quarantined_files.select("object_key", "status"), allowMissingColumns=True
        )


def _with_partition_columns(files: DataFrame) -> DataFrame:
    """Add ``poll_date`` and ``feed``. The feed id is URL-encoded so it is safe to use as a folder name."""
    key = col("object_key")
    return files.withColumns(
        {
            "poll_date": utc_date(parse_poll_time(key)),
            "feed": url_encode(parse_feed_id(key)),
        }
    )
