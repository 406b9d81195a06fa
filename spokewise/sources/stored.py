"""Plain Parquet tables whose writes are safe to retry after a failure.

All table types rely on empty marker files, which Parquet readers skip, and assume a single writer at a time.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spokewise.functions.times import as_utc
from spokewise.sources.files import Location

_log = logging.getLogger(__name__)

# A partition column value as a string, or None for the null partition.
PartitionValue = str | None
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> None:
    """Write Parquet, rebalancing partitioned output so large partitions are split and small ones get a single file."""
    writer = (
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else rows.write
    )
    writer.mode(mode).option("partitionOverwriteMode", "static").parquet(path)


def collect_partition_values(rows: DataFrame, column: Column) -> set[PartitionValue]:
    """Return the distinct values of a partition column. Only one short string per partition reaches the driver."""
    return {
        value
        for (value,) in rows.select(column.alias("part"))
        .distinct()
        .selectExpr("string(part)")
        .collect()
    }


def format_partition_value(value: PartitionValue) -> str:
    """Format a partition value for use in a path."""
    return _NULL_PARTITION if value is None else value


def list_partition_values(spark: SparkSession, pattern: str) -> set[PartitionValue]:
    """Parse partition values from the trailing ``=value`` of each path matching a glob pattern."""
    values = (path.rpartition("=")[2] for path in Location(spark, pattern).matches())
    return {None if value == _NULL_PARTITION else value for value in values}


def dates_between(
    dates: set[PartitionValue], start: datetime, end: datetime | None
) -> set[str]:
    """Filter ``dates`` to those between the UTC dates of ``start`` and ``end``, inclusive."""
    start_date, end_date = (
        as_utc(bound).date().isoformat() for bound in (start, end or datetime.max)
    )
    # ISO dates sort lexicographically, except for years beyond 9999, which start with a plus sign and are always kept.
    return {
        date
        for date in dates - {None}
        if start_date <= date <= end_date or date.startswith("+")
    }


def register_load_attempt(spark: SparkSession, folder: str, load_id: str) -> bool:
    """Write a load's start marker under ``folder`` and return whether this is its first attempt."""
    return Location(spark, f"{folder}/_loads/{load_id}").touch()


def from_other_loads(load_id: str) -> Column:
    """Return a predicate that excludes rows written by any attempt of the given load."""
    return ~col("load_id").eqNullSafe(load_id)


class AppendTable:
    """An append-only table. Every row is tagged with the ``load_id`` of the load that wrote it.

    Determining the target partitions recomputes the input. To avoid that, a caller can pass an ``outline``:
    a cheaper DataFrame with the same schema and a row for every partition the input may be written to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(f"{schema}, load_id string")

    def exists(self) -> bool:
        """Return whether the table directory exists, meaning a load has been started."""
        return Location(self.spark, self.path).exists()

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table schema."""
        return self.conform(self.spark.range(1).filter(lit(False)), None)

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if nothing has been written yet."""
        return self._read([self.path] if self.exists() else [])

    def partitions(self) -> set[PartitionValue]:
        """List the values of the existing partition directories."""
        return list_partition_values(self.spark, self.partition_folder("*"))

    def partition_folder(self, value: PartitionValue) -> str:
        """Return the directory of a partition."""
        return f"{self.path}/{self.partition_by}={format_partition_value(value)}"

    def read_partitions(self, values: Collection[PartitionValue]) -> DataFrame:
        """Read the given partitions. Unlike filtering :meth:`read`, this avoids listing files in other partitions."""
        return self._read(
            [
                self.partition_folder(value)
                for value in self.partitions()
                if value in values
            ]
        )

    def conform(self, rows: DataFrame, load_id: str | None) -> DataFrame:
        """Tag ``rows`` with ``load_id`` and conform them to the table schema, filling missing columns with null."""
        return rows.withColumn("load_id", lit(load_id).cast("string")).to(self.schema)

    def insert(self, rows: DataFrame, outline: DataFrame | None = None) -> None:
        """Insert conformed rows without checking for duplicates. Only indexed tables use ``outline``."""
        write_parquet(rows, self.path, "append", self.partition_by)

    def append(
        self,
        rows: DataFrame,
        load_id: str,
        key: Sequence[str] = (),
        outline: DataFrame | None = None,
    ) -> None:
        """Append ``rows``, including duplicates. On a retry, append only the rows this load has not yet written.

        Existing rows are matched on all columns, or on ``key`` if values can differ between attempts.
        """
        rows = self.conform(rows, load_id)
        if not register_load_attempt(self.spark, self.path, load_id):
            _log.warning(
                "load %s of %s was tried before; adding only what is missing",
                load_id,
                self.path,
            )
            existing_df = self._stored_beside(rows).filter(col("load_id") == load_id)
            rows = (
                null_safe_anti_join(rows, existing_df, key)
                if key
                else rows.exceptAll(existing_df)
            )
        self.insert(rows, outline)
        _log.info("appended load %s to %s", load_id, self.path)

    def insert_missing(
        self, rows: DataFrame, key: Sequence[str], outline: DataFrame | None = None
    ) -> None:
        """Insert rows whose ``key`` is not in the table yet. The key must determine the partition, if there is one."""
        rows = self.conform(rows, None)
        existing_df = self._stored_beside(
            rows if outline is None else self.conform(outline, None)
        )
        self.insert(null_safe_anti_join(rows, existing_df, key), outline)

    def _stored_beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing data in the target partitions of ``rows``."""
        if self.partition_by and self.exists():
            return self.read_partitions(
                collect_partition_values(rows, col(self.partition_by))
            )
        return self.read()

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)


class VersionedTable:
    """A table that is replaced atomically, so readers see either the old rows or the new ones, never a mix.

    Versions rotate through a fixed number of slot directories. A version is committed once its marker
    exists, and a write only ever overwrites the slot of the oldest version.
    """

    _SLOTS = 3

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        # Cache the schemas of versions written by this instance to avoid a schema inference job on read.
        self._schemas: dict[int, StructType] = {}

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._folders(), default=-1)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version, or the latest one below ``before``. Return None if there is none."""
        version_dirs = self._folders()
        version = max(
            (v for v in version_dirs if before is None or v < before), default=None
        )
        if version is None:
            return None
        return self.spark.read.load(
            version_dirs[version], "parquet", self._schemas.get(version)
        )

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit ``rows`` as the given or next version. Do nothing if that version or a later one is committed."""
        version_dirs = self._folders()
        latest_version = max(version_dirs, default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        slot = (
            (int(version_dirs[latest_version].rpartition("-")[2]) + 1) % self._SLOTS
            if version_dirs
            else 0
        )
        slot_dir = f"{self.path}/slot-{slot}"
        write_parquet(rows, slot_dir, "overwrite", self.partition_by)
        if self.partition_by and not Location(self.spark, f"{slot_dir}/*=*").matches():
            # An empty partitioned write leaves no file to infer the schema from.
            write_parquet(rows.limit(0), slot_dir, "append")
        Location(self.spark, f"{slot_dir}/_version-{version}").touch()
        self._schemas = {
            v: self._schemas[v] for v in version_dirs.keys() & self._schemas.keys()
        }
        self._schemas[version] = rows.schema

    def _folders(self) -> dict[int, str]:
        markers = Location(self.spark, f"{self.path}/slot-*/_version-*").matches()
        return {
            int(version): slot_dir
            for slot_dir, _, version in (
                path.rpartition("/_version-") for path in markers
            )
        }


class StagingArea:
    """Holds a complete copy of replacement data, which serves reads until the overwrite finishes.

    Overwriting ``path`` starts a replacement. Between :meth:`commit` and :meth:`close` it is pending:
    readers use the staged copy, and writers must finish the replacement before doing anything else.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._pending = Location(spark, f"{path}/_pending")
        self._closed = Location(spark, f"{path}/_closed")

    def is_pending(self) -> bool:
        """Return whether the staged copy is complete while the target may still be partially written."""
        return self._pending.exists()

    def commit(self) -> None:
        """Mark the staged copy as complete."""
        self._pending.touch()

    def close(self) -> None:
        """Mark the replacement as finished."""
        self._pending.rename(self._closed)


def null_safe_anti_join(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left anti-join ``rows`` against ``existing_df`` on ``key``, using null-safe equality."""
    existing_keys = existing_df.select(*(col(name).alias(f"_{name}") for name in key))
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"_{name}")) for name in key)
    )
    return rows.join(existing_keys, join_condition, "left_anti")
