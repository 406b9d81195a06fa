"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from spokewise import schemas
from spokewise.sources import raw_zone
from spokewise.sources.history import History, as_telemetry
from spokewise.workspace import new_folder


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history: one row per bike listed in a poll. ``data_dir`` may also be a job's output folder."""
    if (history := History.inside(spark, data_dir)).exists():
        return as_telemetry(history.read())
    return spark.read.schema(schemas.TELEMETRY).parquet(f"{data_dir}/telemetry.parquet")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read polls that are parsed but not flattened: one row per delivery."""
    return spark.read.schema(schemas.SNAPSHOTS).parquet(f"{data_dir}/snapshots.parquet")


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw zone: one row per file, with its decompressed text."""
    return spark.read.schema(schemas.RAW_FILES).parquet(f"{data_dir}/raw_files.parquet")


def read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a second deployment's raw zone: one row per file, with its raw bytes, which may be corrupt."""
    return spark.read.schema(schemas.ARCHIVE_FILES).parquet(
        f"{data_dir}/archive_files.parquet"
    )


def read_archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history loaded from the second deployment's raw zone, with each row's source file and position."""
    return spark.read.schema(schemas.ARCHIVE_HISTORY).parquet(
        f"{data_dir}/archive_history.parquet"
    )


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained station table, which may have missing or duplicate stations."""
    return spark.read.schema(schemas.STATIONS).parquet(f"{data_dir}/stations.parquet")


def unpack_raw_zone(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived raw files as a raw zone in a new shared folder, and return its path."""
    root = new_folder(spark, "raw-zone")
    raw_zone.write_files(ensure_parallelism(read_raw_files(spark, data_dir)), root)
    return root


def unpack_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore the second deployment's files byte for byte in a new shared folder, and return its path."""
    root = new_folder(spark, "raw-zone")
    raw_zone.write_files(ensure_parallelism(read_archive_files(spark, data_dir)), root)
    return root


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scanned table across all cores for expensive per-row work, such as parsing file bodies.

    Text compresses so well that hours of data fit in one input split. Skips the shuffle if there are enough splits.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
