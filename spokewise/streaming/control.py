"""Helpers for starting streaming queries and replaying a stored table as a stream in arrival order."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spokewise.parallel import run_concurrently
from spokewise.sources.files import Location
from spokewise.workspace import new_folder

# By default, the file source permanently skips files modified more than a week before the newest one.
_MAX_FILE_AGE = "365000d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, reading each file once regardless of its age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    ).parquet(path)


def start(
    writer: DataStreamWriter, path: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``path``.

    If ``every`` is set, the query triggers at that interval until stopped. Otherwise it processes all
    available data and terminates, which suits scheduled jobs.
    """
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into consecutive time ranges of ``arrival_col``. Rows with the same timestamp stay together."""
    min_ts, max_ts = df.agg(
        unix_micros(F.min(arrival_col)), unix_micros(F.max(arrival_col))
    ).first()
    if min_ts is None:
        return [df]
    bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    return [
        df.filter((col(arrival_col) >= lower) & (col(arrival_col) < upper))
        for lower, upper in pairwise(bounds)
    ]


def replay(
    batches: list[DataFrame], start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay ``batches`` through a streaming job, stopping it after each batch and resuming it for the next.

    Batches are staged concurrently, then each is moved into the stream's input directory with a single rename.
    """
    spark = batches[0].sparkSession
    staging_dir = new_folder(spark, "held")
    input_dir = new_folder(spark, "inbox")
    run_concurrently(
        spark,
        (
            partial(df.write.parquet, f"{staging_dir}/wave-{i}")
            for i, df in enumerate(batches)
        ),
    )
    Location(spark, input_dir).make_folder()
    stream = stream_parquet(spark, input_dir, batches[0].schema)
    for i in range(len(batches)):
        Location(spark, f"{staging_dir}/wave-{i}").rename(
            Location(spark, f"{input_dir}/wave-{i}")
        )
        start_job(stream).awaitTermination()
