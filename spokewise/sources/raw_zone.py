"""The raw zone: one gzipped GeoJSON file per poll, under ``FEED/raw/YYYY/MM/DD/HH/MM.json.gz``.

Files are read whole, as rows of ``object_key``, ``stored_at`` and ``body``, and parsed with an
explicit schema by :mod:`spokewise.operators.flatten`. Spark's JSON source is line-based and cannot
distinguish a truncated or pretty-printed file from a valid one. It also either fails on a corrupt
archive or skips it along with any file hit by a transient storage error. Here a corrupt archive
has a null ``body``, while a storage error fails the task, which is then retried.

Spark's file sources also hold the entire file listing on the driver and skip zero-byte files.
The zone is therefore listed on the executors as a DataFrame, and a job opens only the files it needs.
"""

import gzip
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import date, datetime
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    substr,
    timestamp_micros,
    try_url_decode,
)
from pyspark.sql.types import StructType

from spokewise.functions.object_keys import KEY_PATTERN, parse_feed_id, parse_poll_time
from spokewise.functions.times import DAY, HOUR, MINUTE, as_utc, in_time_range
from spokewise.sources.files import Location, escape_glob

# Schema of a file listing, and the columns that identify a specific version of a file.
LISTING = "object_key string, path string, stored_at timestamp, size bigint"
FILE_STATE = ("object_key", "stored_at", "size")

# Characters of a key that are percent-encoded in its path: Hadoop cannot open a name with a colon,
# and Spark skips names that start with an underscore or a dot. This also prevents ".." path traversal.
_PATH_ESCAPES = (
    ("%", "%25"),
    (":", "%3A"),
    ("(?<![^/])_", "%5F"),
    (r"(?<![^/])\.", "%2E"),
    ("(?<![^/])/|/$", "%2F"),
)
# An empty folder that marks the root of a zone written by this module, so keys stay relative to that root.
_TOP_MARKER = "_zone"
_WHOLE_FILES = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": "true",
}
_GZIP_MAGIC = b"\x1f\x8b"
_DATE_FOLDER = re.compile(r"/raw/(\d{4}(?:/\d\d){0,2})\Z")
# Depth that each listing step traverses before repartitioning: to the feeds, to their days, then all the rest.
_LISTING_STEPS = (1, 4, float("inf"))
_BYTES_PER_BATCH = 2 << 20


def list_files(spark: SparkSession, path: str, since: date | None = None) -> DataFrame:
    """List a raw zone, one of its subfolders or a single file, using the :data:`LISTING` schema.

    If ``since`` is given, folders for earlier UTC poll dates are skipped, including any late-arriving files in them.
    """
    _require_zone_exists(spark, path)
    uri = _arrow_uri(spark, path)
    full_path = Location(spark, path).full_path().rstrip("/")
    first_folder = f"{since:%Y/%m/%d}" if since else ""
    entry_schema = pa.schema(
        {"below": pa.string(), "stored_us": pa.int64(), "size": pa.int64()}
    )

    def should_include(entry: pyarrow.fs.FileInfo) -> bool:
        match = _DATE_FOLDER.search(entry.path)
        return not (
            entry.base_name.startswith(("_", "."))
            or match
            and match[1] < first_folder[: len(match[1])]
        )

    def expand_folders(entries: DataFrame, depth: float) -> DataFrame:
        """Replace each folder entry (null size) with its contents, traversing up to ``depth`` levels."""

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base = pyarrow.fs.FileSystem.from_uri(uri)

            def visit(
                entry: pyarrow.fs.FileInfo, remaining_depth: float
            ) -> Iterator[dict]:
                relative_path = entry.path.removeprefix(base.rstrip("/"))
                if entry.is_file:
                    yield {
                        "below": relative_path,
                        "stored_us": entry.mtime_ns // 1000,
                        "size": entry.size,
                    }
                elif remaining_depth == 0:
                    yield {"below": relative_path}
                else:
                    for child in filter(
                        should_include,
                        fs.get_file_info(pyarrow.fs.FileSelector(entry.path, True)),
                    ):
                        yield from visit(child, remaining_depth - 1)

            for batch in batches:
                yield batch.drop_null().cast(entry_schema)
                for relative_path in batch.filter(batch["size"].is_null())[
                    "below"
                ].to_pylist():
                    child_entries = list(
                        visit(fs.get_file_info(base.rstrip("/") + relative_path), depth)
                    )
                    yield pa.RecordBatch.from_pylist(child_entries, entry_schema)

        return entries.mapInArrow(
            list_partition, "below string, stored_us bigint, size bigint"
        )

    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS below", "bigint(NULL) stored_us", "bigint(NULL) size"
    )
    for step, depth in enumerate(_LISTING_STEPS):
        # Unlike round-robin, hash partitioning by path stays deterministic if a retried task finds more files.
        repartitioned = entries.repartition(
            spark.sparkContext.defaultParallelism, "below"
        )
        entries = expand_folders(repartitioned if step else entries, depth)
    listing = entries.withColumn("path", concat(lit(full_path), "below"))
    return listing.select(
        _object_key(spark, path),
        "path",
        timestamp_micros("stored_us").alias("stored_at"),
        "size",
    )


def open_files(listing: DataFrame, root: str, keep_content: bool = False) -> DataFrame:
    """Add each file's decompressed binary ``body``, and optionally its raw ``content``, to a listing of ``root``.

    Both are null if the file was deleted after being listed. Also supports streaming DataFrames.
    """
    spark = listing.sparkSession
    new_columns = ["body", "content"] if keep_content else ["body"]
    uri = _arrow_uri(spark, root)
    full_path = Location(spark, root).full_path().rstrip("/")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pyarrow.fs.FileSystem.from_uri(uri)

        def read_file(path: str) -> tuple[bytes | None, bytes | None]:
            try:
                with fs.open_input_stream(
                    base.rstrip("/") + path.removeprefix(full_path), compression=None
                ) as file:
                    content = file.read()
            except FileNotFoundError:
                return None, None
            return _decompress_body(path, content), content

        for batch in batches:
            _, offsets, counts = np.unique(
                np.cumsum(batch["size"]) // _BYTES_PER_BATCH, True, return_counts=True
            )
            for files in map(batch.slice, offsets, counts):
                for name, values in zip(
                    new_columns, zip(*map(read_file, files["path"].to_pylist()))
                ):
                    files = files.append_column(name, pa.array(values, pa.binary()))
                yield files

    schema = reduce(
        lambda acc, name: acc.add(name, "binary"),
        new_columns,
        StructType(list(listing.schema)),
    )
    return listing.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(read_partition, schema)


def read_listed_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the files in a listing of ``root``, adding ``body`` as text and dropping ``path`` and ``size``."""
    return (
        open_files(listing, root)
        .withColumn("body", col("body").cast("string"))
        .drop("path", "size")
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an entire raw zone, one of its subfolders or a single file."""
    return read_listed_files(list_files(spark, path), path)


def read_range(
    spark: SparkSession, root: str, start: datetime, end: datetime
) -> DataFrame:
    """Read every feed's files for polls in ``[start, end)``, listing only the folders for those hours."""
    start, end = as_utc(start), as_utc(end)
    if start > end:
        raise ValueError(f"the range starts at {start}, after its end at {end}")
    _require_zone_exists(spark, root)
    dfs = []
    for file_glob, folders in _range_patterns(start, end).items():
        folder_paths = [
            escape_glob(path)
            for folder in folders
            for path in Location(spark, f"{root}/*/raw/{folder}").matches()
        ]
        if folder_paths:
            dfs.append(
                spark.read.load(folder_paths, **_WHOLE_FILES, pathGlobFilter=file_glob)
            )
    binary_files = (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else spark.createDataFrame([], _WHOLE_FILES["schema"])
    )

    @arrow_udf("binary")
    def decompress_bodies(paths: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(
            map(_decompress_body, paths.to_pylist(), contents.to_pylist()),
            contents.type,
        )

    body = decompress_bodies("path", "content").cast("string").alias("body")
    files = binary_files.select(
        _object_key(spark, root), col("modificationTime").alias("stored_at"), body
    )
    return files.filter(in_time_range(parse_poll_time("object_key"), start, end))


def with_poll_metadata(files: DataFrame) -> DataFrame:
    """Add ``feed_id`` and ``snapshot_ts`` columns parsed from each file's object key."""
    return files.withColumns(
        {
            "feed_id": parse_feed_id("object_key"),
            "snapshot_ts": parse_poll_time("object_key"),
        }
    )


def write_files(files: DataFrame, root: str) -> None:
    """Write each ``body`` gzipped, or each ``content`` as is, to its ``object_key``, overwriting any existing file.

    Spark's writers cannot set file names, so tasks write through Arrow's file systems. Each file is
    written to a temporary path and renamed when complete, which is safe for task retries and running streams.
    """
    Location(files.sparkSession, f"{root}/{_TOP_MARKER}").make_folder()
    uri = _arrow_uri(files.sparkSession, root)
    is_compressed = "content" in files.columns

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, data in zip(batch["path"].to_pylist(), batch["data"]):
                folder = posixpath.dirname(f"{base}/{path}")
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                fs.create_dir(folder)
                with fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(
                        data.as_py()
                        if is_compressed
                        else gzip.compress(data.as_py(), 6, mtime=0)
                    )
                fs.move(temp_path, f"{base}/{path}")
            yield batch.select(["path"])

    path = reduce(
        lambda acc, escape: regexp_replace(acc, *escape),
        _PATH_ESCAPES,
        col("object_key"),
    )
    contents = files.select(
        path.alias("path"),
        col("content" if is_compressed else "body").cast("binary").alias("data"),
    )
    contents.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _require_zone_exists(spark: SparkSession, root: str) -> None:
    """Raise if ``root`` does not exist, so a mistyped path is not treated as an empty zone."""
    if not Location(spark, root).exists():
        raise FileNotFoundError(f"there is no raw zone at {root}")


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return Location(spark, path).uri().replace("s3a://", "s3://", 1)


def _object_key(spark: SparkSession, root: str) -> Column:
    """Derive ``object_key`` from the poll key at the end of each file's ``path``.

    Other files use their full path, so files with the same name in different folders do not collide.
    In a zone created by :func:`write_files`, every key is the path relative to the zone root.
    """
    path = col("path")
    if Location(spark, f"{root}/{_TOP_MARKER}").exists():
        key = substr(path, lit(len(Location(spark, root).full_path()) + 2))
    else:
        key = coalesce(regexp_substr(path, lit(KEY_PATTERN)), path)
    # Escape "+" first: Spark's URL decoding follows form encoding and would turn it into a space.
    return coalesce(try_url_decode(replace(key, lit("+"), lit("%2B"))), key).alias(
        "object_key"
    )


def _decompress_body(path: str, content: bytes) -> bytes | None:
    """Decompress gzip content, or return None for corrupt, truncated or trailing data. Other files pass through."""
    if not path.endswith(".gz") and not content.startswith(_GZIP_MAGIC):
        return content
    members = []
    while content or not members:
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        try:
            members.append(decompressor.decompress(content))
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        content = decompressor.unused_data
    return b"".join(members)


def _range_patterns(start: datetime, end: datetime) -> dict[str, list[str]]:
    """Return the day and hour folders covering a time range, grouped by the file name glob to apply to them."""
    patterns: dict[str, list[str]] = {}
    cursor = start.replace(minute=0, second=0, microsecond=0)
    while cursor < end:
        is_full_day = cursor.hour == 0 and start <= cursor <= end - DAY
        minutes = [
            f"{minute:02d}"
            for minute in range(60)
            if start <= cursor + minute * MINUTE < end
        ]
        if minutes:
            file_glob = (
                "*.json.gz"
                if len(minutes) == 60
                else f"{_glob_alternation(minutes)}.json.gz"
            )
            patterns.setdefault(file_glob, []).append(
                f"{cursor:%Y/%m/%d}" if is_full_day else f"{cursor:%Y/%m/%d/%H}"
            )
        cursor += DAY if is_full_day else HOUR
    return patterns


def _glob_alternation(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"
