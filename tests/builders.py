"""Helpers for building small test inputs and collecting results as plain Python values."""

import gzip
import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spokewise import schemas

NOW = datetime(2025, 8, 8, 21, tzinfo=UTC)
LON, LAT = -6.26, 53.35
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def at(time_of_day: str, day: int = 8) -> datetime:
    """Return the UTC timestamp for the given time and day in August 2025."""
    return datetime.fromisoformat(f"2025-08-{day:02d}T{time_of_day}Z")


def ago(**span: float) -> datetime:
    """Return :data:`NOW` minus the given duration."""
    return NOW - timedelta(**span)


def north(metres: float) -> float:
    """Return the latitude ``metres`` north of the default position."""
    return LAT + metres / METRES_PER_DEGREE


def seen(
    bike_id: str | None,
    ts: datetime | None,
    range_m: int | None = 20_000,
    **more: object,
) -> dict:
    """Build a telemetry row, using defaults for unspecified fields."""
    return {
        "bike_id": bike_id,
        "ts": ts,
        "range_m": range_m,
        "lon": LON,
        "lat": LAT,
        "snapshot_ts": NOW,
        **more,
    }


def table(spark: SparkSession, data: Iterable, schema: str) -> DataFrame:
    """Build a DataFrame from tuples or dicts, parsed in the JVM so that reading it needs no Python worker."""
    column_names = spark.createDataFrame([], schema).columns
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in data
    ]
    records_json = json.dumps(records, default=datetime.isoformat)
    return spark.sql(
        "SELECT inline(from_json(?, ?))", [records_json, f"array<struct<{schema}>>"]
    )


def telemetry(
    spark: SparkSession, observations: Iterable[dict], first_id: int = 1
) -> DataFrame:
    """Build a telemetry DataFrame with sequential record IDs in input order."""
    records = (
        {"record_id": record_id, **row}
        for record_id, row in enumerate(observations, first_id)
    )
    return table(spark, records, schemas.TELEMETRY)


def feature(
    bike_id: object,
    last_updated: object = "2025-08-08 20:00:00",
    range_m: object = 20_000,
    station_id: object = None,
) -> dict:
    """Build a GeoJSON feature at the default position."""
    return {
        "geometry": {"coordinates": [LON, LAT]},
        "properties": {
            "bike_id": bike_id,
            "last_updated_dt": last_updated,
            "current_range_meters": range_m,
            "station_id": station_id,
        },
    }


def collection(*features: object, indent: int | None = None) -> str:
    """Serialize features as a GeoJSON FeatureCollection, the body of a snapshot file."""
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=indent
    )


def key(time_of_day: str, feed_id: str = "north", day: int = 8) -> str:
    """Return the object key for a poll."""
    return f"{feed_id}/raw/{at(time_of_day, day):%Y/%m/%d/%H/%M}.json.gz"


def write_gzipped_files(root: Path, bodies: Mapping[str, str]) -> str:
    """Write each body as a gzip file under its object key, without using the library under test."""
    for object_key, body in bodies.items():
        (root / object_key).parent.mkdir(parents=True, exist_ok=True)
        (root / object_key).write_bytes(gzip.compress(body.encode()))
    return str(root)


def rows(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples in ascending order, nulls first; return scalars if one column is requested."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    tuples = zip(*(column.to_pylist() for column in arrow_table.columns))
    sorted_rows = sorted(
        tuples, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def data_files(root: Path) -> Counter:
    """Return the Parquet files under a directory with their modification times."""
    return Counter((path, path.stat().st_mtime_ns) for path in root.rglob("*.parquet"))
