"""Explicit schemas and column groups. Nothing is inferred, so empty inputs get the same schema as any other."""

OBSERVATION = "bike_id string, ts timestamp, range_m bigint, lon double, lat double, station_id string"
READINGS = ("range_m", "lon", "lat", "station_id")
OBSERVATION_COLUMNS = ("bike_id", "ts", *READINGS)

TELEMETRY = f"record_id bigint, {OBSERVATION}, snapshot_ts timestamp"
FEATURE = """struct<
    geometry: struct<coordinates: array<double>>,
    properties: struct<bike_id: string, last_updated_dt: string, current_range_meters: bigint, station_id: string>>
"""
SNAPSHOTS = f"feed_id string, snapshot_ts timestamp, features array<{FEATURE}>"
RAW_FILES = "object_key string, stored_at timestamp, body string"
ARCHIVE_FILES = "object_key string, stored_at timestamp, content binary"
ARCHIVE_HISTORY = f"{TELEMETRY}, feed_id string, object_key string, feature_pos int"
STATIONS = "station_id string, capacity bigint, lon double, lat double"

# Key columns that identify a poll.
POLL = ("feed_id", "snapshot_ts")
# Tie-break columns for a bike's observations with equal timestamps, by data source. Nulls sort
# first, so FILE_ORDER puts rows that came with a record id before those loaded from files.
RECORD_ORDER = ("record_id",)
POLL_ORDER = ("snapshot_ts", "feed_id", "feature_pos")
PLACE_IN_ZONE = ("object_key", "feature_pos")
FILE_ORDER = (*PLACE_IN_ZONE, "record_id")
