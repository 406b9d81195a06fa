"""Replicate the history to the serving store for consumers that cannot access the Parquet folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from spokewise import schemas
from spokewise.functions.times import utc_date
from spokewise.sources.files import Location
from spokewise.sources.history import History, as_telemetry
from spokewise.sources.serving_store import ServingStore

TELEMETRY_TABLE = "telemetry"
_SYNCED_SCHEMA = f"{schemas.TELEMETRY}, sync_no int, poll_date date"
# Epoch day for rows with a null poll time; earlier than any valid timestamp.
_NULL_DAY_SENTINEL = -(2**31)


def sync_history(telemetry: DataFrame, store: ServingStore) -> None:
    """Append rows whose ``record_id`` is not in the store, tagged with this call's ``sync_no`` (starting at 1).

    Missing rows are found by querying the store, so rerunning an interrupted sync reuses its number
    and appends only the remaining rows. A record's poll time is immutable, so only stored rows
    within the poll time range of the input are read.
    """
    existing_markers = Location(
        store.spark, f"{store.root}/_syncs/finished-*"
    ).matches()
    sync_no = 1 + max(
        (int(path.rpartition("-")[2]) for path in existing_markers), default=0
    )

    target = store.read(TELEMETRY_TABLE, _SYNCED_SCHEMA)
    incoming = telemetry.withColumn("poll_date", utc_date("snapshot_ts"))
    missing = _find_missing_rows(incoming, _stored_beside(incoming, target)).withColumn(
        "sync_no", lit(sync_no)
    )
    store.append(
        TELEMETRY_TABLE, missing.select(*target.columns), partition_by="poll_date"
    )

    marker = Location(store.spark, f"{store.root}/_syncs/finished-{sync_no}")
    if existing_markers:
        Location(store.spark, existing_markers[0]).rename(marker)
    else:
        marker.touch()


def read_synced(store: ServingStore) -> DataFrame:
    """Read the store's copy of the history, including the ``sync_no`` that inserted each row."""
    return store.read(TELEMETRY_TABLE, _SYNCED_SCHEMA).drop("poll_date")


def sync_if_enabled(rows: DataFrame, history: History, store: ServingStore) -> None:
    """Sync history rows if the store is configured to hold them and its table is not the history table itself."""
    if not store.holds_history:
        return
    path = store.path_of(TELEMETRY_TABLE)
    if (
        not path
        or Location(store.spark, path).uri()
        != Location(store.spark, history.path).uri()
    ):
        sync_history(as_telemetry(rows), store)
    elif store.format != "parquet":
        raise ValueError(
            f"{path} holds the Parquet history; give the {store.format} store a location of its own"
        )


def _stored_beside(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Return target rows whose poll time is null or in the incoming range. Only boundary dates need timestamps parsed."""
    poll_ts = col("snapshot_ts")
    poll_date = col("poll_date")
    bounds = incoming.agg(
        unix_micros(F.min(poll_ts)), unix_micros(F.max(poll_ts))
    ).first()
    min_ts, max_ts = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    interior_rows = target.filter(
        (poll_date > utc_date(min_ts)) & (poll_date < utc_date(max_ts))
    )
    boundary_rows = target.filter(
        poll_date.isin(utc_date(min_ts), utc_date(max_ts)) | poll_date.isNull()
    )
    return interior_rows.unionByName(
        boundary_rows.filter(poll_ts.between(min_ts, max_ts) | poll_ts.isNull())
    )


def _find_missing_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming rows whose ``record_id`` is not already stored.

    A join on ids alone identifies the poll days that are entirely new or already synced. Full rows are
    shuffled for comparison only on partially synced days. Only epoch days are collected to the driver.
    """
    epoch_day = coalesce(unix_date("poll_date"), lit(_NULL_DAY_SENTINEL))
    stored_ids = stored.groupBy("record_id").agg(F.min(epoch_day).alias("stored_on"))
    day_pairs = (
        incoming.join(stored_ids, "record_id", "left")
        .select(epoch_day, "stored_on")
        .distinct()
        .collect()
    )
    days_to_sync = {
        incoming_day for incoming_day, stored_day in day_pairs if stored_day is None
    }
    overlaps = [
        pair for pair in day_pairs if pair[0] in days_to_sync and pair[1] is not None
    ]
    partial_days = {incoming_day for incoming_day, _ in overlaps}
    existing_rows = stored.filter(
        epoch_day.isin({stored_day for _, stored_day in overlaps})
    )
    missing_on_partial_days = incoming.filter(epoch_day.isin(partial_days)).join(
        existing_rows, "record_id", "left_anti"
    )
    return incoming.filter(epoch_day.isin(days_to_sync - partial_days)).unionByName(
        missing_on_partial_days
    )
