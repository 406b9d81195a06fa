"""Rebuild the serving tables from the full history."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from spokewise.jobs.history_sync import sync_if_enabled
from spokewise.operators import serving, stations
from spokewise.operators.serving import (
    DEFAULT_FLEET,
    SERVING_TABLES,
    FleetProfile,
    digest,
    serving_table,
)
from spokewise.parallel import run_concurrently
from spokewise.schemas import FILE_ORDER, RECORD_ORDER
from spokewise.sources.history import History
from spokewise.sources.serving_store import ServingStore
from spokewise.streaming.ingest import (
    DEFAULT_INGEST_OPTIONS,
    IngestOptions,
    ingest_new_files,
)

# Maps table names to builders. Planning a table can trigger a Spark job, so each is built in its writer thread.
TablePlans = dict[str, Callable[[], DataFrame]]


def plan_serving_tables(
    observations: DataFrame,
    as_of: datetime | Column,
    fleet: FleetProfile = DEFAULT_FLEET,
    tie_break: Sequence[str] = RECORD_ORDER,
    by: Sequence[str] = (),
) -> TablePlans:
    """Return a deferred :func:`~spokewise.operators.serving.serving_table` call for each of the six tables."""
    return {
        name: partial(serving_table, name, observations, as_of, fleet, tie_break, by)
        for name in SERVING_TABLES
    }


def publish_tables(store: ServingStore, tables: TablePlans) -> None:
    """Overwrite the given tables concurrently."""

    def overwrite(name: str) -> None:
        store.overwrite(name, tables[name]())

    run_concurrently(store.spark, (partial(overwrite, name) for name in tables))


def refresh_serving_tables(
    observations: DataFrame,
    store: ServingStore,
    as_of: datetime | None = None,
    fleet: FleetProfile = DEFAULT_FLEET,
    tie_break: Sequence[str] = RECORD_ORDER,
    expired_counts: DataFrame | None = None,
) -> None:
    """Overwrite the six serving tables using a shared ``as_of``, which defaults to the current time.

    Crowding and churn also include expired rows, which are retained only as ``expired_counts``.
    """
    as_of = as_of or datetime.now(UTC)
    tables = plan_serving_tables(observations, as_of, fleet, tie_break)
    if expired_counts is not None:
        crowding = stations.crowding_with_expired(observations, expired_counts)
        tables[serving.STATION_CROWDING] = partial(fleet.with_capacity, crowding)
        tables[serving.STATION_CHURN] = partial(
            stations.churn_against, observations, crowding, as_of
        )
    publish_tables(store, tables)


def run_full_history(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    as_of: datetime | None = None,
    fleet: FleetProfile = DEFAULT_FLEET,
    intake: IngestOptions = DEFAULT_INGEST_OPTIONS,
) -> None:
    """Ingest new raw files into the history and rebuild the serving tables from it."""
    history = History.inside(spark, output_dir)
    store = ServingStore.configured(spark, output_dir)
    ingest_new_files(raw_path, history, intake)
    expired_counts = history.expired.read() if history.expired.exists() else None
    refresh_serving_tables(
        history.read(), store, as_of, fleet, FILE_ORDER, expired_counts
    )
    sync_if_enabled(history.read(), history, store)


def read_digest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the :func:`~spokewise.operators.serving.digest` of the serving tables and history in ``output_dir``."""
    tables = ServingStore.configured(spark, output_dir).read_all(SERVING_TABLES)
    return digest(tables, History.inside(spark, output_dir).read())
