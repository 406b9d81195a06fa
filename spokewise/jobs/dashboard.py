"""Read the serving tables and apply the view for each dashboard tab."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from spokewise.operators import dashboard, serving
from spokewise.parallel import run_concurrently
from spokewise.schemas import PLACE_IN_ZONE
from spokewise.sources.serving_store import ServingStore

# Maps each serving table to its tab name and its metric columns, in order of preference.
TABS = {
    serving.DEMAND: ("demand", ["count"]),
    serving.DECAY_SUMMARY: ("decay", ["avg_decay_pct_h"]),
    serving.IDLE_ALERTS: ("alerts", ["range_m"]),
    serving.GHOST_BIKES: ("ghosts", ["range_m"]),
    serving.STATION_CROWDING: ("crowding", ["pct_full", "bikes"]),
    serving.STATION_CHURN: ("churn", ["churn_pct"]),
}


def _sort_alerts(alerts: DataFrame) -> DataFrame:
    return dashboard.newest_first(
        alerts, PLACE_IN_ZONE if "object_key" in alerts.columns else ["bike_id"]
    )


_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    serving.DECAY_SUMMARY: lambda decay: decay.orderBy("hour"),
    serving.DEMAND: dashboard.map_cells,
    serving.IDLE_ALERTS: _sort_alerts,
    serving.STATION_CROWDING: dashboard.most_crowded,
    serving.GHOST_BIKES: dashboard.newest_first,
    serving.STATION_CHURN: dashboard.highest_churn,
}


def read_tab(
    store: ServingStore, table_name: str, feed_id: str | None = None
) -> DataFrame:
    """Return a table's dashboard view for the whole fleet or, after snapshot runs, for a single feed.

    If the table was never written, return an empty DataFrame with no columns.
    """
    if feed_id is None:
        return _apply_view(table_name, _read_fleet_wide(store, table_name))
    if "feed_id" not in (df := store.read(table_name)).columns:
        raise ValueError(f"{table_name} is not stored by feed")
    return _apply_view(table_name, df.filter(col("feed_id") == feed_id))


def read_all_tabs(store: ServingStore) -> DataFrame:
    """Union all six tabs into a common schema: ``tab``, ``pos`` (ranked tabs only), ``item``, ``ts`` and ``value``."""

    def read_normalized_tab(table_name: str) -> DataFrame:
        tab_df, (tab, metric_columns) = read_tab(store, table_name), TABS[table_name]

        def resolve_column(*candidates: str) -> Column:
            return next(
                (col(column) for column in candidates if column in tab_df.columns),
                lit(None),
            )

        return tab_df.select(
            lit(tab).alias("tab"),
            resolve_column("pos").cast("long").alias("pos"),
            resolve_column("bike_id", "station_id", "h3", "cell")
            .cast("string")
            .alias("item"),
            resolve_column("ts", "hour").cast("timestamp").alias("ts"),
            resolve_column(*metric_columns).cast("double").alias("value"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            store.spark, (partial(read_normalized_tab, name) for name in TABS)
        ),
    )


def describe_tabs(
    store: ServingStore, table_names: Sequence[str] = serving.SERVING_TABLES
) -> DataFrame:
    """Return each table's stored and displayed row counts, whether it is empty, and its column names."""

    def count_rows(table_name: str) -> DataFrame:
        df = _read_fleet_wide(store, table_name)
        stored_df = df.select(lit(True).alias("stored"))
        shown_df = _apply_view(table_name, df).select(lit(False).alias("stored"))
        return stored_df.unionByName(shown_df).agg(
            lit(table_name).alias("table_name"),
            count_if("stored").alias("stored_rows"),
            count_if(~col("stored")).alias("shown_rows"),
            (count_if("stored") == 0).alias("is_empty"),
            lit(",".join(sorted(df.columns))).alias("column_names"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            store.spark, (partial(count_rows, name) for name in table_names)
        ),
    )


def _read_fleet_wide(store: ServingStore, table_name: str) -> DataFrame:
    df = store.read(table_name)
    return (
        store.read(serving.FLEET_WIDE_PREFIX + table_name)
        if "feed_id" in df.columns
        else df
    )


def _apply_view(table_name: str, df: DataFrame) -> DataFrame:
    return _VIEWS[table_name](df) if df.columns and table_name in _VIEWS else df
