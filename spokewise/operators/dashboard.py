"""Dashboard views over the serving tables. Legacy table schemas are also supported."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, try_divide
from pyspark.sql.types import StringType

from spokewise.functions.times import parse_iso_time
from spokewise.operators.ranking import with_global_row_number, get_top_k_rows
from spokewise.rules import TOP_K


def map_cells(demand: DataFrame) -> DataFrame:
    """Cast the demand table's cell ids to strings, as map layers expect."""
    id_cols = [name for name in ("cell", "h3") if name in demand.columns]
    return demand.withColumns({name: col(name).cast("string") for name in id_cols})


def newest_first(rows: DataFrame, tie_break: Sequence[str] = ("bike_id",)) -> DataFrame:
    """Add the row number ``pos`` to alerts or ghost bikes, newest first. A string ``ts`` is parsed as a timestamp."""
    if isinstance(rows.schema["ts"].dataType, StringType):
        rows = rows.withColumn("ts", parse_iso_time(col("ts")))
    return with_global_row_number(
        rows, [desc_nulls_last("ts"), *map(asc_nulls_last, tie_break)]
    )


def most_crowded(crowding: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` stations by ``pct_full``, or by ``bikes`` if that column is missing."""
    return _top_stations(
        crowding, "pct_full" if "pct_full" in crowding.columns else "bikes", k
    )


def with_churn_pct(churn: DataFrame) -> DataFrame:
    """Add ``churn_pct`` from the ``churn_rate`` column if present, falling back to the count columns, then null."""

    def col_or_null(name: str) -> Column:
        return col(name) if name in churn.columns else lit(None).cast("double")

    rate_from_counts = try_divide(
        col_or_null("distinct_bikes_24h"), col_or_null("current_bikes")
    )
    rate = col("churn_rate") if "churn_rate" in churn.columns else rate_from_counts
    return churn.withColumn("churn_pct", 100 * rate)


def highest_churn(churn: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` stations by churn percentage."""
    return _top_stations(with_churn_pct(churn), "churn_pct", k)


def _top_stations(stations: DataFrame, metric_col: str, k: int) -> DataFrame:
    return get_top_k_rows(
        stations, [desc_nulls_last(metric_col), asc_nulls_last("station_id")], k
    )
