"""Order statistics that avoid sorting or buffering a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    median,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from spokewise.operators.skew import find_hot_keys
from spokewise.workspace import materialize


def get_top_k_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their row number in ``pos``. Each task emits only its local top ``k``."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(row_number().over(Window.orderBy(*order_by)).alias("pos"), "*")


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``pos``: a consecutive, 1-based row number in global sort order.

    Rows are range-partitioned, numbered within each partition and offset by the row count of the
    preceding partitions. Ties are broken by source partition id, so a large run of equal rows spans several
    partitions. The checkpoint freezes the sampled range bounds, keeping retried tasks consistent with the counts.
    """
    ordered = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    numbered = materialize(
        ordered.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    partition_sizes = numbered.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_pos = F.sum("size").over(Window.orderBy("_range"))
    offsets = partition_sizes.select(
        "_range", (last_pos - col("last_serial")).alias("_offset")
    )
    pos = col("_serial") + col("_offset")
    return numbered.join(broadcast(offsets), "_range").select(
        pos.alias("pos"), *df.columns
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``count`` and exact ``median`` of ``value_col`` by ``keys``, or globally if ``keys`` is empty.

    Spark's median buffers all of a group's values in one task, so hot keys are bucketed into
    ranges instead. Groups with only null values are omitted. ``df`` is scanned more than once.
    """
    values = df.select(
        struct(lit(0), *keys).alias("group"),
        col(value_col).cast("double").alias("value"),
    )
    values = values.filter(col("value").isNotNull())
    hot_keys = find_hot_keys(values, ["group"], cut_along=col("value"))
    non_hot_values = values if hot_keys is None else values.filter(~hot_keys.is_hot)
    medians = non_hot_values.groupBy("group").agg(
        F.count("*").alias("count"), median("value").alias("median")
    )
    if hot_keys is not None:
        hot_values = values.filter(hot_keys.is_hot).withColumn(
            "range", hot_keys.slice_of(col("value"))
        )
        medians = medians.unionByName(_medians_by_rank(hot_values))
    return medians.select(
        *(col("group")[key].alias(key) for key in keys), "count", "median"
    )


def _medians_by_rank(values: DataFrame) -> DataFrame:
    """Compute medians of a few large groups by counting values per ``range`` and sorting only the middle ranges."""

    def filter_median_rows(
        df: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        """Keep rows spanning rank ``count / 2``. Each represents ``size`` values; ``below`` is the starting offset."""
        cumulative_count = col("below") + F.sum("size").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        )
        below = col("below")
        size = col("size")
        count = col("count")
        return df.withColumn("below", cumulative_count - size).filter(
            (2 * below <= count) & (count <= 2 * (below + size))
        )

    size = F.count("*").alias("size")
    range_counts = (
        values.groupBy("group", "range")
        .agg(size)
        .withColumns(
            {"count": F.sum("size").over(Window.partitionBy("group")), "below": lit(0)}
        )
    )
    # The broadcast has at most two rows per hot group.
    median_ranges = broadcast(
        filter_median_rows(range_counts, ["group"], "range").drop("size")
    )
    value_counts = (
        values.join(median_ranges, ["group", "range"])
        .groupBy(*median_ranges.columns, "value")
        .agg(size)
    )
    median_rows = filter_median_rows(value_counts, ["group", "range"], "value")
    return median_rows.groupBy("group", "count").agg(avg("value").alias("median"))
