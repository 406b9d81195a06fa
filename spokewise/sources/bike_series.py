"""Per-bike time series of range readings, used to look up the rows adjacent to a late-arriving report."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    pmod,
    struct,
    when,
    xxhash64,
)

from spokewise.functions.times import utc_date
from spokewise.parallel import run_concurrently
from spokewise.sources.history import HISTORY_SCHEMA
from spokewise.sources.stored import (
    AppendTable,
    from_other_loads,
    collect_partition_values,
    null_safe_anti_join,
)
from spokewise.workspace import materialize

# Number of hash buckets for bike ids. It must not change while a folder is in use.
BUCKETS_SETTING = "spark.spokewise.series.buckets"
_DEFAULT_BUCKETS = 8


class _BikeSortedTable(AppendTable):
    def insert(self, df: DataFrame, outline: DataFrame | None = None) -> None:
        """Append rows sorted by bike and timestamp, so scans for a few bikes can skip most Parquet pages."""
        sorted_df = df.hint("rebalance", "part").sortWithinPartitions(
            "part", "bike_id", "ts"
        )
        sorted_df.write.partitionBy("part").mode("append").parquet(self.path)


class BikeSeries:
    """A projection of the history, partitioned by date and bike hash bucket, with an index of each bike's dates.

    Both tables are append-only. An in-order report needs neither, since its only neighbour is the
    bike's latest row. A late report requires reading the bike's rows for up to three dates.
    """

    def __init__(self, spark: SparkSession, folder: str, tie_break: Sequence[str]):
        self.folder, self.tie_break = folder, tie_break
        self._columns = ["bike_id", "ts", *tie_break, "range_m"]
        self._buckets = int(spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
        fields = ", ".join(
            field
            for field in HISTORY_SCHEMA.split(", ")
            if field.split()[0] in self._columns
        )
        self.rows = _BikeSortedTable(
            spark, f"{folder}/rows", f"{fields}, part string", partition_by="part"
        )
        self.days = AppendTable(
            spark, f"{folder}/days", "bike_id string, day date, bucket bigint", "bucket"
        )

    def append(self, new_rows: DataFrame, load_id: str) -> None:
        """Append a load's timestamped rows. :meth:`neighbours` must also be called for the load, before or after."""
        timestamped_rows = new_rows.filter(col("ts").isNotNull())
        self.rows.append(
            timestamped_rows.withColumn("part", self._part(utc_date("ts"))), load_id
        )

    def neighbours(
        self, new_rows: DataFrame, latest: DataFrame | None, load_id: str
    ) -> DataFrame:
        """Return a superset of the previously loaded rows adjacent to ``new_rows``, and index the load's new dates.

        ``latest`` is the result of :func:`~spokewise.operators.increments.latest_by_bike` for the earlier loads.
        """
        sort_columns = ["ts", *self.tie_break, "range_m"]
        earliest = F.min(struct(*sort_columns)).alias("earliest")
        new_days = (
            new_rows.filter(col("ts").isNotNull())
            .groupBy("bike_id", utc_date("ts").alias("day"))
            .agg(earliest)
        )
        new_days = new_days.withColumn("bucket", self._bucket())
        if latest is None:
            self.days.append(new_days, load_id)
            return self.rows.empty().select(*self._columns)

        bike_days = materialize(
            new_days.join(latest.toDF("bike", "latest"), _same_bike(), "left")
        )
        late_days = bike_days.filter(
            col("earliest") < struct(*(f"latest.{name}" for name in sort_columns))
        )
        known_days = self.days.read_partitions(
            collect_partition_values(late_days, col("bucket"))
        ).filter(from_other_loads(load_id))
        other_days = bike_days.filter(~utc_date("latest.ts").eqNullSafe(col("day")))
        index_days = partial(
            self.days.append,
            null_safe_anti_join(other_days, known_days, ["bike_id", "day"]),
            load_id,
        )
        read_neighbours = partial(
            self._read_days, _with_nearest_days(late_days, known_days)
        )
        _, late_neighbours = run_concurrently(
            new_rows.sparkSession, [index_days, read_neighbours]
        )
        latest_rows = (
            bike_days.filter(col("latest").isNotNull())
            .select("bike_id", "latest.*")
            .select(*self._columns)
        )
        return latest_rows.unionByName(
            late_neighbours.filter(from_other_loads(load_id)).select(*self._columns)
        )

    def _read_days(self, bike_days: DataFrame) -> DataFrame:
        """Read the rows for the given ``(bike_id, day)`` pairs. Collects one row per partition to the driver."""
        bike_days = materialize(bike_days)
        partitions = (
            bike_days.groupBy(self._part(col("day")))
            .agg(F.min("bike_id"), F.max("bike_id"))
            .collect()
        )
        ids = [
            bike_id
            for _, *bounds in partitions
            for bike_id in bounds
            if bike_id is not None
        ]
        in_bounds = (
            col("bike_id").between(min(ids, default=""), max(ids, default=""))
            | col("bike_id").isNull()
        )
        stored_rows = self.rows.read_partitions(
            {partition for partition, *_ in partitions}
        ).filter(in_bounds)
        join_condition = _same_bike() & (utc_date("ts") == col("day"))
        return stored_rows.join(
            bike_days.withColumnRenamed("bike_id", "bike"), join_condition, "left_semi"
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64("bike_id"), self._buckets)

    def _part(self, day: Column) -> Column:
        return concat_ws("_", day, self._bucket())


def _same_bike() -> Column:
    return col("bike").eqNullSafe(col("bike_id"))


def _with_nearest_days(late_days: DataFrame, known_days: DataFrame) -> DataFrame:
    """For each bike and day with late rows, return the bike's previous, same and next known dates, if any."""
    day, known = col("day"), col("known")
    before, same, after = (
        when(condition, known) for condition in (known < day, known == day, known > day)
    )
    nearest = array(F.max(before), F.max(same), F.min(after))
    candidates = late_days.select("bike", "day").join(
        known_days.select("bike_id", day.alias("known")), _same_bike()
    )
    nearest_days = candidates.groupBy("bike_id", "day").agg(
        array_compact(nearest).alias("days")
    )
    return nearest_days.select("bike_id", explode("days").alias("day"))
