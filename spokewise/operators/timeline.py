"""Skew-aware window operations over each bike's time series.

A non-skewed (light) bike is one window partition, so its rows are shuffled and sorted once. Hot bikes
(see :mod:`spokewise.operators.skew`) are handled separately so that no task processes a whole one.
Their rows are deduplicated with a map-side aggregate, materialized once, and then split into slices
at every minute and at sampled timestamps that break up bursts. Each slice is padded with the nearest
row of the previous and next slices, so that ``lag`` and ``lead`` work across slice boundaries::

    slices of a hot bike     [a b c]      [d e]      [f]
    window partitions        [a b c (d)]  [(c) d e (f)]  [(e) f]      (x): overlap row, dropped afterwards

Only one summary row per slice enters a window that spans all of a bike's slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bitwise_not,
    broadcast,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from spokewise.functions.times import MINUTE, period_number
from spokewise.operators.skew import find_hot_keys
from spokewise.schemas import RECORD_ORDER
from spokewise.workspace import materialize

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column | str]

# Internal columns, added only when there are hot keys.
_HOT = "_hot"
_SLICE = "_slice"
_BORROWED = "_borrowed"


def is_report() -> Column:
    """Return a predicate matching observations with a non-null ``bike_id`` and ``ts``."""
    return col("bike_id").isNotNull() & col("ts").isNotNull()


def deduplicate_reports(
    observations: DataFrame, tie_break: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Deduplicate on ``bike_id`` and ``ts``, keeping the first row in ``tie_break`` order."""
    value_cols = [
        name
        for name in observations.columns
        if name not in ("bike_id", "ts", *tie_break)
    ]
    first_rows = observations.groupBy("ts", "bike_id").agg(
        F.min(struct(*tie_break, *value_cols)).alias("first")
    )
    return first_rows.select("bike_id", "ts", "first.*").select(*observations.columns)


def latest_report_agg(columns: Sequence[str]) -> Column:
    """Build an aggregate for the latest report's ``ts`` and ``columns``, breaking ties by lowest ``record_id``."""
    return max_by(struct("ts", *columns), struct("ts", bitwise_not("record_id")))


def with_adjacent_reports(
    observations: DataFrame,
    columns: Sequence[str],
    keep: Column | None = None,
    tie_break: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Return each bike's deduplicated reports with values from the previous and next report.

    Rows are deduplicated on ``bike_id`` and ``ts``, keeping the first in ``tie_break`` order, and then
    filtered by ``keep``. The result has ``bike_id``, ``ts`` and ``columns``, plus ``prev_<name>`` and
    ``next_<name>`` for ``ts`` and each of ``columns``, which are null at the ends of the series.
    """
    keep = lit(True) if keep is None else keep
    order_cols = ["ts", *tie_break]
    reports = observations.filter(is_report()).select(
        *dict.fromkeys(["bike_id", *order_cols, *columns])
    )

    def prepare_light(light_df: DataFrame) -> DataFrame:
        is_duplicate = (
            lag("ts")
            .over(Window.partitionBy("bike_id").orderBy(*order_cols))
            .eqNullSafe(col("ts"))
        )
        return (
            light_df.withColumn("_copy", is_duplicate)
            .filter(~col("_copy") & keep)
            .drop("_copy")
        )

    def prepare_hot(hot_df: DataFrame) -> DataFrame:
        return deduplicate_reports(hot_df, tie_break).filter(keep)

    return _with_lag_and_lead(
        reports, ["bike_id"], order_cols, ["ts", *columns], prepare_hot, prepare_light
    )


def get_time_transitions(
    observations: DataFrame, keys: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """Return the rows where ``ts`` increases within a series, with ``prev_<name>`` from the previous row.

    Unlike in :func:`with_adjacent_reports`, rows sharing a timestamp all count: a transition pairs the
    last row of one timestamp with the first row of the next. Rows with a null ``ts`` are ignored.
    """
    order_cols = ["ts", *tie_break]
    value_cols = [
        name for name in observations.columns if name not in (*keys, *order_cols)
    ]

    def keep_first_and_last_per_ts(hot_df: DataFrame) -> DataFrame:
        row = struct(*tie_break, *value_cols)
        boundaries = hot_df.groupBy("ts", *keys).agg(
            array_distinct(array(F.min(row), F.max(row))).alias("ends")
        )
        return boundaries.select(*keys, "ts", inline("ends"))

    windowed = _with_lag_and_lead(
        observations.filter(col("ts").isNotNull()),
        keys,
        order_cols,
        ["ts", *value_cols],
        keep_first_and_last_per_ts,
    )
    transitions = windowed.filter(col("prev_ts") < col("ts"))
    return transitions.select(
        *observations.columns, *(f"prev_{name}" for name in ["ts", *value_cols])
    )


def distinct_times_with_previous(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``ts`` values of each series, with the previous value in ``prev_ts``."""
    timestamps = df.filter(col("ts").isNotNull()).select(*keys, "ts")
    windowed = _with_lag_and_lead(
        timestamps, keys, ["ts"], ["ts"], prepare_hot=lambda hot_df: hot_df.distinct()
    )
    return windowed.filter(~col("prev_ts").eqNullSafe(col("ts"))).select(
        *keys, "ts", "prev_ts"
    )


def aggregate_runs(
    reports: DataFrame, opens: Column, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate each run of consecutive reports into ``bike_id``, a 1-based ``run_no`` and the ``measures``.

    ``reports`` is the output of :func:`with_adjacent_reports`, with rows outside any run filtered out.
    A run starts at every row where ``opens`` is true, which must include each bike's first row.
    """

    def aggregate_by_run(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        numbered = df.withColumn(
            "run_no", count_if(opens).over(_cumulative_window(partition_cols, ["ts"]))
        )
        return numbered.groupBy(*partition_cols, "run_no").agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in measures.items()
            )
        )

    light_df, hot_df = _split_light_and_hot(reports)
    runs = aggregate_by_run(light_df, ["bike_id"])
    return (
        runs
        if hot_df is None
        else runs.unionByName(
            _merge_partial_runs(aggregate_by_run(hot_df, ["bike_id", _SLICE]), measures)
        )
    )


def with_final_report(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``final`` struct of each bike's last ``ts`` and ``columns`` to :func:`with_adjacent_reports` output."""
    final_report = F.max(when(col("next_ts").isNull(), struct("ts", *columns)))
    light_df, hot_df = _split_light_and_hot(reports)
    light_df = light_df.withColumn(
        "final", final_report.over(Window.partitionBy("bike_id"))
    )
    if hot_df is None:
        return light_df
    # Safe to broadcast: there is one row per hot bike, and the number of hot bikes is bounded.
    final_by_bike = broadcast(
        hot_df.groupBy("bike_id").agg(final_report.alias("final"))
    )
    return light_df.unionByName(hot_df.join(final_by_bike, "bike_id"))


def _with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
    prepare_hot: Callable[[DataFrame], DataFrame],
    prepare_light: Callable[[DataFrame], DataFrame] = lambda light_df: light_df,
) -> DataFrame:
    """Add lag and lead of ``columns``, slicing hot keys. ``prepare_hot`` must leave few rows per timestamp."""

    def with_adjacent_values(
        series: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        lag_cols = (lag(name).over(window).alias(f"prev_{name}") for name in columns)
        lead_cols = (lead(name).over(window).alias(f"next_{name}") for name in columns)
        return series.select("*", *lag_cols, *lead_cols)

    ts_micros = unix_micros("ts")
    hot_keys = find_hot_keys(df, keys, cut_along=ts_micros)
    if hot_keys is None:
        return with_adjacent_values(prepare_light(df), keys)
    light_df = with_adjacent_values(prepare_light(df.filter(~hot_keys.is_hot)), keys)
    # Both terms are non-decreasing over time, so their sum changes whenever either does.
    slice_no = period_number("ts", MINUTE) + hot_keys.slice_of(ts_micros)
    slices = _build_overlapping_slices(
        materialize(prepare_hot(df.filter(hot_keys.is_hot))), keys, order_cols, slice_no
    )
    hot_df = (
        with_adjacent_values(slices, [*keys, _SLICE])
        .filter(~col(_BORROWED))
        .drop(_BORROWED)
    )
    return light_df.withColumn(_HOT, lit(False)).unionByName(
        hot_df.withColumn(_HOT, lit(True)), allowMissingColumns=True
    )


def _split_light_and_hot(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split :func:`_with_lag_and_lead` output into light and hot rows. The optimizer prunes the unused branch."""
    if _HOT not in df.columns:
        return df, None
    return df.filter(~col(_HOT)), df.filter(col(_HOT))


def _build_overlapping_slices(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], slice_no: Column
) -> DataFrame:
    """Assign rows to slices, copying each slice's first row to the previous slice and its last row to the next."""
    sliced = df.withColumns({_SLICE: slice_no, _BORROWED: lit(False)})
    row = struct(
        *order_cols, *(name for name in df.columns if name not in (*keys, *order_cols))
    )
    boundaries = sliced.groupBy(_SLICE, *keys).agg(
        F.min(row).alias("first"), F.max(row).alias("last")
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)
    adjacent_rows = array_compact(
        array(lag("last").over(window), lead("first").over(window))
    )
    overlap = boundaries.withColumn("nearest", adjacent_rows).select(
        *keys, _SLICE, inline("nearest")
    )
    return sliced.unionByName(overlap.withColumn(_BORROWED, lit(True)))


def _cumulative_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _merge_partial_runs(
    partial_runs: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge the partial aggregates of runs that span slices, and renumber the runs per bike.

    Within a slice, run 0 continues an earlier run and the last run may continue into the next slice.
    Only these two enter the cross-slice window, where the cumulative sum of their numbers gives the
    per-bike run number.
    """
    run_no = col("run_no")
    slice_window = Window.partitionBy("bike_id", _SLICE)
    is_enclosed = (run_no > 0) & (run_no < F.max(run_no).over(slice_window))
    runs = (
        partial_runs.withColumn("_enclosed_in", when(is_enclosed, col(_SLICE)))
        .withColumn(
            "_run",
            F.sum(run_no).over(
                _cumulative_window(["bike_id", "_enclosed_in"], [_SLICE, "run_no"])
            ),
        )
        .groupBy("bike_id", "_enclosed_in", "_run")
        .agg(
            F.min(_SLICE).alias(_SLICE),
            F.max(run_no).alias("run_no"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        )
    )
    run_offset = F.max(when(col("_enclosed_in").isNull(), col("_run") - run_no)).over(
        slice_window
    )
    return runs.select("bike_id", (run_offset + run_no).alias("run_no"), *measures)
