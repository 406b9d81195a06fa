"""Logistic regression models for the risk that a bike runs low on range or stops reporting in the next hours.

Each example is a bike's last report in an hour. Reports are aggregated to one row per bike and hour
before the feature and label windows are applied, so bikes that report frequently are not overweighted.
Features only use data up to the example's timestamp; only labels look ahead.
"""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    count_if,
    exp,
    lag,
    last,
    lead,
    lit,
    log,
    max_by,
    sin,
    when,
)

from spokewise.functions.times import (
    HOUR,
    elapsed,
    in_time_range,
    as_timestamp_column,
    period_number,
    add_duration,
)
from spokewise.operators.timeline import with_adjacent_reports
from spokewise.rules import FULL_RANGE_M, GHOST_THRESHOLD, low_range_limit
from spokewise.workspace import materialize

# Weight of the fleet-wide prior used to smooth per-bike rates, in hours of pseudo-observations.
_PRIOR_HOURS = 20


@dataclass(frozen=True)
class Backtest:
    """Time-based split: train only on data before ``start`` and score examples from ``start`` up to ``end``."""

    start: datetime
    end: datetime
    horizon: timedelta = GHOST_THRESHOLD

    def is_training(self) -> Column:
        """True for examples whose label is known by ``start``."""
        return col("ts") < as_timestamp_column(self.start - self.horizon)

    def is_scored(self) -> Column:
        """True for examples in the scoring period."""
        return in_time_range(col("ts"), self.start, self.end)


def predict_low_range_risk(
    observations: DataFrame, backtest: Backtest, full_range_m: int = FULL_RANGE_M
) -> DataFrame:
    """Return the ``risk`` of low range within the horizon and the ``went_low`` label for examples not yet low."""
    examples = _build_examples(observations, backtest.horizon, full_range_m)
    return _predict(
        examples.filter(col("range_m") >= low_range_limit(full_range_m)),
        "went_low",
        backtest,
    )


def predict_ghost_risk(
    observations: DataFrame, backtest: Backtest, full_range_m: int = FULL_RANGE_M
) -> DataFrame:
    """Return the ``risk`` of no reports for the whole horizon and the ``went_silent`` label for each example."""
    return _predict(
        _build_examples(observations, backtest.horizon, full_range_m),
        "went_silent",
        backtest,
    )


def _build_examples(
    observations: DataFrame, horizon: timedelta, full_range_m: int
) -> DataFrame:
    low_range_m = low_range_limit(full_range_m)
    reports = with_adjacent_reports(observations, ["range_m", "station_id"])
    hourly_reports = reports.groupBy(
        "bike_id", period_number("ts", HOUR).alias("hour_no")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("ts"),
        max_by("range_m", "ts").alias("range_m"),
        max_by(col("station_id").isNull(), "ts").alias("undocked"),
        F.min(when(col("range_m").between(0, low_range_m - 1), col("ts"))).alias(
            "low_ts"
        ),
    )
    bike_window = Window.partitionBy("bike_id").orderBy("hour_no")
    horizon_end = add_duration("ts", horizon)
    next_low_ts = F.min("low_ts").over(
        bike_window.rangeBetween(1, math.ceil(horizon / HOUR))
    )
    charge = when(
        col("range_m").between(0, full_range_m), col("range_m") / full_range_m
    )
    examples = hourly_reports.withColumns(
        {
            "went_low": coalesce(next_low_ts <= horizon_end, lit(False)),
            "went_silent": coalesce(
                lead("first_ts").over(bike_window) > horizon_end, lit(True)
            ),
            "gap_hours": elapsed(lag("ts").over(bike_window), "first_ts", HOUR),
            "charge": coalesce(
                last(charge, ignorenulls=True).over(bike_window), lit(0.5)
            ),
            "used": lag(charge).over(bike_window) - charge,
        }
    )

    def smoothed_running_mean(value: Column, prior: float) -> Column:
        total = coalesce(F.sum(value.cast("double")).over(bike_window), lit(0.0))
        return (total + prior * _PRIOR_HOURS) / (
            count(value).over(bike_window) + _PRIOR_HOURS
        )

    gap = col("gap_hours")
    hour_angle = col("hour_no") % 24 * (2 * math.pi / 24)
    features = [
        col("charge"),
        log(col("charge") + 0.01),
        col("charge") * full_range_m < low_range_m,
        col("undocked"),
        sin(hour_angle),
        cos(hour_angle),
        smoothed_running_mean(when(col("used") >= 0, col("used")), prior=0.02),
        smoothed_running_mean(col("low_ts").isNotNull(), prior=0.05),
        smoothed_running_mean(when(gap <= horizon / HOUR, gap), prior=1.0),
        log(smoothed_running_mean(gap > horizon / HOUR, prior=0.015)),
    ]
    return examples.withColumn(
        "features", array(*(feature.cast("double") for feature in features))
    )


def _predict(examples: DataFrame, label_col: str, backtest: Backtest) -> DataFrame:
    backtest_examples = examples.filter(backtest.is_training() | backtest.is_scored())
    examples = materialize(
        backtest_examples.select("bike_id", "ts", label_col, "features")
    )
    risk = _fit_risk_model(examples.filter(backtest.is_training()), label_col)
    return examples.filter(backtest.is_scored()).select(
        "bike_id", "ts", label_col, risk.alias("risk")
    )


def _fit_risk_model(train_df: DataFrame, label_col: str) -> Column:
    """Fit a logistic regression and return the probability of ``label_col`` as an expression over ``features``."""
    num_examples, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((num_positives + 1) / (num_examples + 2))
    examples = train_df.select(
        col(label_col).cast("double"), array_to_vector("features")
    ).toDF("label", "features")
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    terms = (
        weight * col("features")[i]
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
