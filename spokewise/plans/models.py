"""Queries that train models on the history and evaluate them on its most recent period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.times import DAY, HOUR
from spokewise.models import demand_forecast, range_loss, risk, usage_profiles
from spokewise.operators import flows
from spokewise.plans.clock import HISTORY_END, LAST_DAY
from spokewise.rules import GHOST_THRESHOLD
from spokewise.sources.datasets import read_telemetry

# Risk scoring starts on the second-to-last day and ends early enough for outcomes to be observable in the history.
SCORED_FROM = LAST_DAY - DAY
SCORED_UNTIL = HISTORY_END - GHOST_THRESHOLD
_LAST_DAY_HOURS = (HISTORY_END - LAST_DAY) // HOUR


def range_loss_model(
    spark: SparkSession, data_dir: str, test_from: datetime = LAST_DAY
) -> DataFrame:
    """Fit range loss per metre and per hour, and report the test error on the last day."""
    return range_loss.fit_range_loss(
        range_loss.discharge_steps(read_telemetry(spark, data_dir)), test_from
    )


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = LAST_DAY,
    hours: int = _LAST_DAY_HOURS,
) -> DataFrame:
    """Forecast each station's hourly bike count for the last day from the preceding week."""
    return demand_forecast.forecast_station_demand(
        read_telemetry(spark, data_dir), start, hours
    )


def low_range_risk(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCORED_FROM,
    end: datetime = SCORED_UNTIL,
) -> DataFrame:
    """Predict the probability that a bike runs low on range within six hours, to prioritize battery swaps."""
    return risk.predict_low_range_risk(
        read_telemetry(spark, data_dir), risk.Backtest(start, end)
    )


def ghost_risk(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCORED_FROM,
    end: datetime = SCORED_UNTIL,
) -> DataFrame:
    """Predict the probability that a bike sends no reports in the next six hours."""
    return risk.predict_ghost_risk(
        read_telemetry(spark, data_dir), risk.Backtest(start, end)
    )


def station_usage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by their time-of-day arrival profiles."""
    moves = flows.detect_station_moves(read_telemetry(spark, data_dir))
    return usage_profiles.cluster_profiles(usage_profiles.build_arrival_profiles(moves))
