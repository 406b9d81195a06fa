"""Linear regression of range loss on distance travelled and elapsed time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, covar_pop, lit, sqrt, struct, when

from spokewise.functions.geo import has_gps_fix
from spokewise.functions.times import HOUR, as_timestamp_column
from spokewise.operators.timeline import with_adjacent_reports
from spokewise.operators.trips import step_hours, step_metres
from spokewise.rules import FULL_RANGE_M

_VARIABLES = ("metres", "hours", "fall")
# Distance and time are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12
# A predictor is treated as constant if its variance is at most this fraction of its squared mean.
_VARIANCE_TOLERANCE = 1e-18


def discharge_steps(
    observations: DataFrame,
    full_range_m: int = FULL_RANGE_M,
    max_step_m: float = 5_000.0,
    max_step_time: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return plausible non-charging steps with their end ``ts``, ``metres``, ``hours`` and range loss (``fall``)."""
    reports = with_adjacent_reports(
        observations, ["lon", "lat", "range_m"], keep=has_gps_fix()
    )
    prev_range = col("prev_range_m")
    curr_range = col("range_m")
    steps = reports.filter(
        (curr_range >= 0) & prev_range.between(curr_range, full_range_m)
    ).select(
        "ts",
        step_metres().alias("metres"),
        step_hours().alias("hours"),
        (prev_range - curr_range).alias("fall"),
    )
    return steps.filter(
        (col("hours") <= max_step_time / HOUR) & (col("metres") <= max_step_m)
    )


def fit_range_loss(steps: DataFrame, test_start: datetime) -> DataFrame:
    """Fit least squares on the steps before ``test_start``, evaluate on the rest, and return one summary row.

    The coefficients and test RMSE are both derived from means and covariances, so a single scan suffices.
    All columns except the counts are null if there is no unique solution.
    """
    is_train = col("ts") < as_timestamp_column(test_start)
    moments = steps.agg(
        _compute_moments(is_train).alias("train"),
        _compute_moments(~is_train).alias("test"),
    )

    train, test = col("train"), col("test")
    var_product = train["metres_metres"] * train["hours_hours"]
    determinant = var_product - train["metres_hours"] ** 2
    metres_vary, hours_vary = (
        train[f"{name}_{name}"] > _VARIANCE_TOLERANCE * train[name] ** 2
        for name in ("metres", "hours")
    )
    determinant = when(
        metres_vary
        & hours_vary
        & (determinant > _COLLINEARITY_TOLERANCE * var_product),
        determinant,
    )

    def solve_slope(predictor: str, other: str) -> Column:
        direct_term = train[f"{predictor}_fall"] * train[f"{other}_{other}"]
        return (
            direct_term - train[f"{other}_fall"] * train[f"{predictor}_{other}"]
        ) / determinant

    fitted = moments.withColumns(
        {
            "loss_per_m": solve_slope("metres", "hours"),
            "loss_per_hour": solve_slope("hours", "metres"),
        }
    )
    weights = {
        "fall": lit(1.0),
        "metres": -col("loss_per_m"),
        "hours": -col("loss_per_hour"),
    }
    intercept = sum(weights[name] * train[name] for name in _VARIABLES)
    bias = sum(weights[name] * test[name] for name in _VARIABLES) - intercept
    residual_var = sum(
        weights[a] * weights[b] * test[f"{a}_{b}"]
        for a in _VARIABLES
        for b in _VARIABLES
    )
    return fitted.select(
        intercept.alias("intercept_m"),
        "loss_per_m",
        "loss_per_hour",
        train["steps"].alias("train_steps"),
        test["steps"].alias("test_steps"),
        sqrt(F.abs(residual_var) + bias**2).alias("test_rmse_m"),
    )


def _compute_moments(condition: Column) -> Column:
    """Aggregate the steps matching ``condition`` into a struct of count, means and covariances (named ``a_b``)."""
    values = {name: when(condition, col(name)) for name in _VARIABLES}
    return struct(
        count_if(condition).alias("steps"),
        *(avg(value).alias(name) for name, value in values.items()),
        *(
            covar_pop(values[min(a, b)], values[max(a, b)]).alias(f"{a}_{b}")
            for a in values
            for b in values
        ),
    )
