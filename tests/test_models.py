"""Tests for models against reference solutions and held-out outcomes, including checks for data leakage."""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from spokewise.models import demand_forecast, range_loss, risk, usage_profiles
from spokewise.plans import models
from spokewise.plans import common_sql as sql
from spokewise.plans.clock import LAST_DAY
from spokewise.sources.datasets import read_telemetry
from tests.builders import at, rows, seen, table, telemetry
from tests.compare import assert_same_rows, run_sql

BACKTEST = risk.Backtest(models.SCORED_FROM, models.SCORED_UNTIL)
STEPS_SCHEMA = "ts timestamp, metres double, hours double, fall bigint"
RISK_CASES_SQL = f"""
SELECT bike_id, ts, range_m, count(*) OVER ahead = 0 AS went_silent,
       count(*) FILTER (range_m BETWEEN 0 AND 2249) OVER ahead > 0 AS went_low
FROM ({sql.REPORTS})
WINDOW ahead AS (PARTITION BY bike_id ORDER BY epoch_us(ts) RANGE BETWEEN 1 FOLLOWING AND 21600000000 FOLLOWING)
QUALIFY ts = max(ts) OVER (PARTITION BY bike_id, {sql.hour()})
    AND ts >= {sql.timestamp_literal(at("00:00", day=7))} AND ts < {sql.timestamp_literal(at("15:00"))}
"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_rmse(errors: np.ndarray) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def compute_within_cluster_sse(profiles: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        profiles[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def test_range_loss_matches_least_squares(spark, data_dir):
    query = f"""
    SELECT 1.0::DOUBLE AS one, step_m, step_s / 3600 AS hours, prev_range - range_m AS fall,
           ts < {sql.timestamp_literal(LAST_DAY)} AS train
    FROM ({sql.STEPS}) WHERE step_m <= 5000 AND hours <= 3 AND range_m >= 0 AND fall >= 0 AND prev_range <= 45000
    """
    steps = run_sql(query, data_dir).to_pandas()
    features = steps[["one", "step_m", "hours"]].to_numpy()
    targets = steps["fall"].to_numpy()
    is_train = steps["train"]
    coeffs = np.linalg.lstsq(features[is_train], targets[is_train])[0]
    expected = (
        *coeffs,
        is_train.sum(),
        (~is_train).sum(),
        compute_rmse(features[~is_train] @ coeffs - targets[~is_train]),
    )
    assert rows(models.range_loss_model(spark, data_dir)) == [
        pytest.approx(expected, rel=1e-8)
    ]


@pytest.mark.parametrize(
    "inputs",
    [
        [],
        [(1, 2), (3, 1)],
        [(0, 1), (0, 2), (0, 3)],
        [(30.3, 0.1), (60.6, 0.2), (90.9, 0.3), (212.1, 0.7)],
    ],
)
def test_range_loss_coefficients_are_null_without_unique_solution(spark, inputs):
    steps = [
        (at("10:00", day=2), metres, hours, n)
        for n, (metres, hours) in enumerate(inputs)
    ]
    fit = range_loss.fit_range_loss(
        table(spark, [*steps, (at("10:00"), 1, 1, 1)], STEPS_SCHEMA), LAST_DAY
    )
    assert rows(fit) == [(None, None, None, len(inputs), 1, None)]


@pytest.mark.parametrize("partitions", [1, 4, 7])
@pytest.mark.parametrize(
    "constant", [{"hours": 0.1}, {"hours": 7 / 60}, {"metres": 111.19}]
)
def test_range_loss_coefficients_are_null_for_constant_feature(
    spark, constant, partitions
):
    fixed_values = {"ts": at("10:00", day=2), **constant}
    steps = [
        {"metres": n * 7.3, "hours": n / 97, "fall": n % 11, **fixed_values}
        for n in range(240)
    ]
    fit = range_loss.fit_range_loss(
        table(spark, steps, STEPS_SCHEMA).repartition(partitions, "fall"), LAST_DAY
    )
    assert rows(fit) == [(None, None, None, 240, 0, None)]


def test_range_loss_fits_with_empty_test_set(spark):
    inputs = [(0, 1), (9, 1), (4, 3)]
    steps = [
        (at("10:00", day=2), metres, hours, 5 + 2 * metres + 30 * hours)
        for metres, hours in inputs
    ]
    (fit,) = rows(
        range_loss.fit_range_loss(table(spark, steps, STEPS_SCHEMA), LAST_DAY)
    )
    assert fit == pytest.approx((5, 2, 30, 3, 0, None))


def test_forecast_includes_actual_demand_for_every_station_and_hour(spark, data_dir):
    query = f"""
    SELECT station_id, hour, count(DISTINCT bike_id) AS actual
    FROM (SELECT station_id, {sql.timestamp_literal(LAST_DAY)} + to_hours(unnest(range(21))) AS hour
          FROM (SELECT DISTINCT station_id FROM telemetry
                WHERE station_id IS NOT NULL AND {sql.date()} BETWEEN '2025-08-01' AND '2025-08-07'))
    LEFT JOIN (SELECT *, {sql.hour()} AS hour FROM telemetry) USING (station_id, hour) GROUP BY ALL
    """
    forecast = models.station_demand_forecast(spark, data_dir).toArrow()
    assert_same_rows(forecast.drop_columns("predicted"), run_sql(query, data_dir))
    assert all(
        0 <= predicted < np.inf for predicted in forecast["predicted"].to_pylist()
    )


def test_forecast_beats_station_mean_baseline_without_leakage(spark, data_root):
    history = read_telemetry(spark, f"{data_root}/sf0.1")
    forecast = demand_forecast.forecast_station_demand(
        history, LAST_DAY, hours=21
    ).toArrow()
    train_only_forecast = demand_forecast.forecast_station_demand(
        history.where(col("ts") < LAST_DAY), LAST_DAY, hours=21
    )
    assert_same_rows(
        train_only_forecast.drop("actual"), forecast.drop_columns("actual")
    )

    baseline_query = f"""
    SELECT station_id, count(DISTINCT (bike_id, {sql.hour()})) FILTER (bike_id IS NOT NULL) / 168 AS usual
    FROM telemetry WHERE {sql.date()} BETWEEN '2025-08-01' AND '2025-08-07' GROUP BY ALL
    """
    joined = forecast.to_pandas().merge(
        run_sql(baseline_query, f"{data_root}/sf0.1").to_pandas()
    )
    assert compute_rmse(joined.predicted - joined.actual) < 0.95 * compute_rmse(
        joined.usual - joined.actual
    )


def test_risk_cases_and_outcomes_match_reference_sql(spark, data_dir):
    low_range_cases = models.low_range_risk(spark, data_dir).toArrow()
    ghost_cases = models.ghost_risk(spark, data_dir).toArrow()
    low_range_query = (
        f"SELECT bike_id, ts, went_low FROM ({RISK_CASES_SQL}) WHERE range_m >= 2250"
    )
    assert_same_rows(
        low_range_cases.drop_columns("risk"), run_sql(low_range_query, data_dir)
    )
    assert_same_rows(
        ghost_cases.drop_columns("risk"),
        run_sql(f"SELECT bike_id, ts, went_silent FROM ({RISK_CASES_SQL})", data_dir),
    )
    assert all(
        0 <= score <= 1
        for score in [
            *low_range_cases["risk"].to_pylist(),
            *ghost_cases["risk"].to_pylist(),
        ]
    )


@pytest.mark.parametrize(
    ("query", "outcome", "least"),
    [
        (models.low_range_risk, "went_low", 0.9),
        (models.ghost_risk, "went_silent", 0.72),
    ],
)
def test_risk_roc_auc_exceeds_threshold_on_held_out_cases(
    spark, data_root, query, outcome, least
):
    cases = query(spark, f"{data_root}/sf0.1").toArrow().to_pandas()
    assert compute_roc_auc(cases[outcome], cases["risk"]) > least


def test_risk_scores_do_not_depend_on_future_reports(spark, data_root):
    history = read_telemetry(spark, f"{data_root}/sf0.01")
    before_cutoff = col("ts") < at("03:00", day=7)
    with_future = rows(
        risk.predict_ghost_risk(history, BACKTEST).where(before_cutoff),
        "bike_id",
        "ts",
        "risk",
    )
    without_future = rows(
        risk.predict_ghost_risk(history.where(before_cutoff), BACKTEST),
        "bike_id",
        "ts",
        "risk",
    )
    assert with_future
    assert without_future == [
        (bike_id, ts, pytest.approx(score, abs=1e-9))
        for bike_id, ts, score in with_future
    ]


def test_risk_falls_back_to_base_rate_for_single_class_training_data(spark):
    observations = [
        seen("b", at("10:00", day=6) + timedelta(hours=hours)) for hours in range(15)
    ]
    assert rows(
        risk.predict_low_range_risk(telemetry(spark, observations), BACKTEST), "risk"
    ) == [1 / 10]


def test_clustering_is_near_optimal_and_independent_of_partitioning(spark):
    shares = np.random.default_rng(4).dirichlet(np.ones(24), size=8)
    profiles = table(
        spark,
        zip("abcdefgh", shares.tolist()),
        "station_id string, shares array<double>",
    )
    actual = rows(usage_profiles.cluster_profiles(profiles))
    assert actual == rows(usage_profiles.cluster_profiles(profiles.repartition(5)))
    min_sse = min(
        compute_within_cluster_sse(shares, np.array([0, *other_labels]))
        for other_labels in product(range(3), repeat=7)
    )
    assert (
        compute_within_cluster_sse(shares, np.array([cluster for _, cluster in actual]))
        <= 1.1 * min_sse
    )


def test_clustering_handles_fewer_stations_than_clusters(spark):
    profiles = table(
        spark, zip("ab", np.eye(24).tolist()), "station_id string, shares array<double>"
    )
    assert rows(usage_profiles.cluster_profiles(profiles), "cluster") == [0, 1]


def test_station_usage_profiles_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    moves = run_sql(
        f"SELECT destination, hour(ts) AS hour FROM ({sql.MOVES})", data_dir
    ).to_pandas()
    counts = pd.crosstab(moves.destination, moves.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    actual = rows(models.station_usage_profiles(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(counts.index, counts.sum(axis=1), counts.idxmax(axis=1))
    )

    shares = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(200):
        centroids = rng.choice(shares, 3, replace=False)
        for _ in range(10):
            labels = (
                np.square(shares[:, np.newaxis] - centroids).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [shares[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(compute_within_cluster_sse(shares, labels))
    assert compute_within_cluster_sse(
        shares, np.array([row[3] for row in actual])
    ) <= 1.05 * min(costs)
