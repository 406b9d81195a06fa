"""Compare sketch-based estimates with exact results."""

from collections import defaultdict
from datetime import UTC, datetime

import pytest

from spokewise.functions.times import HOUR, hour_start
from spokewise.operators.fleet import build_bike_sketches, sliding_station_churn
from spokewise.plans import fleet, streams
from spokewise.plans import common_sql as sql
from tests.builders import rows, seen, telemetry
from tests.compare import physical_plan, run_sql


def assert_close_counts(actual: list[tuple], exact_sql: str, data_dir: str) -> None:
    """Assert that rows match the SQL result, allowing for estimation error in the last column.

    Each row ends with an exact count and an estimate. The estimate may be off by 5% or by 1,
    whichever is larger, but must be exact when the true count is 0.
    """
    exact_counts = {
        row[:-1]: row[-1]
        for row in (
            tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
        )
    }
    assert len(actual) == len(exact_counts)
    for row in actual:
        expected = exact_counts[row[:-1]]
        assert abs(row[-1] - expected) <= max(0.05 * expected, min(expected, 1))


def test_distinct_bikes_rollup(spark, data_dir):
    exact_sql = f"""
    SELECT ['station_day', 'station', 'day', 'all'][grouping(station_id, ts_date) + 1], station_id, ts_date,
           count(*), count(DISTINCT bike_id)
    FROM (SELECT *, {sql.date()} AS ts_date FROM telemetry WHERE ts IS NOT NULL) GROUP BY CUBE (station_id, ts_date)
    """
    assert_close_counts(
        rows(fleet.distinct_bikes_rollup(spark, data_dir)), exact_sql, data_dir
    )


def test_streaming_sliding_window_churn(spark, data_dir):
    exact_sql = f"""
    SELECT {sql.hour()} - to_hours(back), station_id, count(*), count(DISTINCT bike_id)
    FROM (SELECT *, unnest(range(24)) AS back FROM telemetry WHERE ts IS NOT NULL) GROUP BY ALL
    """
    assert_close_counts(
        rows(streams.stream_station_churn(spark, data_dir)), exact_sql, data_dir
    )


@pytest.mark.parametrize("span", [1, 5, 24])
def test_sliding_windows_are_complete_without_shuffle_after_explode(spark, span):
    observations = [
        seen(
            bike_id,
            datetime.fromtimestamp(0, UTC) + epoch_hour * HOUR,
            station_id=station_id,
        )
        for epoch_hour in (-25, -24, -1, 0, 0, 1, 4, 5, 23, 24, 47, 200, 487_000)
        for station_id, bike_id in [
            ("s", f"b{epoch_hour % 7}"),
            ("s", ""),
            ("S", None),
            (None, f"b{epoch_hour}"),
        ]
    ]
    windows = defaultdict(list)
    for row in observations:
        for offset in range(span):
            windows[row["ts"] - offset * HOUR, row["station_id"]].append(row["bike_id"])
    churn_df = sliding_station_churn(
        build_bike_sketches(telemetry(spark, observations), hour_start("ts")),
        span * HOUR,
    )
    assert "Exchange" not in physical_plan(churn_df).split("Generate explode")[0]
    actual = rows(churn_df)
    assert len(actual) == len(windows)
    assert set(actual) == {
        (*window, len(bikes), len(set(bikes) - {None}))
        for window, bikes in windows.items()
    }


def test_range_quantiles_hourly(spark, data_dir):
    exact_sql = f"""
    SELECT {sql.hour()} AS hour, list(range_m ORDER BY range_m) AS ranges
    FROM telemetry WHERE ts IS NOT NULL AND range_m IS NOT NULL GROUP BY ALL ORDER BY hour
    """
    actual = rows(fleet.range_quantiles_hourly(spark, data_dir))
    for (hour, row_count, *quantiles), expected in zip(
        actual, run_sql(exact_sql, data_dir).to_pylist(), strict=True
    ):
        assert (hour, row_count) == (expected["hour"], len(expected["ranges"]))
        for probability, value in zip([0.05, 0.5, 0.95], quantiles):
            ranks = [
                rank
                for rank, range_m in enumerate(expected["ranges"], 1)
                if range_m == value
            ]
            assert (
                pytest.approx(probability * row_count, abs=0.002 * row_count + 1)
                in ranks
            )
