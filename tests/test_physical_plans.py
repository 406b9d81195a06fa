"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from spokewise.operators.flatten import flatten_files
from spokewise.operators.skew import MIN_ROWS_SETTING, skew_join
from spokewise.plans.catalog import QUERIES
from spokewise.session import default_setting
from spokewise.sources.datasets import read_raw_files
from spokewise.sources.history import History
from tests.builders import NOW, ago, seen, telemetry
from tests.compare import physical_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    return session


@pytest.fixture(scope="module")
def plan_of(large, data_root):
    return lambda name: physical_plan(QUERIES[name](large, f"{data_root}/sf0.001"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_explode", 0),
        ("low_range_alerts", 0),
        ("demand_by_cell", 1),
        ("ghost_bikes", 1),
        ("service_worklist", 1),
        ("top_stations_by_bikes", 1),
        ("range_drops", 1),
        ("decay_by_bike", 1),
        ("inferred_trips", 1),
        ("discharge_cycles", 1),
        ("station_stays", 1),
        ("idle_bikes", 1),
        ("decay_hourly", 2),
        ("demand_by_h3_cell", 2),
        ("station_churn", 2),
        ("ghost_episodes", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("name", ["decay_hourly", "idle_bikes", "discharge_cycles"])
def test_hot_key_adds_one_materialized_scan(large, data_root, name):
    with default_setting(large, MIN_ROWS_SETTING, 0):
        plan = physical_plan(QUERIES[name](large, f"{data_root}/sf0.001"))
    assert plan.count("FileScan") == 1 and "Scan ExistingRDD" in plan


@pytest.mark.parametrize(
    "name", ["nearest_station", "crowding_pct", "snapshot_changes", "heavy_reporters"]
)
def test_plan_has_no_broadcast_or_cartesian_joins(plan_of, name):
    assert not re.search("Broadcast|Cartesian", plan_of(name))


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(large):
    session = large.newSession()
    settings = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id % 100 = 0, id, 0) AS key"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 50_000
    assert "SortMergeJoin(skew=true)" in physical_plan(joined_df)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "LessThan(range_m,2250)" in plan_of("low_range_alerts")
    assert (
        "struct<record_id:bigint,bike_id:string,ts:timestamp,range_m:bigint>"
        in plan_of("decay_hourly")
    )
    assert "features:array<struct<properties:struct<station_id:string>>>" in plan_of(
        "crowding_pct"
    )
    assert "body" not in plan_of("poll_gaps")


def test_top_n_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject(limit=15" in plan_of("top_stations_by_churn")
    assert re.search("WindowGroupLimit .* Partial", plan_of("demand_hotspots_hourly"))


def test_filters_do_not_repeat_json_parsing(large, data_root):
    plan = physical_plan(flatten_files(read_raw_files(large, f"{data_root}/sf0.001")))
    parsing_nodes = [node for node in plan.split("+- ") if "from_json" in node]
    assert [node.split()[0] for node in parsing_nodes] == ["Generate"]


def test_recent_history_read_uses_partition_pruning(large, tmp_path):
    history = History(large, str(tmp_path))
    history.append(
        telemetry(large, [seen("b", NOW), seen("b", ago(days=1)), seen("b", None)]),
        "load",
    )
    recent_df = history.read_between(NOW)
    assert [path.split("/")[-2] for path in recent_df.inputFiles()] == [
        "ts_date=2025-08-08"
    ]
    assert "GreaterThanOrEqual(ts," in physical_plan(recent_df)
