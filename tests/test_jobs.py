"""Tests for batch job output, including reruns and failure recovery. Corrupt files are synthetic."""

import gzip
import json
import os

import pytest
from pyspark.sql.functions import col, lit, pmod

from spokewise import schemas
from spokewise.jobs import dashboard, raw_files, refresh, upkeep
from spokewise.jobs.decay_repair import DecayLedger
from spokewise.jobs.repair import reconcile
from spokewise.jobs.snapshot_run import run_log, run_snapshots, watch_snapshots
from spokewise.operators import battery
from spokewise.operators.flatten import flatten_files, flatten_snapshots
from spokewise.operators.serving import CITY_FLEET, SERVING_TABLES, FleetProfile
from spokewise.sources import raw_zone
from spokewise.sources.datasets import read_telemetry
from spokewise.sources.history import History
from spokewise.sources.serving_store import ServingStore
from spokewise.sources.stored import VersionedTable
from tests.builders import (
    NOW,
    at,
    collection,
    data_files,
    feature,
    key,
    rows,
    seen,
    write_gzipped_files,
    table,
    telemetry,
)
from tests.compare import assert_same_rows, with_read_count
from tests.faults import stop_at, stop_before_writing


def test_snapshot_runs_serve_latest_valid_poll_per_feed(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output = tmp_path / "out"
    store = ServingStore(spark, str(output))
    history = History.inside(spark, str(output))

    def run(bodies: dict[str, str]) -> list:
        root = write_gzipped_files(raw_dir, bodies)
        for object_key in bodies:
            os.utime(raw_dir / object_key, (NOW.timestamp(), NOW.timestamp()))
        runs = run_snapshots(spark, root, str(output), CITY_FLEET)
        return rows(runs, "object_key", "ok", "telemetry_rows", "ghost_rows")

    ghost_bike = feature("b2", "2025-08-08 14:59:59", station_id="new")
    first_batch = {
        key("20:00"): collection(feature("b1", station_id="old")),
        key("20:02"): collection(feature("b1", station_id="new"), ghost_bike),
        key("20:00", "south"): collection(feature("b3", station_id="far")),
    }
    assert run(first_batch) == [
        (key("20:00"), True, 1, 0),
        (key("20:02"), True, 2, 1),
        (key("20:00", "south"), True, 1, 0),
    ]
    crowding = rows(store.read("station_crowding"), "feed_id", "station_id", "bikes")
    assert crowding == [("north", "new", 2), ("south", "far", 1)]

    files_before = {
        name: data_files(output / name) for name in [*SERVING_TABLES, "telemetry"]
    }
    assert run({key("20:04"): '{"features": ['}) == [(key("20:04"), False, None, None)]
    assert files_before == {name: data_files(output / name) for name in files_before}

    run(
        {
            key("19:00"): collection(feature("b1", station_id="late")),
            key("20:02", "south"): collection(),
        }
    )
    assert rows(store.read("station_crowding"), "feed_id", "station_id") == [
        ("north", "new")
    ]
    assert rows(history.read(), "station_id") == ["far", "late", "new", "new", "old"]


@pytest.mark.parametrize("table_name", ["run_log", "current_polls"])
def test_interrupted_snapshot_run_recovers_after_intervening_run(
    spark, tmp_path, table_name
):
    bodies = {
        key("20:00"): collection(feature("b1")),
        key("20:02", "south"): collection(feature("b2")),
    }
    root = write_gzipped_files(tmp_path / "raw", bodies)
    output = str(tmp_path / "out")
    interrupted_path, next_path = (f"{root}/{object_key}" for object_key in bodies)
    with stop_before_writing(table_name):
        run_snapshots(spark, interrupted_path, output, CITY_FLEET)
    for path in (next_path, interrupted_path):
        run_snapshots(spark, path, output, CITY_FLEET)
    assert rows(History.inside(spark, output).read(), "bike_id") == ["b1", "b2"]
    assert rows(run_log(spark, output).read(), "object_key") == list(bodies)
    assert rows(ServingStore(spark, output).read("station_crowding"), "feed_id") == [
        "north",
        "south",
    ]


def test_next_snapshot_run_recovers_interrupted_run(spark, tmp_path):
    root = write_gzipped_files(
        tmp_path / "raw", {key("20:00"): collection(feature("b1"))}
    )
    output = str(tmp_path / "out")
    with stop_before_writing("current_polls"):
        run_snapshots(spark, root, output, CITY_FLEET)
    run_snapshots(
        spark,
        write_gzipped_files(
            tmp_path / "raw", {key("20:02"): collection(feature("b2"))}
        ),
        output,
        CITY_FLEET,
    )
    assert rows(History.inside(spark, output).read(), "bike_id") == ["b1", "b2"]
    assert rows(run_log(spark, output).read(), "object_key") == [
        key("20:00"),
        key("20:02"),
    ]


def test_watch_snapshots_processes_each_new_file_once(spark, tmp_path):
    output = str(tmp_path / "out")
    for bodies in (
        {key("20:00"): collection(feature("b1")), key("20:02"): "{"},
        {key("20:04"): collection(None)},
        {},
    ):
        watch_snapshots(
            spark,
            write_gzipped_files(tmp_path / "raw", bodies),
            output,
            CITY_FLEET,
            every=None,
        )
    logged_runs = rows(run_log(spark, output).read(), "object_key", "telemetry_rows")
    assert logged_runs == [(key("20:00"), 1), (key("20:02"), None), (key("20:04"), 1)]
    assert rows(History.inside(spark, output).read(), "bike_id") == [None, "b1"]


def test_corrupt_gzip_file_fails_only_its_own_run(spark, tmp_path):
    root = write_gzipped_files(
        tmp_path / "raw",
        {key(poll_time): collection(feature("b")) for poll_time in ("20:00", "20:02")},
    )
    corrupt_path = tmp_path / "raw" / key("20:02")
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:-12])
    runs = run_snapshots(spark, root, str(tmp_path / "out"))
    assert rows(runs, "object_key", "ok") == [
        (key("20:00"), True),
        (key("20:02"), False),
    ]


def test_full_history_run_loads_incrementally_and_pairs_rows_across_files(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    fleet = FleetProfile(full_range_m=10_000, grid="h3")
    for poll_time, range_m in (("20:00", 1_400), ("20:02", 400)):
        root = write_gzipped_files(
            tmp_path / "raw",
            {
                key(poll_time): collection(
                    feature("b", f"2025-08-08 {poll_time}", range_m)
                )
            },
        )
        refresh.run_full_history(spark, root, output, NOW, fleet)
    assert rows(refresh.read_digest(spark, output)) == [
        ("decay_summary", None, at("20:00"), 10.0),
        ("h3_demand", "89182c1749bffff", None, 2.0),
        ("idle_alerts", "b", at("20:02"), 400.0),
        ("station_churn", None, None, None),
        ("station_crowding", None, None, 2.0),
        ("telemetry", None, None, 2.0),
    ]


def test_dashboard_tabs_reflect_latest_refresh(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    low_range_rows = [
        seen(f"b{n}", at(f"{n:02d}:00"), 100, station_id=f"S{n:02d}") for n in range(20)
    ]
    refresh.refresh_serving_tables(telemetry(spark, low_range_rows), store, NOW)
    assert [
        row.bike_id for row in dashboard.read_tab(store, "ghost_bikes").take(2)
    ] == ["b14", "b13"]
    tab_summary = dashboard.describe_tabs(
        store, ["idle_alerts", "station_churn", "decay_summary", "other"]
    )
    assert rows(tab_summary.drop("column_names")) == [
        ("decay_summary", 0, 0, True),
        ("idle_alerts", 20, 20, False),
        ("other", 0, 0, True),
        ("station_churn", 20, 15, False),
    ]
    refresh.refresh_serving_tables(telemetry(spark, []), store, NOW)
    tabs = rows(dashboard.describe_tabs(store), "is_empty", "column_names")
    assert len(tabs) == 6
    assert all(is_empty and column_names for is_empty, column_names in tabs)


def test_landing_keeps_latest_poll_per_minute_and_overwrites_file(spark, tmp_path):
    def land_and_read(*polls: tuple) -> list:
        raw_files.land_snapshots(table(spark, polls, schemas.SNAPSHOTS), str(tmp_path))
        assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
            tmp_path / key("20:00")
        ]
        return json.loads(gzip.decompress((tmp_path / key("20:00")).read_bytes()))[
            "features"
        ]

    features = [feature("two\nlines", station_id=""), None]
    assert (
        land_and_read(
            ("north", at("20:00:30"), features),
            ("north", at("20:00"), [feature("early")]),
        )
        == features
    )
    assert land_and_read(("north", at("20:00"), [])) == []


def test_validation_quarantines_unreadable_files_with_their_body(spark, tmp_path):
    bodies = {
        key("20:00"): collection(feature("b")),
        key("20:02"): "{}",
        key("20:04"): "{\n}",
        key("20:06"): "<p>",
    }
    for _ in range(2):
        raw_files.validate_files(
            raw_zone.read_files(spark, write_gzipped_files(tmp_path / "raw", bodies)),
            f"{tmp_path}/held",
        )
    assert rows(
        spark.read.parquet(f"{tmp_path}/held"), "object_key", "status", "body"
    ) == [
        (key("20:04"), "multi_line", "{\n}"),
        (key("20:06"), "malformed", "<p>"),
    ]


def test_backfill_overwrites_only_targeted_polls(spark, tmp_path):
    history = History(spark, str(tmp_path / "history"))
    bodies = {
        key("19:58"): collection(
            feature("before"), feature("days before", "2025-08-03")
        ),
        key("20:00"): collection(
            feature("wrong"),
            feature("wrong clock", "1970-01-01"),
            feature("no clock", None),
        ),
        key("20:30"): collection(feature("after")),
    }
    root = write_gzipped_files(tmp_path / "raw", bodies)
    raw_files.backfill(root, history, at("00:00"), NOW)
    history.append(
        telemetry(spark, [seen("imported", at("20:00"), snapshot_ts=at("20:10"))]),
        "import",
    )
    unaffected_files = data_files(tmp_path / "history" / "ts_date=2025-08-03")

    write_gzipped_files(
        tmp_path / "raw",
        {key("20:00"): collection(feature("right"), feature("right", "2025-08-05"))},
    )
    for _ in range(2):
        raw_files.backfill(root, history, at("20:00"), at("20:30"))
        assert rows(history.read(), "bike_id") == [
            "after",
            "before",
            "days before",
            "imported",
            "right",
            "right",
        ]
    assert unaffected_files == data_files(tmp_path / "history" / "ts_date=2025-08-03")


def test_backfill_preserves_polls_with_missing_or_unreadable_files(spark, tmp_path):
    history = History(spark, str(tmp_path / "history"))
    scenarios = {"20:00": "gone", "20:02": "unreadable", "20:04": "emptied"}
    bodies = {
        key(poll_time): collection(feature(scenario))
        for poll_time, scenario in scenarios.items()
    }
    raw_files.backfill(
        write_gzipped_files(tmp_path / "raw", bodies), history, at("20:00"), NOW
    )
    updated_root = write_gzipped_files(
        tmp_path / "later", {key("20:02"): "cut off", key("20:04"): collection()}
    )
    raw_files.backfill(updated_root, history, at("20:00"), NOW)
    assert rows(history.read(), "bike_id") == ["gone", "unreadable"]


def test_backfill_fixes_reconciliation_mismatches(spark, tmp_path):
    bodies = {
        key(poll_time): collection(feature("b1"), feature("b2"))
        for poll_time in ("20:00", "20:02", "20:04")
    }
    root = write_gzipped_files(
        tmp_path / "raw", {**bodies, key("20:06"): "cut off", key("20:08"): "{}"}
    )
    files = raw_zone.with_poll_metadata(raw_zone.read_files(spark, root))
    history = History(spark, str(tmp_path / "history"))
    for load_id, poll_time in enumerate(["20:00", "20:02", "20:02"]):
        history.append(
            flatten_files(files.filter(col("object_key") == key(poll_time))),
            str(load_id),
        )

    def find_mismatches() -> list:
        report = reconcile(files, history.read())
        return rows(
            report.filter("status = 'differs'"),
            "object_key",
            "file_rows",
            "stored_rows",
        )

    assert find_mismatches() == [(key("20:02"), 2, 4), (key("20:04"), 2, 0)]
    raw_files.backfill(root, history, at("20:02"), at("20:06"))
    assert find_mismatches() == []


def test_interrupted_or_repeated_merge_adds_no_duplicates(spark, tmp_path):
    reports = History(spark, str(tmp_path / "reports"))
    quarantine = History(spark, str(tmp_path / "aside"))
    first_poll = ("north", at("20:00"), [feature("b1", range_m=1), feature(None)])
    second_poll = (
        "north",
        at("20:02"),
        [feature("b1", range_m=2), feature("b2", range_m=3), feature("b3", None)],
    )
    for polls in (
        [first_poll],
        [first_poll, second_poll, second_poll],
        [first_poll, second_poll],
    ):
        observations = flatten_snapshots(table(spark, polls, schemas.SNAPSHOTS))
        upkeep.merge_reports(observations, reports, quarantine, schemas.POLL_ORDER)
    assert rows(reports.read(), "bike_id", "range_m") == [("b1", 1), ("b2", 3)]
    assert rows(quarantine.read(), "bike_id") == [None, "b3"]


def test_merge_reads_input_twice(spark, tmp_path):
    reports = History(spark, str(tmp_path / "reports"))
    quarantine = History(spark, str(tmp_path / "aside"))
    for _ in range(2):
        batch, rows_read = with_read_count(
            telemetry(spark, [seen("b", NOW), seen("b", NOW), seen(None, NOW)])
        )
        upkeep.merge_reports(batch, reports, quarantine, schemas.RECORD_ORDER)
        assert rows_read.value == 2 * 3
    assert (
        rows(reports.read(), "record_id"),
        rows(quarantine.read(), "record_id"),
    ) == ([1], [3])


def test_merge_preserves_edge_case_rows_and_supports_lookup_by_poll_time(
    spark, tmp_path
):
    reports = History(spark, str(tmp_path / "reports"))
    quarantine = History(spark, str(tmp_path / "aside"))
    complete_rows = [
        seen("", at("23:59:59.999", day=2)),
        seen("b", at("00:00")),
        seen("b", NOW, snapshot_ts=None),
    ]
    incomplete_rows = [
        seen(None, at("10:00", day=3), lon=-0.0),
        seen("b", None, station_id="s"),
        {},
    ]
    observations = telemetry(spark, complete_rows + incomplete_rows)
    for batch in (telemetry(spark, []), observations.union(observations), observations):
        upkeep.merge_reports(batch, reports, quarantine, schemas.RECORD_ORDER)
    assert_same_rows(
        reports.read().select(observations.columns),
        observations.filter("record_id <= 3"),
    )
    assert_same_rows(
        quarantine.read().select(observations.columns),
        observations.filter("record_id > 3"),
    )
    assert str(rows(quarantine.read().filter("record_id = 4"), "lon")) == "[-0.0]"
    assert rows(reports.read_polled(NOW, at("22:00")), "record_id") == [1, 2]
    assert rows(quarantine.read_polled(NOW, at("22:00")), "record_id") == [4, 5]


def test_upsert_updates_only_for_strictly_newer_reports(spark, tmp_path):
    state = VersionedTable(spark, str(tmp_path))
    stored_times = {
        "same": at("10:00"),
        "late": at("10:00"),
        "newer": at("10:00"),
        "timed": None,
        "untimed": None,
    }
    upkeep.upsert_latest_state(
        telemetry(spark, [seen(*row, 1) for row in stored_times.items()]),
        state,
        schemas.RECORD_ORDER,
    )
    incoming_times = {
        **stored_times,
        "late": at("09:00"),
        "newer": at("11:00"),
        "timed": at("01:00"),
        "fresh": None,
    }
    updates = telemetry(spark, [seen(*row, None) for row in incoming_times.items()])
    upkeep.upsert_latest_state(updates, state, schemas.RECORD_ORDER)
    assert rows(state.read(), "bike_id", "range_m", "action") == [
        ("fresh", None, "inserted"),
        ("late", 1, "kept"),
        ("newer", None, "updated"),
        ("same", 1, "kept"),
        ("timed", None, "updated"),
        ("untimed", 1, "kept"),
    ]
    upkeep.upsert_latest_state(updates, state, schemas.RECORD_ORDER)
    assert set(rows(state.read(), "action")) == {"kept"}


def test_union_of_clean_and_quarantined_rows_equals_input(spark, tmp_path, hostile_dir):
    observations = read_telemetry(spark, hostile_dir)
    quarantine = upkeep.quarantine_observations(
        observations, f"{tmp_path}/clean", f"{tmp_path}/faulty"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/clean").unionByName(quarantine.drop("reasons")),
        observations,
    )


def test_late_report_revises_only_affected_hours(spark, tmp_path):
    ledger = DecayLedger(spark, str(tmp_path))
    initial_rows = [seen("a", at("01:00", day=1), 9_000), seen("a", at("05:00"), 4_500)]
    initial_rows += [
        seen("b", at(report_time), range_m)
        for report_time, range_m in (("06:00", 2_700), ("07:00", 1_800), ("08:00", 900))
    ]
    ledger.load(telemetry(spark, initial_rows), load_no=1)
    late_batch = telemetry(
        spark,
        [seen("a", at("03:00", day=4), 0), seen("b", at("06:00"), 2_250)],
        first_id=10,
    )
    with stop_at(VersionedTable, "write"):
        ledger.load(late_batch, load_no=2)
    assert rows(ledger.read(), "avg_decay_pct_h") == [2.0, 2.0, 10.0]
    for _ in range(2):
        ledger.load(late_batch, load_no=2)
    revisions = rows(ledger.revisions.read().filter("load_no = 2"), "hour", "action")
    assert revisions == [
        (at("03:00", day=4), "insert"),
        (at("05:00"), "delete"),
        (at("07:00"), "update"),
    ]
    assert rows(ledger.read()) == [
        (at("03:00", day=4), 1, 20.0),
        (at("07:00"), 1, 1.0),
        (at("08:00"), 1, 2.0),
    ]
    assert ledger.history.read().count() == 7


def test_decay_load_reads_input_three_times(spark, tmp_path):
    ledger = DecayLedger(spark, str(tmp_path))
    for load_no, ranges in enumerate(
        [{"10:00": 2_700, "12:00": 900}, {"11:00": 1_800, "13:00": 0}]
    ):
        observations = [
            seen("b", at(report_time), range_m)
            for report_time, range_m in ranges.items()
        ]
        batch, rows_read = with_read_count(
            telemetry(spark, observations, first_id=10 * load_no)
        )
        ledger.load(batch, load_no)
        assert rows_read.value == 3 * len(observations)
    assert rows(ledger.read()) == [
        (at(hour), 1, 2.0) for hour in ("11:00", "12:00", "13:00")
    ]


def test_decay_load_handles_empty_input_nulls_and_duplicates(spark, tmp_path):
    ledger = DecayLedger(spark, str(tmp_path))
    first_batch = telemetry(
        spark,
        [
            seen(None, at("10:00"), 2_700),
            seen(None, at("12:00"), 900),
            seen("b", None),
            {},
        ],
    )
    late_rows = [
        seen(None, at("11:00"), 1_800),
        seen(None, at("13:00"), None),
        seen("b", at("09:00", day=2)),
    ]
    second_batch = telemetry(spark, late_rows, first_id=10)
    for load_no, batch in enumerate(
        [telemetry(spark, []), first_batch, second_batch.union(second_batch)]
    ):
        ledger.load(batch, load_no)
    assert rows(ledger.read(load_no=1)) == [(at("12:00"), 1, 4.0)]
    assert rows(ledger.read()) == [(at("11:00"), 1, 2.0), (at("12:00"), 1, 2.0)]
    assert_same_rows(
        ledger.history.read().select(first_batch.columns),
        first_batch.union(second_batch).union(second_batch),
    )
    assert rows(ledger.history.read_polled(NOW, at("22:00")), "record_id") == [
        1,
        2,
        3,
        10,
        10,
        11,
        11,
        12,
        12,
    ]


def test_out_of_order_decay_loads_match_full_recompute(spark, tmp_path, hostile_dir):
    observations = read_telemetry(spark, hostile_dir)
    ledger = DecayLedger(spark, str(tmp_path))
    for load_no in range(3):
        ledger.load(observations.filter(pmod("record_id", lit(3)) == load_no), load_no)
    assert_same_rows(
        ledger.read().drop("drops"),
        battery.decay_hourly(battery.range_drops(observations)),
    )
