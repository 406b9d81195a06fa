"""Tests for the file selection and dashboard output of scheduled runs. Corrupt files are synthetic."""

import gzip
from unittest.mock import patch

import pytest

from spokewise import schemas
from spokewise.cli import main
from spokewise.jobs.dashboard import read_all_tabs, read_tab
from spokewise.jobs.fleet_dashboard import run_fleet_dashboard
from spokewise.jobs.snapshot_run import run_snapshots
from spokewise.operators.serving import CITY_FLEET, FleetProfile
from spokewise.plans import archive
from spokewise.sources import raw_zone
from spokewise.sources.history import History
from spokewise.sources.serving_store import ServingStore
from tests.builders import (
    NOW,
    collection,
    feature,
    key,
    rows,
    write_gzipped_files,
    table,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def opened_keys():
    """Record the object keys opened during a test, as one list per ``open_files`` call."""
    calls, open_files = [], raw_zone.open_files

    def spy_open_files(listing, *args):
        calls.append(rows(listing, "object_key"))
        return open_files(listing, *args)

    with patch.object(raw_zone, "open_files", spy_open_files):
        yield calls


def test_only_new_and_repaired_files_are_opened(spark, tmp_path, opened_keys):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    batch_1 = {
        key("20:00"): collection(feature("good")),
        key("20:02"): "{",
        key("20:04"): "still broken",
    }
    run_snapshots(spark, write_gzipped_files(raw_dir, batch_1), output_dir, CITY_FLEET)
    batch_2 = {
        key("20:02"): collection(feature("repaired")),
        key("20:06"): collection(feature("new")),
    }
    assert rows(
        run_snapshots(
            spark, write_gzipped_files(raw_dir, batch_2), output_dir, CITY_FLEET
        ),
        "ok",
    ) == [True, True]
    assert opened_keys == [list(batch_1), list(batch_2)]
    assert rows(History.inside(spark, output_dir).read(), "bike_id") == [
        "good",
        "new",
        "repaired",
    ]


def test_files_with_same_basename_are_both_processed(spark, tmp_path):
    root = write_gzipped_files(
        tmp_path / "in",
        {f"{hour}/00.json.gz": collection(feature(hour)) for hour in ("20", "21")},
    )
    for path in ("20/00.json.gz", "21", ""):
        run_snapshots(spark, f"{root}/{path}", str(tmp_path / "out"), CITY_FLEET)
    assert rows(History.inside(spark, str(tmp_path / "out")).read(), "bike_id") == [
        "20",
        "21",
    ]


def test_run_fails_on_empty_file(spark, tmp_path, capsys):
    (tmp_path / "00.json.gz").touch()
    assert (
        main(
            [
                "snapshot-run",
                f"{tmp_path}/00.json.gz",
                f"{tmp_path}/out",
                "--grid",
                "city",
            ]
        )
        == 1
    )
    assert "00.json.gz" in capsys.readouterr().out


def test_tabs_aggregate_across_all_feeds(spark, tmp_path):
    def make_docked(bike_id, station_id, time="2100-01-01"):
        return feature(bike_id, time, station_id=station_id)

    files = {
        key("20:00", feed): collection(
            make_docked(feed, "shared"), make_docked("twice", "shared")
        )
        for feed in "ab"
    }
    files[key("20:00", "c")] = collection(
        *[make_docked("c", "own")] * 3,
        *[make_docked("twice", "shared", "2025-08-01")] * 2,
    )
    stations_df = table(
        spark, [("shared", 12, None, None), ("own", 4, None, None)], schemas.STATIONS
    )
    run_snapshots(
        spark,
        write_gzipped_files(tmp_path / "raw", files),
        str(tmp_path),
        FleetProfile(stations=stations_df),
    )
    store = ServingStore(spark, str(tmp_path))
    assert rows(read_tab(store, "station_crowding")) == [
        (1, "own", 3, 4, 75.0),
        (2, "shared", 6, 12, 50.0),
    ]
    assert rows(read_tab(store, "h3_demand")) == [("89182c1749bffff", 9)]
    assert rows(
        read_tab(store, "station_churn"), "station_id", "distinct_bikes_24h"
    ) == [("own", 1), ("shared", 3)]
    assert rows(read_tab(store, "ghost_bikes")) == []
    assert rows(read_tab(store, "ghost_bikes", feed_id="c"), "bike_id") == ["twice"]


def test_corrupt_or_older_files_do_not_replace_latest_valid_load_per_feed(
    spark, tmp_path, opened_keys
):
    raw_dir = tmp_path / "raw"
    store = ServingStore(spark, str(tmp_path))

    def refresh_crowding(files):
        run_fleet_dashboard(
            spark, write_gzipped_files(raw_dir, files), str(tmp_path), NOW, CITY_FLEET
        )
        return rows(
            read_all_tabs(store).filter("tab = 'crowding'"), "pos", "item", "value"
        )

    def make_snapshot(station_id, bike_count=1):
        return collection(*[feature("b", station_id=station_id)] * bike_count)

    corrupt = {key(f"20:{minute}"): "<html>" for minute in range(10, 16)}
    valid = {
        key("20:00"): make_snapshot("old"),
        key("20:02"): make_snapshot("new"),
        key("20:00", "south"): make_snapshot("far", 2),
    }
    assert refresh_crowding(
        {**valid, **corrupt, "notes.json.gz": make_snapshot("no poll")}
    ) == [(1, "far", 2), (2, "new", 1)]
    (raw_dir / key("20:02")).write_bytes(gzip.compress(b"{}")[:-1])
    assert refresh_crowding(
        {key("19:00"): make_snapshot("late"), key("20:02", "south"): collection()}
    ) == [(1, "new", 1)]
    assert key("19:00") not in sum(opened_keys, [])


def test_fleet_dashboard_matches_reference_sql(spark, data_dir):
    tabs_df = archive.fleet_dashboard_run(spark, data_dir)
    assert_same_rows(
        tabs_df.filter("tab <> 'demand'"),
        run_sql(archive.FLEET_TABS_WITHOUT_MAP_SQL, data_dir),
    )
    cells = rows(tabs_df.filter("tab = 'demand'"), "item")
    assert (
        cells
        and len(set(cells)) == len(cells)
        and all(cell is None or cell.startswith("89") for cell in cells)
    )
