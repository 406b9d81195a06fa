"""Test the CLI end to end, from decoded snapshots to the dashboard."""

import pytest

from spokewise import schemas
from spokewise.cli import main
from spokewise.jobs.refresh import read_digest
from spokewise.sources.history import History
from tests.builders import (
    at,
    collection,
    feature,
    key,
    rows,
    write_gzipped_files,
    table,
)


def test_jobs_share_output_directory(spark, data_root, tmp_path, capsys):
    raw = str(tmp_path / "raw")
    output = str(tmp_path / "out")
    assert main(["land", f"{data_root}/sf0.001/snapshots.parquet", raw]) == 0
    assert main(["ingest", raw, output]) == 0
    ingested_count = History.inside(spark, output).read().count()
    assert main(["backfill", raw, output, "2025-08-08T21:10", "2025-08-08T21:20"]) == 0
    assert main(["full-run", raw, output, "--as-of", "2025-08-08T23:00"]) == 0
    assert ("telemetry", None, None, ingested_count) in rows(read_digest(spark, output))
    assert main(["compact", output]) == 0
    assert main(["validate", raw, output]) == 0
    assert main(["tab", output, "h3_demand"]) == 0
    assert "|89182" in capsys.readouterr().out


def test_stream_populates_serving_tables(spark, data_root, tmp_path):
    assert (
        main(
            [
                "stream",
                f"{data_root}/sf0.001/snapshots.parque[t]",
                str(tmp_path),
                "--decoded",
            ]
        )
        == 0
    )
    assert "station_crowding" in rows(read_digest(spark, str(tmp_path)), "table_name")


def test_raw_files_are_streamed_and_then_queried_in_place(spark, tmp_path):
    polls = {
        key("20:00"): ("2025-08-08 20:00", 900, None),
        key("20:02"): ("2025-08-08 20:01", 450, 2),
    }
    payloads = {
        name: collection(feature("b", time, range_m), indent=indent)
        for name, (time, range_m, indent) in polls.items()
    }
    root = write_gzipped_files(tmp_path / "raw", payloads)
    output = str(tmp_path / "out")
    assert main(["stream", root, output, "--multi-line", "--grid", "city"]) == 0
    assert ("decay_summary", None, at("20:00"), 1.0) in rows(read_digest(spark, output))
    assert (
        main(
            [
                "query",
                "ghost_bikes",
                output,
                "as_of=2025-08-09T02:02",
                "--save",
                f"{tmp_path}/ghosts",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/ghosts"), "bike_id", "range_m") == [
        ("b", 450)
    ]


def test_generates_alerts_directly_from_raw_files(spark, tmp_path):
    payload = collection(feature("b", range_m=100, station_id="dock"))
    root = write_gzipped_files(
        tmp_path / "raw", {key("20:00"): payload, key("20:02"): payload}
    )
    output = str(tmp_path / "out")
    assert main(["monitor", "low_range", root, output]) == 0
    assert rows(
        spark.read.parquet(f"{output}/low_range/alerts"), "bike_id", "snapshot_ts"
    ) == [("b", at("20:00"))]

    table(spark, [("dock", 1, None, None)], schemas.STATIONS).write.parquet(
        f"{tmp_path}/stations"
    )
    assert main(["capacity", root, f"{tmp_path}/stations", output]) == 0
    assert rows(spark.read.parquet(f"{output}/capacity_alerts"), "snapshot_ts") == [
        at("20:00"),
        at("20:02"),
    ]


@pytest.mark.parametrize("loader", ["ingest", "snapshot-run", "stream"])
def test_loader_skips_backfilled_snapshots(spark, tmp_path, loader):
    root = write_gzipped_files(
        tmp_path / "raw",
        {key(time): collection(feature(time)) for time in ("20:00", "21:00")},
    )
    output = str(tmp_path / "out")
    assert main(["backfill", root, output, "2025-08-08T20:00", "2025-08-08T21:00"]) == 0
    assert main([loader, root, output]) == 0
    assert rows(History.inside(spark, output).read(), "bike_id") == ["20:00", "21:00"]


def test_reconcile_fails_until_gap_is_backfilled(spark, tmp_path, capsys):
    root = write_gzipped_files(
        tmp_path / "raw", {key("20:00"): collection(feature("b"))}
    )
    arguments = [root, str(tmp_path / "out"), "2025-08-08", "2025-08-09"]
    assert main(["reconcile", *arguments]) == 1
    assert key("20:00") in capsys.readouterr().out
    assert main(["backfill", *arguments]) == 0
    assert main(["reconcile", *arguments]) == 0


def test_malformed_snapshot_fails_run(spark, tmp_path, capsys):
    root = write_gzipped_files(
        tmp_path / "raw", {key("20:00"): collection(feature("b")), key("20:02"): "{"}
    )
    arguments = [str(tmp_path / "out"), "--grid", "city"]
    assert main(["snapshot-run", f"{root}/{key('20:00')}", *arguments]) == 0
    assert main(["snapshot-run", f"{root}/{key('20:02')}", *arguments]) == 1
    assert key("20:02") in capsys.readouterr().out


def test_query_saves_result_as_parquet(spark, data_root, tmp_path):
    assert (
        main(
            [
                "query",
                "station_crowding",
                f"{data_root}/sf0.001",
                "--save",
                f"{tmp_path}/saved",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/saved").columns == ["station_id", "bikes"]


def test_list_queries_prints_descriptions(capsys):
    assert main(["list-queries"]) == 0
    assert (
        "station_crowding: The number of observations per station."
        in capsys.readouterr().out
    )


def test_query_rejects_unsupported_time_parameter():
    with pytest.raises(SystemExit, match="takes no time called as_of"):
        main(["query", "station_crowding", "anywhere", "as_of=2025-08-08"])
