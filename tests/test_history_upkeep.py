"""Test history maintenance jobs for partition pruning, preservation of unaffected data and crash recovery."""

import gzip
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from spokewise import schemas
from spokewise.cli import main
from spokewise.jobs import raw_files, refresh, upkeep
from spokewise.jobs.decay_repair import DecayLedger
from spokewise.jobs.history_sync import read_synced, sync_history
from spokewise.jobs.repair import reconcile, repair_history
from spokewise.jobs.snapshot_run import run_snapshots
from spokewise.operators.increments import latest_by_bike
from spokewise.operators.serving import CITY_FLEET, SERVING_TABLES
from spokewise.plans.clock import RETENTION_CUTOFF
from spokewise.sources import raw_zone
from spokewise.sources.datasets import (
    read_archive_history,
    read_telemetry,
    unpack_archive,
)
from spokewise.sources.files import Location
from spokewise.sources.history import History
from spokewise.sources.serving_store import SETTINGS_PREFIX, ServingStore
from spokewise.sources.stored import StagingArea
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
    telemetry,
)
from tests.compare import assert_same_rows, physical_plan
from tests.faults import stop_at


def corrupt_parquet_files(directory):
    """Corrupt all Parquet files under a directory so that any job that reads one fails."""
    assert data_files(directory)
    for path in directory.rglob("*.parquet"):
        path.write_bytes(b"not Parquet")


def test_rewrite_interrupted_during_file_swap_loses_no_data(spark, tmp_path):
    history = History(spark, str(tmp_path / "history"))
    incorrect_payload = collection(feature("wrong"), feature("wrong", None))
    raw_root = write_gzipped_files(
        tmp_path / "raw",
        {key("20:00"): incorrect_payload, key("20:30"): collection(feature("other"))},
    )
    raw_files.backfill(raw_root, history, at("20:00"), NOW)
    write_gzipped_files(tmp_path / "raw", {key("20:00"): collection(feature("right"))})
    with stop_at(StagingArea, "commit"):
        raw_files.backfill(raw_root, history, at("20:00"), at("20:30"))
    assert rows(history.read(), "bike_id") == ["other", "wrong", "wrong"]

    with stop_at(StagingArea, "close"):
        raw_files.backfill(raw_root, history, at("20:00"), at("20:30"))
    corrupt_parquet_files(tmp_path / "history/ts_date=2025-08-08")
    assert rows(history.read(), "bike_id") == ["other", "right"]
    history.append(telemetry(spark, [seen("next", NOW)]), "next")
    assert rows(spark.read.parquet(history.path), "bike_id") == [
        "next",
        "other",
        "right",
    ]


def test_backfill_reconcile_and_retry_read_only_affected_partitions(spark, tmp_path):
    output_dir = str(tmp_path)
    history = History.inside(spark, str(tmp_path))
    history.append(
        telemetry(
            spark, [seen("old", at("10:00", day=2), snapshot_ts=at("10:00", day=2))]
        ),
        "old",
    )
    corrupt_parquet_files(tmp_path / "telemetry/ts_date=2025-08-02")
    for _ in range(2):
        history.append(telemetry(spark, [seen("retried", NOW)]), "retried")
    for bike_id in ("first", "second"):
        raw_root = write_gzipped_files(
            tmp_path / "raw",
            {
                key("20:00"): collection(
                    feature(bike_id), feature("clock", "1970-01-01")
                )
            },
        )
        assert (
            main(
                [
                    "backfill",
                    raw_root,
                    output_dir,
                    "2025-08-08T20:00",
                    "2025-08-08T21:00",
                ]
            )
            == 0
        )
    assert main(["reconcile", raw_root, output_dir, "2025-08-08", "2025-08-09"]) == 0
    assert rows(history.read_polled(at("00:00"), at("23:00")), "bike_id") == [
        "clock",
        "retried",
        "second",
    ]


def test_late_report_reads_only_its_bike_bucket_in_three_date_partitions(
    spark, tmp_path
):
    ledger = DecayLedger(spark, str(tmp_path))
    bike_ids = [f"b{n}" for n in range(40)]
    existing_df = telemetry(
        spark,
        [
            seen(bike_id, at("10:00", day))
            for bike_id in bike_ids
            for day in (1, 2, 4, 7, 8)
        ],
    )
    ledger.load(existing_df, load_no=1)
    late_df = telemetry(spark, [seen("b7", at("12:00", day=4))], first_id=1_000)
    neighbours_df = ledger.series.neighbours(
        late_df, latest_by_bike(None, existing_df, schemas.RECORD_ORDER), "late"
    )
    assert rows(neighbours_df, "bike_id", "ts") == [
        ("b7", at("10:00", day)) for day in (2, 4, 7, 8)
    ]
    scanned_df = spark.read.parquet(*neighbours_df.inputFiles())
    assert (
        len(neighbours_df.inputFiles()) == 3
        and scanned_df.select("bike_id").distinct().count() < len(bike_ids) / 3
    )


@pytest.mark.parametrize(
    "backfilled", ["20:02", "20:00"], ids=["a new poll", "a counted poll"]
)
def test_backfill_between_stream_runs_matches_full_rebuild(spark, tmp_path, backfilled):
    def write_poll(time_str, range_m):
        bike_feature = feature(
            "b", f"2025-08-08 {time_str}", range_m, station_id=f"dock {range_m}"
        )
        return write_gzipped_files(
            tmp_path / "raw", {key(time_str): collection(bike_feature)}
        )

    output_dir = str(tmp_path / "out")
    options = ["--grid", "city", "--as-of", "2025-08-09T05:00"]
    assert main(["stream", write_poll("20:00", 900), output_dir, *options]) == 0
    assert (
        main(
            [
                "backfill",
                write_poll(backfilled, 800),
                output_dir,
                "2025-08-08T20:00",
                "2025-08-08T20:04",
            ]
        )
        == 0
    )
    for time_str, range_m in (("20:04", 500), ("20:03", 700)):
        assert (
            main(["stream", write_poll(time_str, range_m), output_dir, *options]) == 0
        )

    history = History.inside(spark, output_dir)
    rebuilt_store = ServingStore(spark, str(tmp_path / "rebuilt"))
    assert history.read().count() == (4 if backfilled == "20:02" else 3)
    refresh.refresh_serving_tables(
        history.read(),
        rebuilt_store,
        at("05:00", day=9),
        CITY_FLEET,
        schemas.POLL_ORDER,
    )
    for table_name in SERVING_TABLES:
        assert_same_rows(
            ServingStore(spark, output_dir).read(table_name),
            rebuilt_store.read(table_name),
        )


def test_repair_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, hostile_dir
):
    raw_root = unpack_archive(spark, hostile_dir)
    history = History.inside(spark, str(tmp_path))
    original_df = read_archive_history(spark, hostile_dir)
    history.append(original_df, "archive")
    history.append(telemetry(spark, [seen("sound", at("10:00", day=3))]), "other")
    unaffected_files = data_files(tmp_path / "telemetry/ts_date=2025-08-03")
    for failure_point in ("commit", "close"):
        with stop_at(StagingArea, failure_point):
            repair_history(raw_root, history)
    assert main(["repair", raw_root, str(tmp_path)]) == 1

    report_df = reconcile(raw_zone.read_files(spark, raw_root), history.read())
    assert set(rows(report_df, "status")) == {"ok", "absent", "unreadable"}
    retained_df = history.read().filter("load_id = 'archive'")
    removed_df = history.removed.read()
    assert_same_rows(
        retained_df.select(*original_df.columns).unionByName(
            removed_df.select(*original_df.columns)
        ),
        original_df,
    )
    assert set(rows(removed_df, "loaded_by")) == {"archive"}
    files_after_repair = data_files(tmp_path)
    repair_history(raw_root, history)
    assert (
        data_files(tmp_path) == files_after_repair
        and unaffected_files < files_after_repair
    )


def test_interrupted_incremental_expiry_preserves_ghost_bikes_crowding_and_churn(
    spark, tmp_path, hostile_dir
):
    observations_df = read_telemetry(spark, hostile_dir)
    single_pass_history, incremental_history = (
        History.inside(spark, str(tmp_path / name)) for name in ("direct", "stepwise")
    )
    for history in (single_pass_history, incremental_history):
        history.append(observations_df, "import")
    upkeep.expire_history(single_pass_history, RETENTION_CUTOFF)
    for failure_point, cutoff in (
        ("close", at("12:30", day=3)),
        ("commit", RETENTION_CUTOFF),
    ):
        with stop_at(StagingArea, failure_point):
            upkeep.expire_history(incremental_history, cutoff)
    for _ in range(2):
        assert (
            main(["expire", str(tmp_path / "stepwise"), RETENTION_CUTOFF.isoformat()])
            == 0
        )
    assert_same_rows(
        upkeep.retention_summary(incremental_history),
        upkeep.retention_summary(single_pass_history),
    )
    assert_same_rows(incremental_history.read(), single_pass_history.read())
    assert single_pass_history.read().count() < observations_df.count()

    full_store, expired_store = (
        ServingStore(spark, str(tmp_path / name)) for name in ("whole", "stepwise")
    )
    refresh.refresh_serving_tables(observations_df, full_store, NOW, CITY_FLEET)
    refresh.run_full_history(
        spark,
        write_gzipped_files(tmp_path / "raw", {"empty": ""}),
        expired_store.root,
        NOW,
        CITY_FLEET,
    )
    for table_name in ("ghost_bikes", "station_crowding", "station_churn"):
        assert_same_rows(expired_store.read(table_name), full_store.read(table_name))


def test_expired_polls_are_not_reloaded(spark, tmp_path):
    history = History(spark, str(tmp_path / "history"))
    payloads = {
        key("20:00", day=day): collection(feature("b", f"2025-08-0{day}"))
        for day in (1, 8)
    }
    raw_root = write_gzipped_files(tmp_path / "raw", payloads)
    repair_history(raw_root, history)
    upkeep.expire_history(history, RETENTION_CUTOFF)
    assert rows(repair_history(raw_root, history), "object_key", "status") == [
        (key("20:00"), "ok")
    ]
    with pytest.raises(ValueError, match="have expired"):
        raw_files.backfill(raw_root, history, at("00:00", day=1), NOW)
    assert history.read().count() == 1


def test_small_file_compaction_preserves_rows(spark, tmp_path):
    history = History(spark, str(tmp_path))
    for load_no in range(4):
        history.append(
            telemetry(spark, [seen("b", NOW), seen("b", NOW if load_no else None)]),
            f"load-{load_no}",
        )
    expected = history.read().toArrow()
    assert upkeep.merge_small_files(history, max_files=3) == {"2025-08-08"}
    assert (
        len(data_files(tmp_path / "ts_date=2025-08-08")) == 1 and history.edits() == 0
    )
    assert_same_rows(history.read(), expected)


@pytest.mark.parametrize("sink_format", ["json", "csv"])
def test_interrupted_sync_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, hostile_dir, sink_format
):
    store = ServingStore(spark, str(tmp_path), sink_format)
    source_df = read_telemetry(spark, hostile_dir)
    with stop_at(Location, "touch"):
        sync_history(source_df.filter(col("record_id") % 3 == 0), store)
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}
    for _ in range(2):
        sync_history(source_df, store)
    assert_same_rows(read_synced(store), source_df.withColumn("sync_no", lit(1)))
    assert mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )


@pytest.mark.parametrize("sink_format", ["json", "csv"])
def test_sync_gzips_text_formats_unless_compression_is_overridden(
    spark, tmp_path, sink_format
):
    source_df = telemetry(spark, [seen("plain", NOW), seen("zipped", NOW)])
    uncompressed_store = ServingStore(
        spark, str(tmp_path), sink_format, options={"compression": "none"}
    )
    sync_history(source_df.filter(col("record_id") == 1), uncompressed_store)
    sync_history(source_df, ServingStore(spark, str(tmp_path), sink_format))
    (text_file,), (gzip_file,) = (
        tmp_path.rglob(f"part-*.{suffix}") for suffix in (sink_format, "gz")
    )
    assert b"plain" in text_file.read_bytes() and b"zipped" in gzip.decompress(
        gzip_file.read_bytes()
    )
    assert rows(read_synced(uncompressed_store), "bike_id", "sync_no") == [
        ("plain", 1),
        ("zipped", 2),
    ]


def test_sync_joins_full_rows_only_for_partially_synced_dates(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path), "json")
    polls = [
        seen("b", NOW, snapshot_ts=day and at("10:00", day))
        for day in (1, 4, 8, None, 2, 4, None)
    ]
    with patch.object(ServingStore, "append", side_effect=store.append) as append_spy:
        for row_count in (4, 5, 7, 7):
            sync_history(telemetry(spark, polls[:row_count]), store)
    assert [
        "Join" in physical_plan(call.args[1]) for call in append_spy.call_args_list
    ] == [False, False, True, False]
    assert rows(read_synced(store), "record_id", "sync_no") == list(
        enumerate([1, 1, 1, 1, 2, 3, 3], 1)
    )


@pytest.mark.parametrize("job", [run_snapshots, refresh.run_full_history])
def test_jobs_sync_history_to_configured_store(spark, tmp_path, job):
    session = spark.newSession()
    for name, value in {
        "format": "json",
        "history": "true",
        "location": f"{tmp_path}/store",
    }.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    for time_str in ("20:00", "20:02"):
        raw_root = write_gzipped_files(
            tmp_path / "raw",
            {key(time_str): collection(feature(time_str), feature(time_str))},
        )
        job(session, raw_root, f"{tmp_path}/out", fleet=CITY_FLEET)
    synced_rows = rows(
        read_synced(ServingStore.configured(session, f"{tmp_path}/out")),
        "bike_id",
        "sync_no",
    )
    assert synced_rows == [("20:00", 1), ("20:00", 1), ("20:02", 2), ("20:02", 2)]
    assert (tmp_path / "store/station_crowding").is_dir()
