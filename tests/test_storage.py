"""Tests for stored tables, the raw zone and the serving store, including failed and retried writes."""

import gzip
import json
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from spokewise import workspace
from spokewise.parallel import run_concurrently
from spokewise.sources import raw_zone
from spokewise.sources.files import Location
from spokewise.sources.history import History
from spokewise.sources.serving_store import SETTINGS_PREFIX, ServingStore
from spokewise.sources.stored import (
    AppendTable,
    StagingArea,
    VersionedTable,
    from_other_loads,
)
from tests.builders import (
    at,
    data_files,
    key,
    rows,
    seen,
    write_gzipped_files,
    table,
    telemetry,
)
from tests.faults import stop_at


def make_numbers_df(spark, *values):
    return table(spark, zip(values), "n bigint")


def make_failing_df(spark):
    return spark.range(9).select(
        when(col("id") < 8, col("id")).otherwise(raise_error("stop")).alias("n")
    )


def test_retried_load_appends_only_missing_rows(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "table"), "n bigint")
    assert rows(append_table.read()) == []
    append_table.append(make_numbers_df(spark, 1, None), "first")
    append_table.append(make_numbers_df(spark, 1, 1, None, 2), "first")
    append_table.append(make_numbers_df(spark, 1), "second")
    assert rows(append_table.read(), "n") == [None, 1, 1, 1, 2]
    assert rows(append_table.read().filter(from_other_loads("first"))) == [
        (1, "second")
    ]


def test_failed_load_commits_no_rows(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "n bigint")
    with pytest.raises(Exception, match="stop"):
        append_table.append(make_failing_df(spark), "load")
    assert rows(append_table.read()) == []
    append_table.append(make_numbers_df(spark, 5), "load")
    assert rows(append_table.read(), "n") == [5]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    assert versioned_table.read() is None
    for version in range(4):
        versioned_table.write(make_numbers_df(spark, version))
    with pytest.raises(Exception, match="stop"):
        versioned_table.write(make_failing_df(spark))
    reopened = VersionedTable(spark, str(tmp_path))
    assert (
        reopened.version(),
        rows(reopened.read(), "n"),
        rows(reopened.read(before=3), "n"),
    ) == (3, [3], [2])
    reopened.write(make_numbers_df(spark, 99), version=3)
    assert rows(reopened.read(), "n") == [3]
    assert len(list(tmp_path.iterdir())) == 3


def test_empty_partitioned_version_is_readable(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "part").write(
        make_numbers_df(spark).withColumn("part", col("n"))
    )
    assert rows(VersionedTable(spark, str(tmp_path)).read(), "n", "part") == []


def test_history_is_partitioned_by_utc_date_and_append_preserves_existing_files(
    spark, tmp_path
):
    history = History(spark, str(tmp_path))
    history.append(
        telemetry(
            spark,
            [seen("b", at("00:10")), seen("b", at("23:50", day=7)), seen("b", None)],
        ),
        "one",
    )
    files_before = data_files(tmp_path)
    history.append(telemetry(spark, [seen("b", at("00:10"))]), "two")
    assert files_before < data_files(tmp_path)
    dates = {path.name.removeprefix("ts_date=") for path in tmp_path.glob("ts_date=*")}
    assert dates == {"2025-08-07", "2025-08-08", "__HIVE_DEFAULT_PARTITION__"}
    assert rows(history.read_between(at("00:10")), "load_id") == ["one", "two"]


def test_raw_files_round_trip_with_special_characters_in_keys(spark, tmp_path):
    feeds = [
        "north",
        "_hidden",
        ".dot",
        "..",
        "a b+c%41",
        "x=1",
        "g[1]*{a,b}",
        "12:30",
        "é🚲",
        "",
    ]
    files = [(key("10:00", feed), f"body of {feed}\n") for feed in feeds] + [
        ("notes.txt", "plain"),
        ("empty.gz", ""),
    ]
    root = tmp_path / "the zone"
    raw_zone.write_files(
        table(spark, files, "object_key string, body string"), str(root)
    )
    assert rows(raw_zone.read_files(spark, str(root)), "object_key", "body") == sorted(
        files
    )
    assert list(tmp_path.iterdir()) == [root]
    assert gzip.decompress((root / key("10:00")).read_bytes()) == b"body of north\n"


@pytest.mark.parametrize("inside", ["north", "north/raw/2025/08/08", key("10:00")])
def test_reading_raw_zone_subpath_preserves_object_key(spark, tmp_path, inside):
    root = write_gzipped_files(tmp_path, {key("10:00"): "{}"})
    assert rows(raw_zone.read_files(spark, f"{root}/{inside}"), "object_key") == [
        key("10:00")
    ]


def test_listing_includes_empty_files_and_skips_hidden_files(spark, tmp_path):
    root = write_gzipped_files(
        tmp_path,
        {
            key("10:00"): "{}",
            key("10:02"): "",
            "north/.unfinished": "",
            "_state/file": "",
        },
    )
    (tmp_path / key("10:02")).write_bytes(b"")
    assert rows(raw_zone.read_files(spark, root), "object_key", "body") == [
        (key("10:00"), "{}"),
        (key("10:02"), None),
    ]


def test_read_range_prunes_out_of_range_files(spark, tmp_path):
    included_keys = [
        key("22:30", day=6),
        key("23:59", day=6),
        key("12:00", "south", day=7),
        key("00:00"),
        key("01:14"),
    ]
    excluded_keys = [
        key("22:29", day=6),
        key("22:40", day=5),
        key("01:15"),
        key("02:00"),
    ]
    root = write_gzipped_files(
        tmp_path, dict.fromkeys([*included_keys, *excluded_keys], "{}")
    )
    files_df = raw_zone.read_range(spark, root, at("22:30", day=6), at("01:15"))
    assert rows(files_df, "object_key") == sorted(included_keys)
    assert len(files_df.inputFiles()) == len(included_keys)
    assert rows(raw_zone.read_range(spark, root, at("05:00"), at("06:00"))) == []


def test_read_range_handles_special_characters_in_feed_names(spark, tmp_path):
    keys = [
        key("10:00", feed)
        for feed in ["g[1]*{a,b}", "g1a", "back\\slash", "a b+c%41", "_hidden", "12:30"]
    ]
    raw_zone.write_files(
        table(spark, zip(keys, keys), "object_key string, body string"), str(tmp_path)
    )
    assert rows(
        raw_zone.read_range(spark, str(tmp_path), at("10:00"), at("11:00")),
        "object_key",
    ) == sorted(keys)


def test_read_range_rejects_reversed_bounds_and_missing_raw_zone(spark, tmp_path):
    with pytest.raises(ValueError, match="after its end"):
        raw_zone.read_range(spark, str(tmp_path), at("11:00"), at("10:00"))
    with pytest.raises(FileNotFoundError, match="no raw zone"):
        raw_zone.read_range(spark, str(tmp_path / "typo"), at("10:00"), at("11:00"))


def test_store_drops_id_column_and_handles_missing_and_empty_tables(spark, tmp_path):
    store = ServingStore.configured(spark, str(tmp_path))
    store.overwrite("table", make_numbers_df(spark, 1).withColumn("_id", lit("k")))
    assert rows(store.read("table")) == [(1,)]
    store.overwrite("table", make_numbers_df(spark))
    assert (store.read("table").columns, store.read("table").count()) == (["n"], 0)
    assert (store.read("missing").columns, store.read("missing").count()) == ([], 0)


def test_failed_overwrite_leaves_serving_table_consistent(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    store.overwrite("table", make_numbers_df(spark, 1))
    with pytest.raises(Exception, match="stop"):
        store.overwrite("table", make_failing_df(spark))
    assert rows(store.read("table"), "n") == [1]

    with stop_at(StagingArea, "close"):
        store.overwrite("table", make_numbers_df(spark, 2, 3))
    make_numbers_df(spark, 2).write.parquet(str(tmp_path / "table"), mode="overwrite")
    assert rows(store.read("table"), "n") == [2, 3]
    store.append("table", make_numbers_df(spark, 4))
    assert rows(spark.read.parquet(str(tmp_path / "table")), "n") == [2, 3, 4]


def test_store_reads_format_and_credentials_from_settings(spark, tmp_path, monkeypatch):
    # Dummy password for this test only.
    monkeypatch.setenv("STORE_PASSWORD", "not-a-real-password")
    session = spark.newSession()
    settings = {
        "format": "json",
        "option.compression": "gzip",
        "optionFromEnv.password": "STORE_PASSWORD",
    }
    for name, value in settings.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    store = ServingStore.configured(session, str(tmp_path))
    assert store.options == {"compression": "gzip", "password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(store)
    store.overwrite("table", make_numbers_df(session, 7))
    (file,) = (tmp_path / "table").glob("*.json.gz")
    assert json.loads(gzip.decompress(file.read_bytes())) == {"n": 7}


def test_connector_receives_table_name_option_instead_of_path(spark, tmp_path):
    store = ServingStore(
        spark,
        str(tmp_path),
        "mongodb",
        table_option="collection",
        options={"database": "fleet"},
    )
    with patch.object(DataFrameWriter, "options", autospec=True) as mock_options:
        store.overwrite("ghost_bikes", make_numbers_df(spark, 1))
    assert mock_options.call_args.kwargs == {
        "database": "fleet",
        "collection": "ghost_bikes",
    }


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    scratch_dir = workspace.new_folder(spark, "test")
    assert scratch_dir.startswith(spark.sparkContext.getCheckpointDir())
    assert scratch_dir != workspace.new_folder(spark, "test")


def test_only_scratch_tables_are_discarded(spark, tmp_path):
    make_numbers_df(spark, 1).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = workspace.write_through(source_df)
    (scratch_file,) = scratch_df.inputFiles()
    workspace.discard(source_df, scratch_df)
    assert rows(source_df, "n") == [1] and not Location(spark, scratch_file).exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_root(cluster_session)


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
