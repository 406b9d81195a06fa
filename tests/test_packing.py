"""Tests for packing raw files into daily bundles. Corrupt files are synthetic."""

import gzip

import pytest

from spokewise.cli import main
from spokewise.jobs.packing import BundleStore
from tests.builders import data_files, key, rows, write_gzipped_files


def test_late_and_repaired_files_update_only_their_own_bundle(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    packed_dir = tmp_path / "packed"
    root = write_gzipped_files(
        raw_dir,
        {
            key("20:00"): "one",
            key("20:00", "é 1"): "one",
            key("20:00", day=7): "",
            "notes": "x",
        },
    )
    (raw_dir / key("20:02")).write_bytes(b"not zipped")
    store = BundleStore(spark, str(packed_dir))
    original_contents = {path: path.read_bytes() for path in raw_dir.rglob("*.gz")}
    first_result = rows(store.pack(root), "status", "bundle")
    assert first_result == [
        ("bad_key", None),
        ("damaged", None),
        ("packed", "north/2025/08/07"),
        ("packed", "north/2025/08/08"),
        ("packed", "é 1/2025/08/08"),
    ]
    quarantined_rows = rows(store.quarantine.read(), "object_key", "status", "content")
    assert (key("20:02"), "damaged", b"not zipped") in quarantined_rows
    files_before = data_files(packed_dir)
    assert (
        rows(store.pack(root), "status", "bundle") == first_result
        and data_files(packed_dir) == files_before
    )
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )

    (raw_dir / key("20:02")).write_bytes(
        gzip.compress(b"\xff") + gzip.compress(b"\x00")
    )
    assert (
        rows(store.pack(write_gzipped_files(raw_dir, {key("03:00"): "late"})), "status")
        == ["bad_key"] + ["packed"] * 5
    )
    ((new_file, _),) = data_files(packed_dir) - files_before
    assert (
        files_before < data_files(packed_dir)
        and new_file.parent == packed_dir / "bundles/poll_date=2025-08-08/feed=north"
    )
    restored = [
        store.restore(object_key)
        for object_key in (key("20:02"), key("20:00", "é 1"), key("20:00", day=7))
    ]
    assert restored == [b"\xff\x00", b"one", b""]


def test_cli_restores_file_body(spark, tmp_path, capsysbinary):
    assert (
        main(
            [
                "pack",
                write_gzipped_files(tmp_path / "raw", {key("20:00"): "the body"}),
                f"{tmp_path}/packed",
            ]
        )
        == 0
    )
    capsysbinary.readouterr()
    assert main(["restore", f"{tmp_path}/packed", key("20:00")]) == 0
    assert capsysbinary.readouterr().out == b"the body"
    with pytest.raises(SystemExit, match="not packed"):
        main(["restore", f"{tmp_path}/packed", "notes"])
