"""Tests that results are unchanged when tasks fail midway and are retried, as after executor loss."""

from spokewise.jobs import raw_files
from spokewise.operators import dashboard
from spokewise.sources import raw_zone
from spokewise.sources.datasets import read_raw_files, read_telemetry
from spokewise.sources.history import History, as_telemetry
from tests.compare import assert_same_rows
from tests.faults import with_task_failures


def test_raw_files_are_written_intact_exactly_once(spark, tmp_path, hostile_dir):
    files = read_raw_files(spark, hostile_dir).select("object_key", "body")
    raw_zone.write_files(with_task_failures(files), str(tmp_path))
    assert_same_rows(
        raw_zone.read_files(spark, str(tmp_path)).select(*files.columns), files
    )


def test_history_appends_each_row_exactly_once(spark, tmp_path, hostile_dir):
    observations = read_telemetry(spark, hostile_dir)
    history = History(spark, str(tmp_path))
    history.append(with_task_failures(observations), "load")
    assert_same_rows(as_telemetry(history.read()), observations)


def test_checkpointed_report_lists_each_file_exactly_once(spark, tmp_path, hostile_dir):
    files = read_raw_files(spark, hostile_dir)
    report = raw_files.validate_files(with_task_failures(files), f"{tmp_path}/shaky")
    assert_same_rows(report, raw_files.validate_files(files, f"{tmp_path}/calm"))


def test_row_numbers_have_no_gaps(spark, hostile_dir):
    observations = read_telemetry(spark, hostile_dir)
    numbered = dashboard.newest_first(with_task_failures(observations), ["record_id"])
    assert_same_rows(numbered, dashboard.newest_first(observations, ["record_id"]))
