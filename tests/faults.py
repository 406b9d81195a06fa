"""Fault injection helpers for tasks, jobs and streams."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spokewise.sources import stored


@contextmanager
def stop_at(owner: type, method: str) -> Iterator[None]:
    """Patch the method to raise an error, and assert that the block fails with it."""
    with patch.object(
        owner, method, side_effect=RuntimeError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Raise an error just before the named table is written, and assert that the block fails with it."""
    original_write = stored.write_parquet

    def write_or_fail(df: DataFrame, path: str, *options: str | None) -> None:
        if table_name in Path(path).parts:
            raise RuntimeError("stopped")
        original_write(df, path, *options)

    with patch.object(stored, "write_parquet", write_or_fail), pytest.raises(
        RuntimeError, match="stopped"
    ):
        yield


def delete_last_commit(stream_dir: Path) -> None:
    """Delete the latest commit log entry to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = stream_dir.rglob("_checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def fail_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    return df.mapInArrow(fail_once, df.schema)
