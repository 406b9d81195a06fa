"""Helpers for comparing rows regardless of order, inspecting query plans and running DuckDB reference queries."""

import gzip
import zlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame

TABLES = (
    "telemetry",
    "snapshots",
    "raw_files",
    "stations",
    "archive_files",
    "archive_history",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        if "archive_bodies" in query:
            connection.register(
                "archive_bodies",
                _with_bodies(pa.table(connection.table("archive_files"))),
            )
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates; ignore row order and float rounding errors."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (left, right) for left, right in pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"{name} differs:\n   got {actual_row}\nwanted {expected_row}"
            )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_count(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that is incremented each time Spark computes one of them."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def _with_bodies(files: pa.Table) -> pa.Table:
    def decompress_strict(content: bytes) -> bytes | None:
        # The gzip module accepts zero padding after the last member; padded content still decompresses one byte short.
        return (
            None
            if not content or try_decompress(content[:-1]) is not None
            else try_decompress(content)
        )

    def try_decompress(content: bytes) -> bytes | None:
        try:
            return gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            return None

    bodies = [decompress_strict(content) for content in files["content"].to_pylist()]
    texts = pa.array(
        [None if body is None else body.decode(errors="replace") for body in bodies],
        pa.string(),
    )
    return files.append_column("bytes", pa.array(bodies, pa.binary())).append_column(
        "body", texts
    )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_columns = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    rounded_columns = {
        name: table[name].cast(pa.float32())
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table({**exact_columns, **rounded_columns})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
