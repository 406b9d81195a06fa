"""Check every catalog query against its reference SQL and its documentation."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from spokewise.operators.skew import MIN_ROWS_SETTING
from spokewise.plans.catalog import QUERIES, get_reference_sql
from tests.compare import assert_same_rows, run_sql
from tests.hostile_tables import write_tables

QUERY_CATALOG_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture(scope="module")
def folders(spark, data_root, hostile_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    write_tables(spark, empty_dir, seed=None)
    return {
        "ordinary": f"{data_root}/sf0.01",
        "hostile": hostile_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since planning dominates the runtime of small queries.

    The hot-key row threshold is zero for the hostile dataset, so the skew-handling path is checked too.
    """
    skew_session = spark.newSession()
    skew_session.conf.set(MIN_ROWS_SETTING, 0)

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](
            skew_session if dataset == "hostile" else spark, folders[dataset]
        ).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = dict.fromkeys((params["name"], params["tables"]) for params in selected)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(results, folders, name, tables):
    result = results[name, tables].result()
    if reference_sql := get_reference_sql(name):
        assert_same_rows(result, run_sql(reference_sql, folders[tables]))
    if tables == "ordinary":
        assert result.num_rows > 0


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_is_documented_with_its_columns(results, name, tables):
    columns = ", ".join(results[name, tables].result().column_names)
    assert (
        f"| `{name}` | {QUERIES[name].__doc__} | {columns} |"
        in QUERY_CATALOG_PATH.read_text().splitlines()
    )
