"""Property-based tests for serving table invariants under any input, row order and partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from spokewise.operators.serving import SERVING_TABLES, serving_table
from spokewise.parallel import run_concurrently
from tests.builders import LAT, LON, NOW, ago, seen, telemetry
from tests.compare import assert_same_rows

observations = st.builds(
    seen,
    bike_id=st.sampled_from([None, "", "a", "A"]),
    ts=st.none()
    | st.builds(
        ago,
        hours=st.sampled_from([-1, 6, 24, 30]),
        seconds=st.sampled_from([0, 0.5, 1]),
    ),
    range_m=st.none() | st.integers(-1, 4_500),
    lon=st.just(LON) | st.none() | st.floats(),
    lat=st.just(LAT) | st.floats(),
    station_id=st.sampled_from([None, "", "dock"]),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(observations, min_size=12, max_size=40))
def test_serving_tables_satisfy_invariants_and_ignore_row_order(spark, input_rows):
    def build_serving_tables(df):
        return run_concurrently(
            spark, (serving_table(name, df, NOW).toArrow for name in SERVING_TABLES)
        )

    history = telemetry(spark, input_rows)
    tables = build_serving_tables(history)
    for table, reordered in zip(
        tables,
        build_serving_tables(
            history.repartition(3).sortWithinPartitions(desc("record_id"))
        ),
    ):
        assert_same_rows(reordered, table)

    decay, demand, _, crowding, ghost_bikes, churn = (
        table.to_pydict() for table in tables
    )
    assert sum(demand["count"]) == sum(crowding["bikes"]) == len(input_rows)
    assert all(decay_rate > 0 for decay_rate in decay["avg_decay_pct_h"])
    assert len(set(ghost_bikes["bike_id"])) == len(ghost_bikes["bike_id"])
    assert all(
        bike_count <= event_count
        for bike_count, event_count in zip(
            churn["distinct_bikes_24h"], churn["events_24h"]
        )
    )
