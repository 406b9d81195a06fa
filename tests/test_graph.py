"""Compare connected components and PageRank with exact reference solutions."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from spokewise.operators import flows, graph
from spokewise.plans import common_sql, movement
from tests.builders import rows, table
from tests.compare import physical_plan, run_sql


def solve_page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_connected_components_of_chain_and_star_across_partitions(spark):
    node_ids = [f"n{i}" for i in range(700)] + ["ｚ", "😀"]
    random.Random(2).shuffle(node_ids)
    chain, star = node_ids[:500], node_ids[500:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
        ("alone", "alone"),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    components_df = graph.connected_components(
        table(session, edges, "a string, b string")
    )
    assert rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )


def test_isolated_node_is_its_own_component(spark):
    nodes_df = table(spark, zip([1, 2, 3, 4]), "node bigint")
    edges_df = table(spark, [(4, 2), (3, 4)], "a bigint, b bigint")
    labelled_df = graph.label_components(nodes_df, edges_df)
    assert rows(labelled_df, "node", "component", "component_size") == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
    ]


def test_page_rank_with_dangling_node_source_and_cycle(spark):
    edges = [
        ("in", "a", 9),
        ("in", "end", 1),
        ("a", "b", 2),
        ("b", "a", 5),
        ("x", "end", 1),
    ]
    scores_df = graph.page_rank(
        table(spark, edges, "source string, target string, weight bigint")
    )
    assert dict(rows(scores_df)) == pytest.approx(solve_page_rank(edges), rel=1e-3)


@pytest.mark.parametrize("closed", [True, False], ids=["ring", "chain"])
def test_page_rank_converges_when_extrapolation_is_ineffective(spark, closed):
    edges = [(node, (node + 1) % 20, 1) for node in range(20 if closed else 19)]
    scores_df = graph.page_rank(
        table(spark, edges, "source bigint, target bigint, weight bigint")
    )
    assert dict(rows(scores_df)) == pytest.approx(solve_page_rank(edges), rel=1e-3)


def test_station_page_rank_does_not_broadcast_routes_or_scores(spark):
    routes = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "end")]
    with patch.object(
        graph, "write_through", side_effect=graph.write_through
    ) as write_spy:
        ranked_df = flows.compute_station_page_rank(
            table(spark, routes, "from_station_id string, to_station_id string")
        )
    intermediate_dfs = [call.args[0] for call in write_spy.call_args_list]
    assert intermediate_dfs and not any(
        "Broadcast" in physical_plan(df) for df in [*intermediate_dfs, ranked_df]
    )
    expected = solve_page_rank([(*route, 1) for route in routes])
    assert dict(rows(ranked_df, "station_id", "score")) == pytest.approx(
        expected, rel=1e-3
    )


def test_station_flow_rank(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    routes = run_sql(
        f"SELECT origin, destination, count(*) FROM ({common_sql.MOVES}) GROUP BY ALL",
        data_dir,
    )
    edges = [tuple(route.values()) for route in routes.to_pylist()]
    assert rows(movement.station_flow_rank(spark, data_dir)) == [
        (
            station,
            sum(move_count for _, target, move_count in edges if target == station),
            sum(move_count for source, _, move_count in edges if source == station),
            pytest.approx(score, rel=1e-3),
        )
        for station, score in solve_page_rank(edges).items()
    ]
