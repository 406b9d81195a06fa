"""Iterative graph algorithms using joins and aggregations, checkpointed to shared storage to truncate lineage."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from spokewise.operators.skew import skew_join
from spokewise.workspace import discard, write_through

_LINKS_PER_CHUNK = 1_000_000
_STEPS_PER_CHECKPOINT = 8
# Ridge regularization keeps the extrapolation system solvable when the iteration deltas are collinear or zero.
_RIDGE = 1e-14


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to the minimum node of its ``component``, omitting that root.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long chain needs few iterations and the number of links
    never grows. Between iterations, each task applies path compression within its own partition.
    """
    links = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    links = write_through(_compress_paths_locally(links.distinct()))
    while not _is_star_forest(links):
        prev_links = links
        links = write_through(
            _compress_paths_locally(_small_star(_large_star(links)).distinct())
        )
        discard(prev_links)
    return links.withColumnRenamed("parent", "component")


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``; an isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_size`` to a table with one row per ``node``."""
    labelled = with_component(nodes, edges)
    sizes = labelled.groupBy("component").agg(count("*").alias("component_size"))
    return skew_join(labelled, sizes, ["component"])


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from (``source``, ``target``, ``weight``) edges; scores sum to 1.

    Dangling nodes distribute their score uniformly, as teleportation does. The scores are therefore
    proportional to the solution of ``x = 1 + damping * inflow(x)``, which needs no global sum per
    iteration. Once an iteration changes no ``x`` by more than ``e``, each has a relative error of at
    most ``e``, so ``tolerance`` bounds the relative error of every individual score.

    The joins are hinted to shuffle because both sides grow with the graph, and broadcasting would
    send one of them through the driver on every iteration.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = skew_join(edges, outflow.hint("shuffle_hash"), ["source"]).select(
        col("source").alias("node"),
        "target",
        (col("weight") / col("outflow")).alias("share"),
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    # A self-loop with a null share keeps each node in the result and carries its previous value forward.
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(None).cast("double").alias("share")
    )
    links = write_through(transitions.unionByName(self_loops))

    iterates = ranks = nodes.withColumn("x", lit(1 / (1 - damping)))
    while True:
        prev_iterates = iterates
        iterates = write_through(_run_power_iterations(links, ranks, damping))
        discard(prev_iterates)
        x, max_delta, total = _extrapolate_solution(iterates)
        if max_delta is None or max_delta <= tolerance / (2 + tolerance):
            discard(links)
            return iterates.select("node", (x / lit(total)).alias("score"))
        ranks = iterates.select("node", x.alias("x"))


def _run_power_iterations(
    links: DataFrame, ranks: DataFrame, damping: float
) -> DataFrame:
    """Return each ``node`` with its initial ``x`` as ``x0`` and its next iterates as ``x1``, ``x2``, ..."""
    iterates = ranks.withColumnRenamed("x", "x0")
    is_self_loop = col("share").isNull()
    history_aggs = []
    for step in range(_STEPS_PER_CHECKPOINT):
        x = col(f"x{step}")
        history_aggs.append(F.max(when(is_self_loop, x)).alias(f"x{step}"))
        next_x = (1 + damping * coalesce(F.sum(x * col("share")), lit(0.0))).alias(
            f"x{step + 1}"
        )
        contributions = skew_join(links, iterates.hint("shuffle_hash"), ["node"])
        iterates = contributions.groupBy(col("target").alias("node")).agg(
            *history_aggs, next_x
        )
    return iterates


def _extrapolate_solution(path: DataFrame) -> tuple[Column, float | None, float | None]:
    """Return a solution estimate from the iterates in ``path``, its maximum absolute delta and its sum.

    The iteration is linear, so a weighted mean of steps is also a valid step. Choosing the weights that
    minimize its norm (reduced rank extrapolation) saves most iterations on a graph of loosely connected
    clusters. The extrapolation is used only if it improves on the last plain step, which guarantees convergence.
    """
    iterates = [col(f"x{step}") for step in range(_STEPS_PER_CHECKPOINT + 1)]
    deltas = [after - before for before, after in pairwise(iterates)]
    weights = _solve_min_norm_weights(path, deltas)

    def weighted_mean(columns: Sequence[Column]) -> Column:
        return sum(weight * column for weight, column in zip(weights, columns))

    estimates = [
        (iterates[-1], deltas[-1]),
        (weighted_mean(iterates[1:]), weighted_mean(deltas)),
    ]
    stats = path.agg(
        *(
            array(F.sum(F.abs(delta)), F.max(F.abs(delta)), F.sum(x))
            for x, delta in estimates
        )
    ).first()
    best_index = stats.index(min(stats))
    _, max_delta, total = stats[best_index]
    return estimates[best_index][0], max_delta, total


def _solve_min_norm_weights(rows: DataFrame, vectors: Sequence[Column]) -> list[float]:
    """Return the weights, summing to 1, that minimize the L2 norm of the weighted mean of ``vectors``."""
    size = len(vectors)
    upper_indices = np.triu_indices(size)
    gram = np.zeros((size, size))
    dot_products = rows.agg(
        *(F.sum(vectors[a] * vectors[b]) for a, b in zip(*upper_indices))
    ).first()
    gram[upper_indices] = gram.T[upper_indices] = [
        value or 0.0 for value in dot_products
    ]
    weights = np.linalg.solve(
        gram + np.eye(size) * _RIDGE * (gram.trace() + _RIDGE), np.ones(size)
    )
    return (weights / weights.sum()).tolist()


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each link to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    with_grandparent = skew_join(links, grandparents, ["parent"], "left")
    return with_grandparent.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    with_min_parent = skew_join(links, _get_min_parents(links), ["node"])
    return with_min_parent.select(child.alias("node"), col("least").alias("parent"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = links.select(posexplode(array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        bool_or(col("end") == 0).alias("has_parent"), count("*").alias("links")
    )
    return degrees.filter(col("has_parent") & (col("links") > 1)).isEmpty()


def _compress_paths_locally(links: DataFrame) -> DataFrame:
    """Link every node to the minimum node reachable within its chunk of links, as a map-side combiner."""

    def compress_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in table.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        has_parent = root != np.arange(len(ids))
        return pa.record_batch(
            [ids[has_parent], ids[root[has_parent]]], schema=table.schema
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= _LINKS_PER_CHUNK:
                yield compress_chunk(chunk)
                chunk, num_rows = [], 0
        if num_rows:
            yield compress_chunk(chunk)

    return links.mapInArrow(compress_partition, links.schema)
