"""Near-duplicate document clustering based on multisets of word shingles.

LSH banding of BagMinHash signatures buckets candidate pairs, exact weighted Jaccard similarity verifies
them, and clusters are the connected components of the resulting graph. No task enumerates all pairs in
a bucket: each processes a block of bounded size and returns only the edges of a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokewise.llm.bag_minhash import (
    ShingleBags,
    build_shingle_bags,
    compute_signatures,
)
from spokewise.llm.corpus import select_texts
from spokewise.llm.words import GOLDEN_GAMMA, counts_to_offsets, iter_chunks, mix64
from spokewise.operators.graph import connected_components
from spokewise.operators.skew import skew_join
from spokewise.workspace import discard, write_through

# Fixed per-document processing cost, expressed as a number of shingles.
_ROW_OVERHEAD = 500
_LSH_BUCKETS_SCHEMA = "doc_id long, size long, buckets array<long>"
_ELEMENT_SETS_SCHEMA = "member long, class_id long, size long, elements array<long>"


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-duplicate settings: documents match if their shingles' weighted Jaccard similarity is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    # With 25 bands of 5 slots, the false negative rate is 1 in 20,000 at similarity 0.8 and negligible at 0.9.
    bands: int = 25
    band_slots: int = 5
    # Number of a bucket's shingles compared per block. Bounds task memory without affecting results.
    block_shingles: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its near-duplicate cluster.

    Clusters are transitive. Words are split on ASCII whitespace and lowercased. A text shorter than one
    shingle matches only texts with the same words, so null, empty and blank texts form one cluster. Long
    texts are not truncated. Rows with the same id share a cluster, and rows with a null id get a null
    ``class_id``. Other columns are ignored, and empty input gives empty output.
    """
    labeled = (
        select_texts(docs)
        .select("doc_id")
        .join(_find_duplicates(docs, rules), "doc_id", "left")
    )
    return labeled.withColumn("class_id", coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the lowest-id document of each cluster from :func:`cluster_near_duplicates`, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are kept, one per distinct text.
    """
    representatives = docs.join(
        _find_duplicates(docs, rules).hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return representatives.select(docs["*"]).dropDuplicates(["doc_id", "text"])


def _find_duplicates(docs: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Return the ``class_id`` of every ``doc_id`` that is not the minimum of its cluster."""
    corpus = select_texts(docs).filter(col("doc_id").isNotNull())
    doc_buckets = write_through(
        corpus.mapInArrow(
            partial(_compute_lsh_buckets, rules=rules), _LSH_BUCKETS_SCHEMA
        )
    )
    members = write_through(
        corpus.join(_assign_blocks(doc_buckets, rules).hint("shuffle_hash"), "doc_id")
    )
    clusters = _build_clusters(_find_similarity_edges(members, rules))

    is_split = col("group.blocks") > 1
    in_hashed_block = col("block") == _hash_to_block("group.blocks")
    unresolved = write_through(
        _filter_unresolved_groups(
            members.filter(is_split & in_hashed_block).drop("block"), clusters
        )
    )
    if not unresolved.isEmpty():
        candidates = _filter_merge_candidates(unresolved, rules)
        if not candidates.isEmpty():
            clusters = _build_clusters(
                clusters.toDF("a", "b").unionByName(
                    _find_similarity_edges(
                        _build_cross_blocks(candidates, rules), rules
                    )
                )
            )
        discard(candidates)
    discard(doc_buckets, members, unresolved)
    return clusters


def _build_clusters(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("doc_id", "class_id")


def _assign_blocks(doc_buckets: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Assign each document that shares an LSH bucket to a ``block`` within a ``group``.

    A group merges buckets with the same minimum id (the leader) and a similar size, so duplicates are
    compared once rather than once per band. The leader is replicated to every block, which connects
    the blocks when all their documents are similar.
    """
    entries = doc_buckets.select("doc_id", "size", explode("buckets").alias("bucket"))
    n_blocks = F.pow(2, ceil(log2(_n_blocks(F.sum(_document_cost()), rules)))).cast(
        "long"
    )
    group = struct(F.min("doc_id").alias("leader"), n_blocks.alias("blocks"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(when(count("*") > 1, group).alias("group"))
        .dropna()
    )
    assigned = skew_join(entries, shared_buckets, ["bucket"]).withColumn(
        "block", _hash_to_block("group.blocks")
    )
    return assigned.select(
        "group", "block", explode(array("doc_id", "group.leader")).alias("doc_id")
    ).distinct()


def _document_cost() -> Column:
    return col("size") + _ROW_OVERHEAD


def _n_blocks(cost: Column, rules: NearDedupConfig) -> Column:
    return ceil(cost / rules.block_shingles)


def _hash_to_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_blocks_col))


def _find_similarity_edges(members: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the similar documents within each block."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        # Sort for determinism, so that a retried task produces the same edges.
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        edges = _build_spanning_forest(
            build_shingle_bags(block["text"], rules.shingle_words), rules.threshold
        )
        endpoints = block["doc_id"].to_numpy()[
            np.array(list(edges), np.intp).reshape(-1, 2)
        ]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    return members.groupBy("group", "block").applyInArrow(
        find_block_edges, "a long, b long"
    )


def _filter_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs with more than one ``class_id``."""
    multi_cluster_keys = (
        df.groupBy(key)
        .agg((F.min("class_id") != F.max("class_id")).alias("mixed"))
        .filter("mixed")
    )
    return skew_join(df, multi_cluster_keys, [key], "left_semi")


def _filter_unresolved_groups(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of groups that still span multiple clusters, each with its ``class_id``."""
    labeled = members.join(clusters, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )
    return _filter_multi_cluster_keys(labeled, "group")


def _filter_merge_candidates(
    unresolved: DataFrame, rules: NearDedupConfig
) -> DataFrame:
    """Return the members that share enough shingles with other clusters to match, with their ``size``.

    This prunes, in linear time, the many documents that share a bucket only because of a common passage.
    """
    keyed = unresolved.withColumn("member", xxhash64("class_id", "text"))
    distinct = keyed.select("member", "class_id", "text").distinct()
    element_sets = write_through(
        distinct.mapInArrow(
            partial(_build_element_sets, rules=rules), _ELEMENT_SETS_SCHEMA
        )
    )
    elements = element_sets.select(
        "member", "class_id", "size", explode("elements").alias("element")
    )
    shared_counts = (
        _filter_multi_cluster_keys(elements, "element")
        .groupBy("member", "size")
        .count()
    )
    eligible = shared_counts.filter(col("count") / col("size") >= rules.threshold)
    candidates = write_through(
        keyed.join(eligible, "member").select(*unresolved.columns, "size")
    )
    discard(element_sets)
    return candidates


def _build_cross_blocks(members: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Build a block grid per group so that each document outside the largest cluster is compared with all others."""
    cluster_costs = members.groupBy("group", "class_id").agg(
        F.sum(_document_cost()).alias("cost")
    )
    grids = cluster_costs.groupBy("group").agg(
        F.max(struct("cost", "class_id"))["class_id"].alias("largest"),
        _n_blocks(F.sum("cost") - F.max("cost"), rules).alias("rows"),
        _n_blocks(F.sum("cost"), rules).alias("columns"),
    )
    n_rows, n_cols = col("rows"), col("columns")
    column_blocks = sequence(_hash_to_block("columns"), n_rows * n_cols - 1, n_cols)
    row_blocks = sequence(
        _hash_to_block("rows") * n_cols, (_hash_to_block("rows") + 1) * n_cols - 1
    )
    blocks = when(col("class_id") == col("largest"), column_blocks).otherwise(
        array_union(column_blocks, row_blocks)
    )
    assigned = skew_join(members, grids.filter(n_rows > 0), ["group"])
    return assigned.select("group", explode(blocks).alias("block"), "doc_id", "text")


def _compute_lsh_buckets(
    batches: Iterator[pa.RecordBatch], rules: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each document's buckets: one per band, plus a full-signature bucket shared only by its duplicates."""
    n_slots = rules.bands * rules.band_slots
    for chunk in iter_chunks(batches):
        bags = build_shingle_bags(chunk["text"], rules.shingle_words)
        salted = mix64(
            compute_signatures(bags, n_slots)
            + np.arange(n_slots, dtype=np.uint64) * GOLDEN_GAMMA
        )
        band_hashes = salted.reshape(-1, rules.bands, rules.band_slots).sum(axis=2)
        buckets = np.column_stack([band_hashes, mix64(band_hashes.sum(axis=1))])
        bucket_lists = _to_int64_lists(
            buckets.ravel(), np.full(chunk.num_rows, rules.bands + 1)
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "size": bags.sizes, "buckets": bucket_lists}
        )


def _build_element_sets(
    batches: Iterator[pa.RecordBatch], rules: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        bags = build_shingle_bags(chunk["text"], rules.shingle_words)
        ids = {name: chunk[name] for name in ("member", "class_id")}
        yield pa.record_batch(
            {
                **ids,
                "size": bags.sizes,
                "elements": _to_int64_lists(bags.as_sets()[1], bags.sizes),
            }
        )


def _to_int64_lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), values.view(np.int64)
    )


def _build_spanning_forest(
    bags: ShingleBags, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest of the similarity graph, comparing each bag only with unvisited ones."""
    bag_ids, elements = bags.as_sets()
    _, elements, doc_freqs = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[elements] > 1
    bag_ids = bag_ids[is_shared]
    elements = elements[is_shared]
    sizes = bags.sizes
    n_shared = np.bincount(bag_ids, minlength=len(sizes))
    elements_by_bag = np.split(elements, counts_to_offsets(n_shared)[1:-1])

    unvisited = n_shared / sizes >= threshold
    stack = []
    while unvisited.any():
        pivot = stack.pop() if stack else int(unvisited.argmax())
        unvisited[pivot] = False
        remaining = unvisited[bag_ids]
        bag_ids = bag_ids[remaining]
        elements = elements[remaining]
        in_pivot = np.zeros(len(doc_freqs), bool)
        in_pivot[elements_by_bag[pivot]] = True
        overlap = np.bincount(bag_ids[in_pivot[elements]], minlength=len(sizes))
        neighbors = np.flatnonzero(
            overlap / (sizes + sizes[pivot] - overlap) >= threshold
        ).tolist()
        unvisited[neighbors] = False
        stack += neighbors
        yield from ((pivot, neighbor) for neighbor in neighbors)
