"""Line-level deduplication: remove boilerplate such as menus and notices from all but one document.

Only line hashes are sorted. The result is joined back to each document as a run-length encoded bitmap.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    desc,
    flatten,
    get,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
)

from spokewise.functions.expressions import let
from spokewise.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    with_findings,
)
from spokewise.llm.words import as_bytes, dense_ranks, iter_chunks, runs
from spokewise.workspace import write_through

_OCCURRENCES_SCHEMA = "high long, low long, doc_id long, text_hash long, position int"


@dataclass(frozen=True)
class LineDedupConfig:
    """Boilerplate thresholds: a line's key must have at least ``min_chars`` code points and ``min_docs`` documents.

    The key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
    """

    min_chars: int = 20
    min_docs: int = 3


def drop_repeated_lines(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove each boilerplate line from ``text``, except in the highest ``doc_id`` that contains it.

    Adds or replaces ``n_lines`` (the original count), ``n_dropped`` and ``keep_bitmap``, which is null if
    nothing is dropped. Other columns pass through. Lines are split on ``\\n``, and all occurrences of a
    line within a document are kept or dropped together.

    No rows are removed, even if their text becomes empty. A null or empty text counts as one empty line
    and is left unchanged; long texts are not truncated. Rows with the same id count as one document,
    and rows with a null id are neither counted nor modified. Empty input gives empty output.
    """
    with_bitmaps = with_findings(docs, build_keep_bitmaps(docs, rules))
    bitmap = col("keep_bitmap")
    lines = split(text_or_empty(), "\n")
    dropped_runs = F.filter(
        coalesce(bitmap, array()), lambda _, run_idx: run_idx % 2 == 1
    )
    return with_bitmaps.withColumns(
        {
            "text": when(bitmap.isNull(), col("text")).otherwise(
                array_join(apply_bitmap(lines, bitmap), "\n")
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": aggregate(
                dropped_runs, lit(0).cast("long"), lambda acc, length: acc + length
            ),
        }
    )


def build_keep_bitmaps(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Build a ``keep_bitmap`` for each document (``doc_id``, ``text_hash``) that has lines to drop.

    The bitmap is run-length encoded as alternating counts of kept and dropped lines; trailing lines are kept.

    Occurrences are range partitioned by line hash and document to avoid skew: even the most frequent
    line is spread over many tasks. A partition's first and last keys may span other partitions, so the
    few rows for their leading documents are resolved in a second pass.
    """
    docs_with_id = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    occurrences = write_through(
        docs_with_id.mapInArrow(
            partial(_hash_lines, min_chars=rules.min_chars), _OCCURRENCES_SCHEMA
        )
    )
    sort_keys = ("high", "low", desc("doc_id"))

    def find_duplicates(df: DataFrame, whole_keys: bool) -> DataFrame:
        map_fn = partial(
            _find_duplicate_occurrences, min_docs=rules.min_docs, whole_keys=whole_keys
        )
        return df.sortWithinPartitions(*sort_keys, "position").mapInArrow(
            map_fn, f"{_OCCURRENCES_SCHEMA}, at_edge boolean"
        )

    first_pass = write_through(
        find_duplicates(occurrences.repartitionByRange(*sort_keys), whole_keys=False)
    )
    second_pass = find_duplicates(
        first_pass.filter("at_edge").drop("at_edge").repartition("high"),
        whole_keys=True,
    )
    dropped = first_pass.filter(~col("at_edge")).unionByName(second_pass)
    positions = dropped.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("position")).alias("dropped")
    )
    return positions.select(
        *DOCUMENT_KEY, _run_length_encode(col("dropped")).alias("keep_bitmap")
    )


def apply_bitmap(lines: Column, bitmap: Column) -> Column:
    """Filter an array using a bitmap from :func:`build_keep_bitmaps`."""
    bits = flatten(
        transform(
            bitmap, lambda length, run_idx: array_repeat(run_idx % 2 == 0, length)
        )
    )
    return let(
        bits,
        lambda keep_mask: F.filter(
            lines, lambda _, i: coalesce(get(keep_mask, i), lit(True))
        ),
    )


def _run_length_encode(dropped_positions: Column) -> Column:
    def get_run_boundaries(position: Column, i: Column) -> Column:
        is_start, is_end = (
            ~get(dropped_positions, i + step).eqNullSafe(position + step)
            for step in (-1, 1)
        )
        return array(when(is_start, position), when(is_end, position + 1))

    def to_run_lengths(boundaries: Column) -> Column:
        return transform(
            boundaries,
            lambda boundary, i: boundary - coalesce(get(boundaries, i - 1), lit(0)),
        )

    return let(
        array_compact(flatten(transform(dropped_positions, get_run_boundaries))),
        to_run_lengths,
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per line key of at least ``min_chars``, with its 128-bit hash split into ``high`` and ``low``."""
    for chunk in iter_chunks(batches):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), string.whitespace)
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, as_bytes(keys.take(eligible_indices)))
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        row_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
        position = (eligible_indices - lines.offsets.to_numpy()[row_indices]).astype(
            np.int32
        )
        doc_keys = {name: chunk[name].take(row_indices) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {"high": high, "low": low, **doc_keys, "position": position}
        )


def _find_duplicate_occurrences(
    batches: Iterator[pa.RecordBatch], min_docs: int, whole_keys: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop from sorted input: for each frequent key, all after its first document.

    Only the first ``min_docs`` documents of the first and the most recent key are buffered across batches.
    Unless the partition has ``whole_keys``, those rows are emitted unresolved and flagged ``at_edge``.
    """

    def with_edge_flag(rows: pa.RecordBatch, at_edge: bool) -> pa.RecordBatch:
        return rows.append_column("at_edge", pa.repeat(at_edge, rows.num_rows))

    buffered, buffered_is_duplicate = [], None
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        key = [rows["high"].to_numpy(), rows["low"].to_numpy()]
        starts, counts = runs(*key)
        rank = dense_ranks(key, rows["doc_id"].to_numpy())
        is_duplicate = (rank > 0) & np.repeat(
            rank[starts + counts - 1] + 1 >= min_docs, counts
        )
        is_deferred = rank < min_docs
        is_deferred[counts[0] : starts[-1]] = False
        yield with_edge_flag(rows.filter(is_duplicate & ~is_deferred), at_edge=False)
        buffered = [rows.filter(is_deferred)]
        buffered_is_duplicate = is_duplicate[is_deferred]
    for rows in buffered:
        yield (
            with_edge_flag(rows.filter(buffered_is_duplicate), at_edge=False)
            if whole_keys
            else with_edge_flag(rows, at_edge=True)
        )
