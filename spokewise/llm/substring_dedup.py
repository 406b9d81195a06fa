"""Remove passages that already appear in an earlier document, using sharded FM-indexes of the corpus.

Querying every shard with every document would take quadratic time, so the corpus is sharded by content.
The *anchor* of a window of words is its minimizer: the minimum hash of its half-length n-grams.
Identical windows have identical anchors. The steps are:

1. Partition documents into batches of a few megabytes, keyed by ``lot``. This is the only shuffle of all text.
2. Extract each batch's anchors. A repeated anchor gets a shard key, ``home``, from its first occurrence.
3. Route the passages around repeated anchors to shards by that key. A duplicated document is
   shuffled as a few long passages, and text without repeated anchors is not shuffled.
4. In each shard, index the passages of earlier documents, query the index with the later ones and
   emit the intervals whose matching statistics reach the window length.
5. Remove those intervals from each batch.

The passages of a hot (very frequent) anchor would skew their shard. They are first deduplicated within
their batch, and only the remaining windows are shuffled, each partitioned by a hash of its own text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from spokewise.llm.corpus import select_texts
from spokewise.llm.fm_index import FMIndex
from spokewise.llm.words import (
    counts_to_offsets,
    dense_ranks,
    hash_strings,
    hash_windows,
    ranges,
    runs,
    split_words,
)

# A ``home`` key identifies a block of this many words in one document, with the block number in the low bits.
_HOME_WORDS, _HOME_BITS = 512, 16
# Positions are word offsets within the document batch. A row with null text is a known duplicate interval.
# A single-window row lists all of the window's occurrences within its document in ``starts``.
_PASSAGES_SCHEMA = "lot int, home long, doc_id long, start long, end long, text string, starts array<long>"
_INTERVALS_SCHEMA = "lot int, start long, end long, starts array<long>"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication settings. ``window`` is in words; the other fields bound task memory without affecting results."""

    window: int = 13
    lot_bytes: int = 4 << 20
    # An anchor with more occurrences than this is treated as a hot key.
    max_occurrences: int = 256
    # Target shard size in words.
    shard_words: int = 500_000

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a window needs at least two words")


def remove_repeated_passages(
    docs: DataFrame, rules: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the words of every window that also appears in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word intervals
    (``start``, exclusive ``end``) and the remaining words as ``text``, joined by single spaces. Words
    are split on ASCII whitespace and compared exactly. Windows are matched against the original input,
    and repeats within a single document are kept.

    Null or empty text has no words, and long texts are not truncated. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns are ignored, and empty input produces empty output.
    """
    corpus = select_texts(docs)
    n_bytes = corpus.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_batches = n_partitions * (1 + n_bytes // (n_partitions * rules.lot_bytes))

    def group_by_batch(df: DataFrame) -> GroupedData:
        """Group by batch, spreading batches evenly across partitions. Hashing so few keys would cause skew."""
        return df.repartitionById(n_partitions, "lot").groupBy("lot")

    def extract_anchors(batch: pa.Table) -> pa.Table:
        return _DocumentBatch(batch, rules.window).anchors()

    def extract_passages(batch: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        return _DocumentBatch(batch, rules.window).passages(repeated_anchors)

    def remove_intervals(batch: pa.Table, intervals: pa.Table) -> pa.Table:
        return _DocumentBatch(batch, rules.window).without(intervals)

    doc_batches = group_by_batch(
        corpus.withColumn(
            "lot", pmod(xxhash64("doc_id", "text"), n_batches).cast("int")
        )
    )
    anchors = doc_batches.applyInArrow(
        extract_anchors, "anchor long, home long, occurrences long, lot int"
    )
    passages = doc_batches.cogroup(
        group_by_batch(_find_repeated_anchors(anchors, rules))
    ).applyInArrow(extract_passages, _PASSAGES_SCHEMA)
    fallback_key = when(col("text").isNull(), xxhash64("lot", "start")).otherwise(
        xxhash64("text")
    )
    partitioned = passages.withColumn(
        "home", coalesce("home", fallback_key)
    ).repartition("home")
    search = partial(_search_shards, rules=rules)
    duplicates = partitioned.sortWithinPartitions("home", "doc_id").mapInArrow(
        search, _INTERVALS_SCHEMA
    )
    exploded_start = explode(coalesce("starts", array("start"))).alias("start")
    intervals = duplicates.select(
        "lot", (col("end") - col("start")).alias("length"), exploded_start
    )
    return doc_batches.cogroup(group_by_batch(intervals)).applyInArrow(
        remove_intervals, _RESULT_SCHEMA
    )


def _find_repeated_anchors(
    anchors: DataFrame, rules: SubstringDedupConfig
) -> DataFrame:
    """Return each batch's repeated anchors. The window function sees one row per batch, even for a hot anchor."""
    by_anchor = Window.partitionBy("anchor")
    total = F.sum("occurrences").over(by_anchor)
    home = F.min("home").over(by_anchor)
    repeated = anchors.select(
        "lot", "anchor", home.alias("home"), total.alias("total")
    ).filter(col("total") > 1)
    return repeated.select(
        "lot", "anchor", "home", (col("total") > rules.max_occurrences).alias("common")
    )


class _DocumentBatch:
    """One batch of documents, sorted deterministically so that word offsets are consistent across steps."""

    def __init__(self, docs: pa.Table, window: int) -> None:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = docs["lot"][0]
        self._window = window
        self._ids = docs["doc_id"].combine_chunks()
        self._words = split_words(docs["text"])

    def anchors(self) -> pa.Table:
        """Return each distinct anchor with its minimum ``home`` and occurrence count. Long runs count repeatedly."""
        anchors, starts, counts = self._anchor_runs()
        rows = self._words.text_of(starts)
        home = (self._ids.take(rows).to_numpy() << _HOME_BITS) + (
            starts - self._words.bounds[rows]
        ) // _HOME_WORDS
        anchor_runs = pa.table(
            {"anchor": anchors, "home": home, "occurrences": 1 + counts // self._window}
        )
        grouped = anchor_runs.group_by("anchor", use_threads=False).aggregate(
            [("home", "min"), ("occurrences", "sum")]
        )
        renamed = grouped.rename_columns(
            {"home_min": "home", "occurrences_sum": "occurrences"}
        )
        return renamed.append_column("lot", pa.repeat(self._number, renamed.num_rows))

    def passages(self, repeated_anchors: pa.Table) -> pa.Table:
        """Build the shard input rows for the windows whose anchors are in ``repeated_anchors``."""
        anchors, starts, counts = self._anchor_runs()
        indices = pc.index_in(anchors, repeated_anchors["anchor"].combine_chunks())
        is_repeated = indices.is_valid().to_numpy(zero_copy_only=False)
        repeated_anchors = repeated_anchors.take(indices.drop_null())
        starts = starts[is_repeated]
        counts = counts[is_repeated]
        home = repeated_anchors["home"].to_numpy()
        is_hot = repeated_anchors["common"].to_numpy()
        run_starts, _ = runs(starts - counts_to_offsets(counts)[:-1], home, is_hot)
        passages = self._rows(
            starts[run_starts],
            np.add.reduceat(counts, run_starts),
            pa.array(home[run_starts]),
        )

        hot_passages = passages.filter(is_hot[run_starts]).sort_by(
            [("home", "ascending"), ("doc_id", "ascending")]
        )
        shard = _Shard(hot_passages, self._window)
        repeated, unmatched = (
            np.sort(shard.places_in_lots(windows)) for windows in shard.search()
        )
        grouped = self._rows(unmatched, np.ones_like(unmatched), home=None).group_by(
            ["lot", "doc_id", "text"], use_threads=False
        )
        windows = grouped.aggregate(
            [("start", "min"), ("end", "min"), ("start", "list")]
        )
        windows = windows.rename_columns(
            {"start_min": "start", "end_min": "end", "start_list": "starts"}
        )
        intervals = self._rows(
            *_find_consecutive_runs(repeated), home=None, with_text=False
        )
        return pa.concat_tables(
            [passages.filter(~is_hot[run_starts]), windows, intervals],
            promote_options="default",
        )

    def without(self, intervals: pa.Table) -> pa.Table:
        """Return the documents with the given word intervals removed. Intervals may overlap."""
        words = self._words
        size = len(self._words.values) + 1
        starts = intervals["start"].to_numpy()
        n_starts, n_ends = (
            np.bincount(offsets, minlength=size)
            for offsets in (starts, starts + intervals["length"].to_numpy())
        )
        is_removed = np.cumsum(n_starts - n_ends)[:-1] > 0
        removed = np.flatnonzero(is_removed)
        retained = np.flatnonzero(~is_removed)
        n_removed = np.diff(np.searchsorted(removed, words.bounds))

        rows = np.repeat(np.arange(len(n_removed)), n_removed)
        run_starts, lengths = runs(removed - np.arange(len(removed)), rows)
        span_starts = removed[run_starts] - words.bounds[rows[run_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts, span_starts + lengths], ["start", "end"]
        )
        span_bounds = np.searchsorted(removed[run_starts], words.bounds).astype(
            np.int32
        )
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": words.counts(),
                "n_removed": n_removed,
                "removed": pa.ListArray.from_arrays(span_bounds, spans),
                "text": words.joined(retained, words.counts() - n_removed),
            }
        )

    def _anchor_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start offset and window count of each run of consecutive windows sharing an anchor."""
        vocabulary, codes = self._words.vocabulary()
        ngram_size = self._window // 2
        n_windows = max(len(codes) - self._window + 1, 0)
        ngram_hashes = hash_windows(hash_strings(vocabulary)[codes], ngram_size).view(
            np.int64
        )
        min_hashes = ngram_hashes[:n_windows].copy()
        for offset in range(1, self._window - ngram_size + 1):
            np.minimum(
                min_hashes, ngram_hashes[offset : offset + n_windows], out=min_hashes
            )
        starts = self._words.window_starts(self._window)
        # Exclude documents with a null id, which sort last.
        starts = starts[
            starts < self._words.bounds[len(self._ids) - self._ids.null_count]
        ]
        anchors = min_hashes[starts]
        run_starts, counts = runs(anchors, starts - np.arange(len(starts)))
        return anchors[run_starts], starts[run_starts], counts

    def _rows(
        self,
        starts: np.ndarray,
        counts: np.ndarray,
        home: pa.Array | None,
        with_text: bool = True,
    ) -> pa.Table:
        """Build passage rows, where row ``i`` covers ``counts[i]`` consecutive windows from ``starts[i]``."""
        n_rows = len(starts)
        lengths = counts + self._window - 1
        text = (
            self._words.joined(ranges(starts, lengths), lengths)
            if with_text
            else pa.nulls(n_rows, pa.string())
        )
        return pa.table(
            {
                "lot": pa.repeat(self._number, n_rows),
                "home": pa.nulls(n_rows, pa.int64()) if home is None else home,
                "doc_id": self._ids.take(self._words.text_of(starts)),
                "start": starts,
                "end": starts + lengths,
                "text": text,
            }
        )


class _Shard:
    """Passages sorted by ``home`` and ``doc_id``. Windows are identified by their word offset within the shard."""

    def __init__(self, passages: pa.Table, window: int) -> None:
        self._passages, self._window = passages, window
        self.words = split_words(passages["text"])

    def search(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows found in an earlier document with the same ``home``, and the rest, both sorted.

        As in a bottom-up merge sort, documents sharing a key are paired, then the pairs, and so on. Each
        round indexes the earlier side and queries it with the later side. A matched window is dropped from
        subsequent rounds, since its earlier copy represents it, so duplicates cost linear time.
        """
        home = self._passages["home"].to_numpy()
        rank = dense_ranks([home], self._passages["doc_id"].to_numpy())
        group_start = np.repeat(*runs(home))
        codes = self.words.vocabulary()[1]
        windows = unmatched = self.words.window_starts(self._window)
        is_repeated = np.zeros(len(codes), bool)
        while rank.any():
            matched = self._found_in_earlier(
                unmatched, codes, pair=group_start + rank // 2, is_later=rank % 2 == 1
            )
            is_repeated[matched] = True
            unmatched = unmatched[~is_repeated[unmatched]]
            rank = rank // 2
        return windows[is_repeated[windows]], unmatched

    def places_in_lots(self, positions: np.ndarray) -> np.ndarray:
        """Map word offsets in the shard back to offsets in their source document batches."""
        passage_idx = self.words.text_of(positions)
        return (
            self._passages["start"].to_numpy()[passage_idx]
            + positions
            - self.words.bounds[passage_idx]
        )

    def _found_in_earlier(
        self,
        windows: np.ndarray,
        codes: np.ndarray,
        pair: np.ndarray,
        is_later: np.ndarray,
    ) -> np.ndarray:
        """Match each pair's later side against its earlier side. Pairs use disjoint symbols to share one index."""
        starts, counts = _find_consecutive_runs(windows)
        passage_idx = self.words.text_of(starts)
        pair, is_later = pair[passage_idx], is_later[passage_idx]
        is_indexed = ~is_later & np.isin(pair, pair[is_later])
        if not is_indexed.any():
            return windows[:0]

        def encode_side(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return the positions and keys of one side's words, with a separator key of -1 after each run."""
            lengths = counts[mask] + self._window
            positions = ranges(starts[mask], lengths)
            keys = np.repeat(pair[mask] << 32, lengths) | codes.take(
                positions, mode="clip"
            )
            keys[np.cumsum(lengths) - 1] = -1
            return positions, keys

        (_, index_keys), (positions, query_keys) = encode_side(is_indexed), encode_side(
            is_later
        )
        # Dictionary encoding numbers keys by first appearance, so the leading -1 becomes the separator symbol.
        symbols = (
            pa.array(np.concatenate([[-1], index_keys, query_keys]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        index = FMIndex(symbols[1 : len(index_keys) + 1], self._window)
        return positions[
            index.matching_statistics(symbols[len(index_keys) + 1 :]) == self._window
        ]


def _find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first value and the length of each run of consecutive integers in a sorted array."""
    run_starts, counts = runs(positions - np.arange(len(positions)))
    return positions[run_starts], counts


def _search_shards(
    batches: Iterator[pa.RecordBatch], rules: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Split a partition's sorted passages into shards and yield the duplicate intervals in each.

    A ``home`` key may continue into the next shard, so its passages with unmatched windows are carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for chunk in _split_into_shards(batches, rules.shard_words):
        yield from chunk.filter(chunk["text"].is_null()).select(
            ["lot", "start", "end", "starts"]
        ).to_batches()
        candidates = chunk.filter(chunk["text"].is_valid())
        passages = pa.Table.from_batches(
            [*carryover, *candidates.to_batches()], chunk.schema
        )
        shard = _Shard(passages, rules.window)
        repeated, unmatched = shard.search()
        shard_offsets, counts = _find_consecutive_runs(repeated)
        batch_ids, starts = (
            passages.select(["lot", "starts"])
            .take(shard.words.text_of(shard_offsets))
            .columns
        )
        start = shard.places_in_lots(shard_offsets)
        end = start + counts + rules.window - 1
        yield from pa.table(
            {"lot": batch_ids, "start": start, "end": end, "starts": starts}
        ).to_batches()
        unmatched_passages = passages.take(
            np.unique(shard.words.text_of(_find_consecutive_runs(unmatched)[0]))
        )
        carryover = unmatched_passages.filter(
            pc.equal(unmatched_passages["home"], chunk["home"][-1])
        ).to_batches()


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of about ``shard_words`` words each."""
    buffer, current_shard_id, total_words = [], 0, 0
    for batch in batches:
        cumulative_words = total_words + np.cumsum(
            batch["end"].to_numpy() - batch["start"].to_numpy()
        )
        shard_ids = cumulative_words // shard_words
        total_words = cumulative_words[-1]
        for offset, count in zip(*runs(shard_ids)):
            if buffer and shard_ids[offset] != current_shard_id:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(offset, count))
            current_shard_id = shard_ids[offset]
    if buffer:
        yield pa.Table.from_batches(buffer)
