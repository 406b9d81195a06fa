"""Byte-level byte-pair encoding (BPE) and decoding using a merge rank file in tiktoken format."""

import base64
import os
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from spokewise.llm.corpus import select_texts
from spokewise.llm.words import as_bytes, counts_to_offsets, iter_chunks

# Pre-tokenization pattern for the 50k vocabularies; tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Chunks per merge pass, about 8 MB of text in total. Larger values are faster but use more memory.
_CHUNKS_PER_PASS = 4
# Sentinel for a missing token, and therefore also for the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
_WORD_SHIFT, _WORD_MASK = 8, 255


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read each token's rank, which is also its id. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines if line.strip())
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    verify: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row; ``verify`` adds the round-tripped bytes as ``decoded``.

    There are no special tokens. Pairs of equal rank are merged leftmost first. Null or empty texts
    produce no tokens, and texts and pre-tokens are never truncated. Rows are encoded independently,
    without a shuffle, so null ids and duplicate rows are preserved. Other columns are ignored, and
    empty input produces an empty result.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, pattern))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_bc.value
        chunks = iter_chunks(batches)
        while chunk_group := list(islice(chunks, _CHUNKS_PER_PASS)):
            batch = pa.concat_batches(chunk_group)
            ids = encoder.encode(batch["text"])
            decoded = {"decoded": _decode_tokens(ids, encoder.tokens)} if verify else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, **decoded}
            )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if verify else ""
    )
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    ``decoded`` is null if the array is null or contains a null or out-of-vocabulary id.
    """
    tokens_bc = encoded.sparkSession.sparkContext.broadcast(_tokens_by_id(ranks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _decode_tokens(batch["token_ids"], tokens_bc.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    typed = encoded.select(
        encoded["doc_id"].cast("long"), encoded["token_ids"].cast("array<int>")
    )
    return typed.mapInArrow(decode_batches, "doc_id long, decoded binary")


class RankQueue:
    """Bucket priority queue of positions keyed by merge rank, with a two-level bitmap of non-empty buckets.

    Finding the minimum rank takes two find-first-set operations, regardless of queue size.
    """

    def __init__(self, n_ranks: int) -> None:
        self._buckets: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        self._words = [0] * ((n_ranks >> _WORD_SHIFT) + 1)
        self._summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue the positions that have a rank. Safe to call while the queue is being drained."""
        (valid_idx,) = (ranks != _NO_RANK).nonzero()
        if not len(valid_idx):
            return
        sorted_idx = valid_idx[ranks[valid_idx].argsort()]
        ranks = ranks[sorted_idx]
        positions = positions[sorted_idx]
        boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(ranks)]):
            rank = ranks.item(start)
            self._buckets[rank].append(positions[start:end])
            self._words[rank >> _WORD_SHIFT] |= 1 << (rank & _WORD_MASK)
            self._summary |= 1 << (rank >> _WORD_SHIFT)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the minimum rank and its sorted positions until the queue is empty."""
        while summary := self._summary:
            word = (summary & -summary).bit_length() - 1
            bits = self._words[word]
            rank = (word << _WORD_SHIFT) + (bits & -bits).bit_length() - 1
            self._words[word] = bits & (bits - 1)
            if not self._words[word]:
                self._summary = summary & (summary - 1)
            yield rank, np.sort(np.concatenate(self._buckets.pop(rank)))


class Encoder:
    """Batch BPE encoder. Stores ``tokens`` indexed by id and a lookup table of mergeable pairs."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.tokens = _tokens_by_id(ranks)
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        # Append a sentinel greater than every pair key so that binary search results stay in bounds.
        keys, pair_ranks = zip(*sorted(pairs), (_NO_RANK << 32 | _NO_RANK, _NO_RANK))
        self._pair_keys = np.array(keys, np.int64)
        self._pair_ranks = np.array(pair_ranks, np.int32)

    def encode(self, batch: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token only once per batch."""
        # Nothing else runs in the worker, and releasing the GIL on every match costs a third in run time.
        matches = [
            pa.array(self._pattern.findall(text, concurrent=False), pa.binary())
            for text in batch.to_pylist()
        ]
        pieces = (
            pa.chunked_array(matches, pa.binary()).combine_chunks().dictionary_encode()
        )
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(counts_to_offsets(list(map(len, matches)))), ids.values
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token, using one flat array with separators that never merge."""
        vocab_ids = pc.index_in(pieces, self.tokens)
        # A pre-token that is already in the vocabulary takes a single position and is assigned its id directly.
        pieces = pc.if_else(vocab_ids.is_valid(), b" ", pieces)
        offsets = counts_to_offsets(pc.binary_length(pieces).to_numpy())
        separator_idx = offsets + np.arange(len(offsets))
        ids = np.insert(
            self._byte_ids[np.frombuffer(b"".join(as_bytes(pieces)), np.uint8)],
            offsets,
            _NO_RANK,
        )
        ids[separator_idx[np.flatnonzero(vocab_ids.is_valid())] + 1] = (
            vocab_ids.drop_null().to_numpy()
        )
        self._merge(ids)
        token_idx = np.flatnonzero(ids != _NO_RANK)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_idx, separator_idx).astype(np.int32), ids[token_idx]
        )

    def _merge(self, ids: np.ndarray) -> None:
        """Merge adjacent tokens in place, lowest rank first, one bucket per step.

        Tokens form a doubly linked list. ``pair_ranks`` holds the rank of merging each token with its
        successor; a queue entry with a different rank is stale.
        """
        positions = np.arange(len(ids), dtype=np.int32)
        queue = RankQueue(len(self.tokens))
        next_pos, prev_pos = positions + 1, positions - 1
        pair_ranks = self._rank_of(ids[:-1], ids[1:])
        queue.push(pair_ranks, positions)
        for rank, queued in queue.drain():
            candidates = queued[pair_ranks[queued] == rank]
            if not len(candidates):
                continue
            starts = _drop_overlapping_pairs(candidates, next_pos[candidates])
            ends = next_pos[starts]
            before, after = prev_pos[starts], next_pos[ends]
            ids_before = ids[before]
            (adjacent,) = (after[:-1] == starts[1:]).nonzero()
            before[adjacent + 1], ids_before[adjacent + 1] = starts[adjacent], rank
            left_ranks = self._rank_of(ids_before, rank)
            right_ranks = self._rank_of(rank, ids[after])

            # In some vocabularies a merge creates a lower-rank pair, so the rest of the bucket must be deferred.
            (lower_rank_idx,) = (np.minimum(left_ranks, right_ranks) < rank).nonzero()
            if len(lower_rank_idx):
                merges = np.stack(
                    [starts, ends, before, after, left_ranks, right_ranks]
                )
                starts, ends, before, after, left_ranks, right_ranks = merges[
                    :, : lower_rank_idx[0] + 1
                ]
                deferred = candidates[candidates > starts[-1]]
                queue.push(pair_ranks[deferred], deferred)

            ids[starts], ids[ends] = rank, _NO_RANK
            next_pos[starts], prev_pos[after] = after, starts
            pair_ranks[ends], pair_ranks[starts] = _NO_RANK, right_ranks
            pair_ranks[before] = left_ranks
            queue.push(
                np.concatenate([left_ranks, right_ranks]),
                np.concatenate([before, starts]),
            )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        idx = self._pair_keys.searchsorted(keys)
        return np.where(self._pair_keys[idx] == keys, self._pair_ranks[idx], _NO_RANK)


def _drop_overlapping_pairs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the start positions of non-overlapping pairs, keeping every other pair in a run such as ``aaaa``."""
    overlaps = ends[:-1] == starts[1:]
    if not overlaps.any():
        return starts
    pair_idx = np.arange(len(starts))
    run_starts = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, pair_idx)
    )
    return starts[(pair_idx - run_starts) % 2 == 0]


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    """Return the tokens indexed by id, with a trailing null entry for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())


def _decode_tokens(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    clipped_ids = np.minimum(
        ids.flatten().fill_null(-1).to_numpy().view(np.uint32), len(tokens) - 1
    )
    offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
        np.int32
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.take(clipped_ids), mask=ids.is_null()),
        b"",
    )
