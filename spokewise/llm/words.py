"""Splitting and hashing the texts of an Arrow batch with whole-array steps, for use inside tasks."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The bytes at which texts are split. Only ASCII is listed, so no character is ever cut in two.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The constants of the SplitMix64 generator: its step, and the shifts and factors of its output function.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_MIX_LAST_SHIFT = 31

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Words:
    """The words of several texts in one array; those of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text in which each of some words stands."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def vocabulary(self) -> tuple[pa.StringArray, np.ndarray]:
        """The distinct words, and each word's place among them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def window_starts(self, size: int) -> np.ndarray:
        """The positions at which ``size`` consecutive words of one text begin."""
        return ranges(self.bounds[:-1], np.maximum(self.counts() - size + 1, 0))

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Texts made of the words at ``positions``, ``counts[i]`` of them each, with single spaces between."""
        lists = pa.ListArray.from_arrays(
            counts_to_offsets(counts).astype(np.int32), self.values.take(positions)
        )
        return pc.binary_join(lists, " ")


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
) -> Words:
    """The longest runs of bytes other than ``separators`` in texts that are not null."""
    content = b"".join(as_bytes(texts))
    edges = counts_to_offsets(pc.binary_length(texts).to_numpy())
    inside = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues = np.zeros(len(content) + 1, bool)
    continues[1:-1] = inside[:-1] & inside[1:]
    continues[edges] = False
    firsts = np.flatnonzero(inside & ~continues[:-1])
    lasts = np.flatnonzero(inside & ~continues[1:])
    word_offsets = pa.py_buffer(counts_to_offsets(lasts - firsts + 1).astype(np.int32))
    values = pa.StringArray.from_buffers(
        len(firsts), word_offsets, pa.py_buffer(content.translate(None, separators))
    )
    return Words(values, np.searchsorted(firsts, edges))


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about 2 MB of ``text``, which bounds the arrays derived from each."""
    for batch in batches:
        for start, count in chunk_ranges(batch["text"]):
            yield batch.slice(start, count)


def chunk_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """The first row and the number of rows of each chunk; a longer text is never cut."""
    starts, counts = runs(np.cumsum(pc.binary_length(texts).to_numpy()) // _CHUNK_BYTES)
    return zip(starts.tolist(), counts.tolist())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def as_bytes(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The UTF-8 bytes of each string, as Python objects."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each stretch of ``size`` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, so that close ones give unrelated results."""
    for shift, factor in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(_MIX_LAST_SHIFT))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, in one array."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run of rows that are equal in all columns."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def dense_ranks(groups: Iterable[np.ndarray], values: np.ndarray) -> np.ndarray:
    """For rows sorted by group and value: how many other values precede each row's in its group."""
    groups = list(groups)
    starts, counts = runs(*groups)
    seen = np.cumsum(mark_run_starts(*groups, values))
    return seen - np.repeat(seen[starts], counts)
