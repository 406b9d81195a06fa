"""MinHash signatures for multisets of word shingles (Ertl, "BagMinHash", 2018).

Each unit of a shingle's weight has an independent Poisson process whose points are assigned to random
signature slots; each slot keeps the minimum arrival time. The processes depend only on the shingle and
the weight level, so the probability that two bags match in a slot is their weighted Jaccard similarity.

The processes are organised as binary trees. A node covers a range of levels and stores their earliest
arrival time, so it is split only if that time can affect the signature. The cost per shingle is
therefore logarithmic in its weight, and most shingles of a long text need a single draw. The paper
uses a heap; this implementation is vectorised over all nodes in a batch of texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokewise.llm.words import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    hash_strings,
    hash_windows,
    mix64,
    ranges,
    runs,
    split_words,
)

# With log(n_slots) plus this many points per slot, 95% of signatures are filled in the first pass.
_HORIZON_MARGIN = 3


@dataclass(frozen=True)
class ShingleBags:
    """Shingle counts: ``shingle[i]`` occurs ``weight[i]`` times in text ``owner[i]``; ``sizes`` has totals per text."""

    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    sizes: np.ndarray

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and one distinct set element per occurrence, preserving the overlap between bags."""
        elements = (
            np.repeat(self.shingle, self.weight)
            + ranges(0, self.weight).astype(np.uint64) * GOLDEN_GAMMA
        )
        return np.repeat(self.owner, self.weight), elements


def build_shingle_bags(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> ShingleBags:
    """Count the lowercased word shingles in each text. Texts shorter than a shingle are padded to one shingle."""
    words = split_words(texts)
    vocabulary, codes = words.vocabulary()
    padding = np.maximum(shingle_words - words.counts(), 0)
    padded = np.insert(
        hash_strings(pc.utf8_lower(vocabulary))[codes],
        np.repeat(words.bounds[1:], padding),
        0,
    )
    sizes = words.counts() + padding - shingle_words + 1
    shingles = hash_windows(padded, shingle_words)[
        ranges(counts_to_offsets(words.counts() + padding)[:-1], sizes)
    ]
    for text_shingles in np.split(shingles, counts_to_offsets(sizes)[1:-1]):
        text_shingles.sort()
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    run_starts, weights = runs(text_idx, shingles)
    return ShingleBags(text_idx[run_starts], shingles[run_starts], weights, sizes)


def compute_signatures(bags: ShingleBags, n_slots: int) -> np.ndarray:
    """Return a signature of ``n_slots`` unsigned integers per bag, independent of the other bags in the batch.

    Points are only sampled up to a time horizon. Bags with an unfilled slot are retried with the horizon doubled.
    """
    min_times = np.full((len(bags.sizes), n_slots), np.inf)
    horizon = n_slots * (np.log(n_slots) + _HORIZON_MARGIN) / bags.sizes
    text_idx = bags.owner
    shingles = bags.shingle
    weights = bags.weight
    while len(text_idx):
        _sample_points(
            min_times,
            horizon,
            *_find_leaves_before_horizon(text_idx, shingles, weights, horizon)
        )
        retry = (min_times.max(axis=1) > horizon)[text_idx]
        text_idx = text_idx[retry]
        shingles = shingles[retry]
        weights = weights[retry]
        horizon = 2 * horizon
    return min_times.view(np.uint64)


def _find_leaves_before_horizon(
    text_idx: np.ndarray, shingles: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the text index, seed and first arrival time of each weight level that starts within its bag's horizon.

    A node covers ``width`` levels above ``low``. The roots cover levels 1, 2, 3 to 4, 5 to 8 and so on.
    """
    n_roots = np.frexp(weights - 1)[1] + 1
    entry = np.repeat(np.arange(len(text_idx)), n_roots)
    root_idx = ranges(0, n_roots)
    low = (1 << root_idx) >> 1
    width = np.maximum(low, 1)
    seed = _random_uint64(shingles[entry], root_idx)
    time = _to_exponential(seed) / width

    leaves, max_time = [], horizon[text_idx]
    while len(entry):
        active = (time <= max_time[entry]) & (low < weights[entry])
        leaf_idx = np.flatnonzero(active & (width == 1))
        split_idx = np.flatnonzero(active & (width > 1))
        leaves.append((text_idx[entry[leaf_idx]], seed[leaf_idx], time[leaf_idx]))
        # A random bit picks the child that inherits the parent's arrival time; the other adds an exponential delay.
        child = np.tile([0, 1], len(split_idx))
        parent = np.repeat(split_idx, 2)
        inherits = (seed[parent] & np.uint64(1)) == child
        entry = entry[parent]
        width = width[parent] >> 1
        seed = _random_uint64(seed[parent], child + 1)
        low = low[parent] + child * width
        time = time[parent] + np.where(inherits, 0, _to_exponential(seed) / width)
    return [np.concatenate(column) for column in zip(*leaves)]


def _sample_points(
    min_times: np.ndarray,
    horizon: np.ndarray,
    text_idx: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
) -> None:
    """Sample each process up to the horizon in strides of 1, 2, 4, ... points, updating ``min_times`` in place."""
    n_slots, stride = min_times.shape[1], 1
    while len(text_idx):
        draws = _random_uint64(seed, np.arange(stride, 2 * stride)[:, None])
        times = np.cumsum(np.vstack([time, _to_exponential(draws)]), axis=0)
        slot = (
            (draws & np.uint64(0xFFFF)) * np.uint64(n_slots) >> np.uint64(16)
        ).astype(np.intp)
        np.minimum.at(
            min_times.reshape(-1),
            (text_idx * n_slots + slot).ravel(),
            times[:-1].ravel(),
        )
        active = np.flatnonzero(times[-1] <= horizon[text_idx])
        text_idx = text_idx[active]
        seed = seed[active]
        time = times[-1][active]
        stride = 2 * stride


def _random_uint64(seed: np.ndarray, counter: np.ndarray) -> np.ndarray:
    return mix64(seed + counter.astype(np.uint64) * GOLDEN_GAMMA)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 48 bits of each draw to an exponential variate; the lower bits select slots and children."""
    return -np.log(((draws >> np.uint64(16)) + 0.5) * 2.0**-48)
