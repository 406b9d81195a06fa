"""An FM-index over integer symbols with vectorised computation of matching statistics.

Backward search follows Ferragina and Manzini (2000). A match that cannot be extended is shortened to
its longest prefix that occurs more often, as in Ohlebusch, Gog and Kügel, "Computing Matching
Statistics and Maximal Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from spokewise.llm.words import mark_run_starts

# Terminates each indexed passage. It never matches when it appears in a query text.
SEPARATOR = 0
# Target lane count and lane length bounds. A query text is split into lanes that are searched in lockstep.
_LANES, _MIN_LANE, _MAX_LANE = 2048, 8, 128


class WaveletMatrix:
    """A wavelet tree stored as one bit vector per level, which suits large alphabets.

    Uses 1.5 bits per symbol per level. Levels start at the least significant bit, so the symbols are sorted
    after the last level and each position maps to its row in the first column of the index (LF mapping).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = (symbols >> level & 1).astype(bool)
            packed = np.packbits(is_one, bitorder="little")
            bits = np.concatenate(
                [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
            ).view("<u8")
            ones = np.bitwise_count(bits)
            self._levels.append(
                (
                    bits,
                    np.cumsum(ones, dtype=np.int32) - ones,
                    len(symbols) - int(ones.sum()),
                )
            )
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def rank_in_order(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the total count of smaller symbols plus the equal symbols before each position."""
        for level, (bits, ones_before, n_zeros) in enumerate(self._levels):
            word = positions >> 6
            low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
            ones = ones_before[word] + np.bitwise_count(bits[word] & low_mask)
            positions = np.where(symbols >> level & 1, n_zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Finds matches of up to ``depth`` symbols in a text of positive symbols that ends in a :data:`SEPARATOR`.

    The text and its suffix array are not retained. The index stores only the Burrows-Wheeler transform, as a
    wavelet matrix, and the longest common prefix (LCP) length and LCP interval of each row boundary.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._largest = int(text.max())
        suffix_array = _build_suffix_array(text, depth)
        self._transform = WaveletMatrix(text[suffix_array - 1])
        self._common = _build_lcp_array(text, suffix_array, depth - 1)
        self._enclosing = _build_lcp_intervals(self._common)

    def matching_statistics(self, text: np.ndarray) -> np.ndarray:
        """Return the length of the longest indexed match starting at each position of ``text``, capped at ``depth``."""
        text = np.where(text <= self._largest, text, SEPARATOR)
        lengths = np.zeros(len(text), np.int64)
        max_lcp = self._depth - 1
        lane_len = int(np.clip(len(text) // _LANES, _MIN_LANE, _MAX_LANE))
        # Each backward scan starts inside the next lane so that matches crossing the boundary are not truncated.
        lane_start = np.arange(0, len(text), lane_len)
        pos = np.minimum(lane_start + lane_len + max_lcp, len(text)) - 1
        match_len = np.zeros(len(pos), np.int64)
        rows = self._enclosing[:, match_len].astype(np.int64)
        while len(pos):
            symbol = text[pos]
            extended = self._transform.rank_in_order(symbol, rows)
            found = (extended[0] < extended[1]) & (symbol != SEPARATOR)
            unmatchable = ~found & ((symbol == SEPARATOR) | (match_len == 0))
            rows = np.where(found, extended, rows)
            match_len = match_len + found
            np.maximum.at(lengths, pos, match_len * found)

            boundary = (
                np.where(
                    self._common[rows[0]] >= self._common[rows[1]], rows[0], rows[1]
                )
                * ~unmatchable
            )
            parent_lcp = self._common[boundary]
            use_parent = ~found | (parent_lcp == max_lcp)
            rows = np.where(use_parent, self._enclosing[:, boundary], rows)
            match_len = np.where(use_parent, parent_lcp, np.minimum(match_len, max_lcp))
            pos = pos - (found | unmatchable)
            if not (active := pos >= lane_start).all():
                pos = pos[active]
                lane_start = lane_start[active]
                rows = rows[:, active]
                match_len = match_len[active]
        return lengths


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by at least their first ``depth`` symbols using prefix doubling."""
    ranks, prefix_len = text.astype(np.int64), 1
    while True:
        keys = ranks * (ranks.max() + 1)
        keys[:-prefix_len] += ranks[prefix_len:]
        order = np.argsort(keys)
        prefix_len = 2 * prefix_len
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(mark_run_starts(keys[order]))


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each row with the previous row, capped at ``max_lcp``; 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(max_lcp))
    rows = np.arange(1, len(text))
    for offset in range(max_lcp):
        symbols = text[suffix_array[rows] + offset]
        rows = rows[
            (symbols == text[suffix_array[rows - 1] + offset]) & (symbols != SEPARATOR)
        ]
        lcp[rows] += 1
    return lcp


def _build_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the positions of the previous and next smaller LCP for each boundary; the full range if its LCP is 0."""
    intervals = np.zeros((2, len(lcp)), np.int32)
    intervals[1] = len(lcp) - 1
    for length in np.flatnonzero(np.bincount(lcp)[1:]) + 1:
        equal_idx = np.flatnonzero(lcp == length)
        smaller_idx = np.flatnonzero(lcp < length)
        next_smaller = np.searchsorted(smaller_idx, equal_idx)
        intervals[:, equal_idx] = (
            smaller_idx[next_smaller - 1],
            smaller_idx[next_smaller],
        )
    return intervals
