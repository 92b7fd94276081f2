"""FM-index (Ferragina and Manzini, 2000) over one shard of word ids, with vectorized phrase search."""

import numpy as np

from shoptrail.llm import ragged


class RankBitVector:
    """Bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = ragged.sizes_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & lower_bits_mask
        )


class WaveletTree:
    """Wavelet tree that answers symbol rank queries with one bit vector rank per bit of the symbol.

    The nodes of each level share one bit vector, left children first (the "wavelet matrix" layout).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        max_symbol = int(symbols.max())
        self._levels = []
        for bit in (1 << shift for shift in reversed(range(max_symbol.bit_length()))):
            is_right = (symbols & bit) != 0
            self._levels.append((bit, RankBitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        self._leaf_start = np.zeros(max_symbol + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must exist in the tree."""
        for bit, level in self._levels:
            positions = self._descend(level, positions, (symbols & bit) != 0)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in self._levels:
            is_right = level.at(positions)
            symbols += is_right * bit
            positions = self._descend(level, positions, is_right)
        return symbols, positions - self._leaf_start[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(is_right, level.zeros + ones_before, positions - ones_before)


class FMIndex:
    """Index for phrase search over a sequence of positive integer symbols.

    Stores the Burrows-Wheeler transform in a wavelet tree, and samples the suffix array at every
    ``sample_rate``-th position of the sequence.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._counts = np.bincount(text)
        self._first_row = ragged.sizes_to_bounds(self._counts)
        self._transform = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[start:start + length]``.

        Returns:
            For each phrase, the first row and the size of the suffix array range that matches it.
        """
        is_indexed = (
            (symbols > 0)
            & (symbols < len(self._counts))
            & (self._counts.take(symbols, mode="clip") > 0)
        )
        ranges = np.zeros((2, len(starts)), np.int64)
        ranges[1] = self._first_row[-1]
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (ranges[0, active] < ranges[1, active])
            ]
            positions = starts[active] + lengths[active] - 1 - n_matched
            ranges[:, active[~is_indexed[positions]]] = 0
            active = active[is_indexed[positions]]
            symbol = symbols[positions[is_indexed[positions]]]
            ranges[:, active] = self._first_row[symbol] + self._transform.rank(
                symbol, ranges[:, active]
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbol, rank = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbol] + rank
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text whose last symbol is unique and smallest.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes still tied.
    """
    suffix_array = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    slots = suffix_array.copy()
    suffixes = suffix_array.copy()
    keys = text.astype(np.int64)
    prefix_length = 1
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        suffix_array[slots] = suffixes
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        rank[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * len(text) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
