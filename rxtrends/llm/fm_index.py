"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard of documents.

All operations are vectorised over an array of queries.
"""

import numpy as np

from rxtrends.llm.arrays import lengths_to_offsets, concat_ranges, is_run_start

# Sentinel used to left-pad shorter phrases.
NO_SYMBOL = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum.

    Each round doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    rank = symbols.astype(np.int64)
    order, tied = np.arange(size), np.arange(size)
    prefix_length = 1
    while len(tied):
        starts = order[tied]
        keys = rank[starts] << 32 | rank.take(starts + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = starts = starts[key_order]
        is_first = is_run_start(keys[key_order])
        rank[starts] = np.maximum.accumulate(tied * is_first)
        tied = tied.compress(~(is_first & np.append(is_first[1:], True)))
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector that supports rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (Claude and Navarro's matrix layout, 2012).

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. A rank
    query therefore returns the count of all smaller symbols plus the count of equal symbols before
    the position, which is the LF-mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the rank of ``symbols`` at each position, defaulting to the stored symbol."""
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions) if symbols is None else symbols >> bit & 1
            n_ones = level.rank(positions)
            positions = np.where(is_set, level.zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """A phrase search index over a sequence of positive integers. No raw copy is stored."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        order = suffix_array(text)
        is_sampled = order % sample_interval == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[order - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = order.compress(is_sampled)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in ``phrases`` and the start position of every match.

        Phrases may only contain ``NO_SYMBOL`` and symbols up to the largest indexed symbol.
        """
        matched_rows, low, high = self._search_backward(phrases)
        return np.repeat(matched_rows, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search_backward(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of the matching phrases and the suffix array range of each."""
        active = np.arange(len(phrases))
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[active]
            bounds = np.where(
                symbols == NO_SYMBOL, bounds, self._preceding.rank(bounds, symbols)
            )
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        return active, bounds[0], bounds[1]

    def _locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Resolve each suffix's text position by applying the LF-mapping until it hits a sample."""
        positions = np.empty(len(suffixes), np.int64)
        pending = np.arange(len(suffixes))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(suffixes)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(suffixes[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffixes = self._preceding.rank(suffixes[~is_sampled])
            steps += 1
        return positions
