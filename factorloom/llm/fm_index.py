"""FM-index over one shard of word sequences (Ferragina and Manzini, 2000).

The Burrows-Wheeler transform is stored in a wavelet matrix, a level-wise wavelet tree (Claude and
Navarro, 2012), using a few bits per word. Neither the text nor its suffix array is retained.
Searches within a shard are vectorised, so each step is one array operation.
"""

from __future__ import annotations

import numpy as np

from factorloom.llm.words import lengths_to_offsets


class WaveletTree:
    """Wavelet matrix for the FM-index's LF mapping, which maps a position to its index after a stable sort."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = (symbols >> level & 1).astype(bool)
            bits = np.packbits(
                np.pad(is_one, (0, 64 - len(symbols) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(bits))
            self.levels.append((bits, ones_before, len(symbols) - ones_before[-1]))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position."""
        low_bit_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - 1
        for level, (bits, ones_before, n_zeros) in enumerate(self.levels):
            blocks = positions >> 6
            n_ones = ones_before[blocks] + np.bitwise_count(
                bits[blocks] & low_bit_masks[positions & 63]
            )
            positions = np.where(
                symbols >> level & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class RangeMinimumTree:
    """Segment tree for range minimum queries over ``values``."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self.levels.append(values)

    def any_below(
        self, lows: np.ndarray, highs: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``values[low:high]`` contains a value below its threshold."""
        found = np.zeros(len(lows), bool)
        active = np.arange(len(lows))
        for values in self.levels:
            is_pending = (lows < highs) & ~found[active]
            active = active[is_pending]
            lows = lows[is_pending]
            highs = highs[is_pending]
            if not len(active):
                break
            found[active] = (
                np.minimum(values[lows], values[highs - 1]) < thresholds[active]
            )
            lows, highs = (lows + 1) >> 1, highs >> 1
        return found


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each 0 is a distinct terminator, so short sequences sort quickly."""
    is_terminator = text == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator), text + is_terminator.sum()
    )
    prefix_length, unique_keys = 1, ()
    while len(unique_keys) < len(text):
        unique_keys, ranks = np.unique(
            ranks << 32 | np.roll(ranks, -prefix_length), return_inverse=True
        )
        prefix_length *= 2
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(text))
    return suffix_array


class FMIndex:
    """FM-index over the sequences ``symbols[offsets[i]:offsets[i + 1]]``, each tagged with an owner id.

    Symbols must be positive. Lower owner ids take precedence.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array = build_suffix_array(text)
        self.first_suffix = lengths_to_offsets(np.bincount(text))
        self.preceding = WaveletTree(text[suffix_array - 1])
        self.owners = RangeMinimumTree(
            np.repeat(owners, np.diff(offsets) + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        max_length: int,
    ) -> np.ndarray:
        """Return the longest match length from each query position, among indexed sequences with a lower owner id.

        Lengths are capped at ``max_length``. Each query sequence is matched by backward search. When a
        match cannot be extended, the search restarts from an earlier end position.
        """
        lengths = np.zeros(len(symbols), np.int64)
        starts, ends = offsets[:-1], offsets[1:]
        cursors, intervals = ends - 1, np.zeros((2, len(ends)), np.int64)
        while len(cursors):
            next_symbols = symbols[cursors]
            extending = np.flatnonzero(cursors + 1 < ends)
            narrowed = self.preceding.sorted_position(
                next_symbols[extending], intervals[:, extending]
            )
            intervals = self.first_suffix[np.array([next_symbols, next_symbols + 1])]
            intervals[:, extending] = narrowed
            is_match = self.owners.any_below(*intervals, owners)
            lengths[cursors] = np.maximum(lengths[cursors], (ends - cursors) * is_match)

            ends = np.where(is_match, ends, np.minimum(ends - 1, cursors + max_length))
            cursors = np.where(is_match, cursors, ends) - 1
            is_active = cursors >= starts
            starts, ends, cursors, owners = (
                values[is_active] for values in (starts, ends, cursors, owners)
            )
            intervals = intervals[:, is_active]
        return np.minimum(lengths, max_length)
