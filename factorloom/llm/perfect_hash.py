"""Minimal perfect hashing of byte strings (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from factorloom.llm.words import lengths_to_offsets, mix64, hash_strings

BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys to the indices 0 to n - 1 without storing the keys.

    Level ``i`` occupies bits ``bounds[i]:bounds[i + 1]``. Each key sets the bit it hashes to in the first
    level where it has no collision. Its index is that bit's rank, i.e. the number of set bits before it.
    """

    bounds: np.ndarray
    bits: np.ndarray
    set_before: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array) -> PerfectHash:
        hashes, levels = hash_strings(keys), []
        if not 0 < len(np.unique(hashes)) == len(keys):
            raise ValueError("A perfect hash needs at least one key, and no key twice.")
        while len(hashes):
            size = 64 * (BITS_PER_KEY * len(hashes) // 64 + 1)
            positions = _bit_positions(hashes, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            hashes = hashes[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(
            lengths_to_offsets(list(map(len, levels))),
            bits,
            lengths_to_offsets(np.bitwise_count(bits)),
        )

    def numbers(self, keys: pa.Array) -> np.ndarray:
        """Return each key's index. Unknown keys get an arbitrary index, so callers must check the key stored there."""
        hashes = hash_strings(keys)
        pending = np.arange(len(keys))
        indices = np.zeros(len(keys), np.int64)
        for level, size in enumerate(np.diff(self.bounds).tolist()):
            word_index, bit_offset = np.divmod(
                self.bounds[level] + _bit_positions(hashes[pending], level, size), 64
            )
            mask = np.uint64(1) << bit_offset.astype(np.uint64)
            is_set = self.bits[word_index] & mask > 0
            indices[pending[is_set]] = (
                self.set_before[word_index]
                + np.bitwise_count(self.bits[word_index] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return indices


def _bit_positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(hashes + np.uint64(level))) % size).astype(np.int64)
