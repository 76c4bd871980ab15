"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and candidate verification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.llm.alignment import within_edit_distance
from factorloom.llm.documents import with_text_annotations
from factorloom.llm.words import (
    ALPHANUMERIC,
    HASH_MULTIPLIER,
    TokenizedTexts,
    mix64,
    hash_windows,
)
from factorloom.operators.matrices import to_vectors

MAX_RANKED_CELLS = 1 << 20
BITS_PER_WORD = 12
TOLERANCE = 1e-9


def encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as 32-bit hashes of its lowercased words. ASCII punctuation is treated as a separator."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC)
    return np.split(words.hashes().astype(np.uint32), words.bounds[1:-1])


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate matcher: two texts match if ``1 - word edit distance / longer length >= similarity``.

    Texts that share a sketch are candidates for alignment. Each of the ``sketches`` keeps ``minima``
    occurrence-labelled shingles in text order, so the collision probability is about ``Jaccard ** minima``
    for edited copies and lower for reordered ones. For random edits across a long text, recall with the
    defaults is nearly 100% at a similarity of 0.9, 96% at 0.85 and 78% at exactly 0.8.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    minima: int = 2
    sketches: int = 40

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.minima, self.sketches) < 1
        ):
            raise ValueError(
                "The similarity must lie in (0, 1], and the other settings must be positive."
            )

    def shingles(self, words: np.ndarray, width: int | None = None) -> np.ndarray:
        """Return shingle hashes in text order, with repeats labelled by their occurrence index.

        A text shorter than the shingle width yields a single shingle.
        """
        hashes = hash_windows(
            words, max(min(width or self.shingle_words, len(words)), 1)
        )
        sorted_hashes = np.sort(hashes)
        if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
            occurrences = np.arange(len(hashes)) - np.searchsorted(
                sorted_hashes, sorted_hashes
            )
            hashes[np.argsort(hashes, kind="stable")] ^= mix64(
                mix64(occurrences.view(np.uint64))
            )
        return hashes

    def buckets(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket hash per text and sketch."""
        seeds = mix64(np.arange(1, self.sketches + 1, dtype=np.uint64))[:, None]
        min_shingles = np.zeros((len(texts), self.sketches, self.minima), np.uint64)
        for row, shingles in enumerate(map(self.shingles, texts)):
            k = min(self.minima, len(shingles))
            step = max(MAX_RANKED_CELLS // max(len(shingles), 1), 1)
            for start in range(0, self.sketches if k else 0, step):
                ranks = (shingles ^ seeds[start : start + step]) * HASH_MULTIPLIER
                min_shingles[row, start : start + step, :k] = shingles[
                    _bottom_k_positions(ranks, k)
                ]
        buckets = seeds.T
        for position in range(self.minima):
            buckets = mix64(buckets + min_shingles[:, :, position])
        return buckets.view(np.int64)

    def connect(
        self, texts: Sequence[np.ndarray], components: np.ndarray
    ) -> np.ndarray:
        """Merge the ``components`` of a bounded set of candidates wherever two texts match.

        Uses a graph traversal, so texts already known to be connected are never compared. Each word that
        one text has and the other lacks costs an edit, a lower bound that prunes most pairs before alignment.
        """
        word_bags = [self.shingles(words, 1) for words in texts]
        lengths = np.array(list(map(len, texts)))
        bitsets = _build_bitsets(word_bags)
        n_bits = np.bitwise_count(bitsets).sum(1, dtype=np.int64)
        merged = components.copy()
        unvisited = np.ones(len(texts), bool)
        while unvisited.any():
            root = components[unvisited.argmax()]
            stack = list(np.flatnonzero(components == root))
            unvisited[stack] = False
            while stack and unvisited.any():
                current = stack.pop()
                max_lengths = np.maximum(lengths, lengths[current])
                max_edits = ((1 - self.similarity + TOLERANCE) * max_lengths).astype(
                    np.int64
                )
                candidates = np.flatnonzero(
                    unvisited & (np.abs(lengths - lengths[current]) <= max_edits)
                )
                shared_bits = np.bitwise_count(
                    bitsets[candidates] & bitsets[current]
                ).sum(1, dtype=np.int64)
                candidates = candidates[
                    np.maximum(n_bits[candidates], n_bits[current]) - shared_bits
                    <= max_edits[candidates]
                ]
                candidates = [
                    i
                    for i in candidates
                    if max_lengths[i]
                    - _intersection_size(word_bags[current], word_bags[i])
                    <= max_edits[i]
                ]
                is_match = within_edit_distance(
                    texts[current],
                    [texts[i] for i in candidates],
                    max_edits[candidates],
                )
                for neighbour in compress(candidates, is_match):
                    if unvisited[neighbour]:
                        members = np.flatnonzero(components == components[neighbour])
                        merged[members], unvisited[members] = root, False
                        stack.extend(members)
        return merged

    def likeness(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return each text's Jaccard similarity to the first text, over occurrence-labelled words."""
        word_bags = [self.shingles(words, 1) for words in texts]
        intersection_sizes = np.array(
            [_intersection_size(word_bags[0], bag) for bag in word_bags]
        )
        return intersection_sizes / (
            len(word_bags[0]) + np.array(list(map(len, word_bags))) - intersection_sizes
        )

    @property
    def likeness_gap(self) -> float:
        """Maximum difference between two matching texts' Jaccard similarities to any third text.

        The bound holds because matching texts share at least a ``similarity`` fraction of their words.
        """
        return 1 - self.similarity / (2 - self.similarity) + TOLERANCE

    @property
    def edits_per_word(self) -> float:
        """Maximum edit distance between a text and any match, divided by the text's own word count."""
        return (1 - self.similarity + TOLERANCE) / (self.similarity - TOLERANCE)


def with_sketches(docs: DataFrame, minhash: OrderMinHash = OrderMinHash()) -> DataFrame:
    """Add the columns ``n_words`` and ``buckets`` (one hash per sketch of the text)."""

    def compute_sketches(texts: pa.Array) -> dict:
        codes = encode_words(texts)
        return {
            "n_words": [len(words) for words in codes],
            "buckets": to_vectors(minhash.buckets(codes)),
        }

    return with_text_annotations(
        docs, compute_sketches, "n_words int, buckets array<bigint>"
    )


def _bottom_k_positions(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest ranks in each row. Modifies ``ranks`` in place."""
    positions = np.empty((len(ranks), k), np.int64)
    for min_indices in positions.T:
        min_indices[:] = ranks.argmin(axis=1)
        ranks[np.arange(len(ranks)), min_indices] = ~np.uint64(0)
    return np.sort(positions)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _build_bitsets(word_bags: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each text's words into a bitset. A bit missing from another text's bitset implies a missing word."""
    hashes = np.concatenate(word_bags)
    bits = np.zeros(
        (
            len(word_bags),
            64 * (BITS_PER_WORD * len(hashes) // len(word_bags) // 64 + 1),
        ),
        bool,
    )
    bits[
        np.repeat(np.arange(len(word_bags)), list(map(len, word_bags))),
        hashes % bits.shape[1],
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64)
