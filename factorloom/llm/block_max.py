"""Exact nearest-neighbour search by cosine similarity using a block-max inverted index (Ding and Suel, 2011).

Examples are partitioned into blocks, each storing its own posting lists and the maximum weight per term.
These maxima give an upper bound on a query's similarity to any example in the block, so a query skips
blocks that cannot contain a neighbour. Weights are quantised to integer multiples of 2**-26, which makes
dot products exact in double precision and results independent of summation order and query batching.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from factorloom.llm.words import concat_ranges, lengths_to_offsets, runs

WEIGHT_SCALE = 2**26
# Terms shared by more than this fraction of all query-example pairs are scored by dense matrix multiplication.
DENSE_FRACTION = 0.004


class SparseVectors(NamedTuple):
    """CSR vectors: row ``i`` has ``terms[bounds[i]:bounds[i + 1]]``, with ``weights`` scaled by ``WEIGHT_SCALE``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> SparseVectors:
        lengths = np.diff(self.bounds)[rows]
        entries = concat_ranges(self.bounds[rows], lengths)
        return SparseVectors(
            lengths_to_offsets(lengths), self.terms[entries], self.weights[entries]
        )


class PostingBlock(NamedTuple):
    """Inverted index over ``size`` consecutive examples, starting at example index ``first``.

    ``terms`` is sorted, and the posting list of ``terms[i]`` spans ``bounds[i]:bounds[i + 1]``.
    """

    first: int
    size: int
    terms: np.ndarray
    maxima: np.ndarray
    bounds: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, first_example: int, vectors: SparseVectors) -> PostingBlock:
        """Build a block from ``vectors``, which must have fewer than 2**15 rows."""
        order = np.argsort(vectors.terms, kind="stable")
        size = len(vectors.bounds) - 1
        terms = vectors.terms[order]
        weights = vectors.weights[order]
        starts, _ = runs(terms)
        offsets = np.append(starts, len(order)).astype(np.int32)
        examples = vectors.rows()[order]
        max_weights = np.maximum.reduceat(weights, starts)
        return cls(
            first_example,
            size,
            terms[starts],
            max_weights,
            offsets,
            examples.astype(np.int16),
            weights,
        )

    def slots(self, term_lookup: np.ndarray, n_terms: int) -> np.ndarray:
        """Return the index in this block, or -1 if absent, of each term that ``term_lookup`` maps below ``n_terms``."""
        slots = np.full(n_terms + 1, -1, np.int32)
        slots[term_lookup.take(self.terms, mode="clip")] = np.arange(len(self.terms))
        return slots[:-1]

    def upper_bounds(self, queries: SparseVectors, slots: np.ndarray) -> np.ndarray:
        max_weights = (
            np.append(self.maxima, np.int64(0)).take(slots).take(queries.terms)
        )
        return np.diff(
            lengths_to_offsets(max_weights * queries.weights)[queries.bounds]
        )

    def products(self, queries: SparseVectors, slots: np.ndarray) -> np.ndarray:
        """Return the dot product of every query with every example."""
        slots = slots.take(queries.terms)
        rows = queries.rows()
        n_queries = len(queries.bounds) - 1
        lengths = np.diff(self.bounds)
        n_pairs = np.bincount(slots + 1, minlength=len(lengths) + 1)[1:] * lengths
        dense = np.flatnonzero(n_pairs > DENSE_FRACTION * n_queries * self.size)
        columns = np.full(len(lengths) + 1, -1)
        columns[dense] = np.arange(len(dense))
        columns = columns.take(slots)

        query_matrix = np.zeros((n_queries, len(dense)))
        example_matrix = np.zeros((len(dense), self.size))
        entries = np.flatnonzero(columns >= 0)
        query_matrix[rows[entries], columns[entries]] = queries.weights[entries]
        postings = concat_ranges(self.bounds[dense], lengths[dense])
        example_matrix[
            np.arange(len(dense)).repeat(lengths[dense]), self.examples[postings]
        ] = self.weights[postings]
        scores = query_matrix @ example_matrix
        entries = np.flatnonzero((columns < 0) & (slots >= 0))
        self._add_postings(
            scores,
            rows[entries],
            slots[entries],
            queries.weights[entries].astype(float),
        )
        return scores

    def _add_postings(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        query_weights: np.ndarray,
    ) -> None:
        """Add each term's posting weights, scaled by its query weight, to the matching row of ``scores`` in place.

        Posting lists of equal length are batched as the rows of one matrix.
        """
        starts = self.bounds.take(slots)
        lengths = (self.bounds.take(slots + 1) - starts).astype(self.examples.dtype)
        order = lengths.argsort(kind="stable")
        starts, lengths, offsets, query_weights = (
            values.take(order)
            for values in (starts, lengths, rows * self.size, query_weights)
        )
        max_length = int(lengths.max(initial=1))
        examples, weights = (
            sliding_window_view(np.pad(values, (0, max_length)), max_length)
            for values in (self.examples, self.weights)
        )
        for group in map(slice, *runs(lengths)):
            postings = starts[group], slice(lengths[group.start])
            cells = examples[postings] + offsets[group, None]
            increments = weights[postings] * query_weights[group, None]
            np.add.at(scores.ravel(), cells.ravel(), increments.ravel())


def find_nearest_neighbours(
    blocks: Sequence[PostingBlock], queries: SparseVectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each query's top ``k`` examples, breaking ties by lowest index.

    Only examples that share a term with the query qualify. Results are padded with index -1 and similarity 0.
    Each query first scores the block with the highest upper bound, then those whose bound reaches its k-th best score.
    """
    n_queries = len(queries.bounds) - 1
    top_ids = np.full((n_queries, k), -1)
    top_scores = np.zeros((n_queries, k))
    if not blocks:
        return top_ids, top_scores
    terms, term_indices = np.unique(queries.terms, return_inverse=True)
    term_lookup = np.full(terms.max(initial=0) + 2, len(terms), np.int32)
    term_lookup[terms] = np.arange(len(terms))
    queries, block_slots = queries._replace(terms=term_indices), [
        block.slots(term_lookup, len(terms)) for block in blocks
    ]

    upper_bounds = np.array(
        [
            block.upper_bounds(queries, slots)
            for block, slots in zip(blocks, block_slots)
        ]
    )
    is_best_block = np.arange(len(blocks))[:, None] == upper_bounds.argmax(axis=0)
    for pass_mask in (is_best_block, ~is_best_block):
        for block, slots, upper_bound, is_pending in zip(
            blocks, block_slots, upper_bounds, pass_mask
        ):
            rows = np.flatnonzero(
                is_pending & (upper_bound > 0) & (upper_bound >= top_scores[:, -1])
            )
            if len(rows):
                scores = block.products(queries.take(rows), slots)
                top_ids[rows], top_scores[rows] = _merge_top_k(
                    top_ids[rows], top_scores[rows], block.first, scores
                )
    return top_ids, np.minimum(top_scores / WEIGHT_SCALE**2, 1.0)


def _merge_top_k(
    top_ids: np.ndarray, top_scores: np.ndarray, first_example: int, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's ``scores`` into each query's running top k.

    Complex numbers sort lexicographically, so one sort per query orders by descending score, then by example index.
    """
    (n_queries, k), cutoff = top_scores.shape, top_scores[:, -1].copy()
    if scores.shape[1] > k:
        cutoff[cutoff == 0] = [
            np.partition(scores[row], -k)[-k] for row in np.flatnonzero(cutoff == 0)
        ]
    rows, columns = np.divmod(
        np.flatnonzero(scores >= np.maximum(cutoff, 1)[:, None]), scores.shape[1]
    )
    positions = k + np.arange(len(rows)) - rows.searchsorted(rows)
    ranked = np.ones((n_queries, positions.max(initial=k) + 1), complex)
    ranked[:, :k], ranked[rows, positions] = (
        1j * top_ids - top_scores,
        1j * (first_example + columns) - scores[rows, columns],
    )
    ranked.sort(kind="stable")
    return ranked.imag[:, :k], np.abs(ranked.real[:, :k])
