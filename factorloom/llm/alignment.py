"""Banded alignment of one word sequence against many candidates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from factorloom.llm.words import concat_ranges, lengths_to_offsets

MATCH_STEP_SIZE = 16


def within_edit_distance(
    query: np.ndarray, candidates: Sequence[np.ndarray], max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each candidate's Levenshtein distance from ``query`` is at most its entry in ``max_edits``.

    Symbols must be non-negative. For each edit count, only the furthest-reaching cell of each diagonal
    is stored (Ukkonen, 1985), and only for the band of diagonals that can still reach the final cell.
    Near-duplicates therefore take close to linear time. The computation is vectorised across all pairs.
    """
    lengths = np.array(list(map(len, candidates)), np.int64)
    is_within = np.zeros(len(candidates), bool)
    target_diagonals = lengths - len(query)
    lookahead = np.arange(MATCH_STEP_SIZE)
    n_edits = 0
    active = np.flatnonzero(np.abs(target_diagonals) <= max_edits)
    if not len(active):
        return is_within
    padded_query = np.append(query, np.full(MATCH_STEP_SIZE, -1))
    padded_candidates = np.concatenate(
        [part for seq in candidates for part in (seq, np.full(MATCH_STEP_SIZE, -2))]
    )
    starts = lengths_to_offsets(lengths + MATCH_STEP_SIZE)
    cell_offsets = lengths_to_offsets(2 * max_edits + 3)
    furthest = np.full(cell_offsets[-1], -1)
    centres = cell_offsets[:-1] + max_edits + 1
    while len(active):
        target = target_diagonals[active]
        edits_left = max_edits[active] - n_edits
        band_starts = np.maximum(target - edits_left, -min(n_edits, len(query)))
        band_widths = (
            np.minimum(target + edits_left, np.minimum(n_edits, lengths[active]))
            - band_starts
            + 1
        )
        diagonals = concat_ranges(band_starts, band_widths)
        pairs = active.repeat(band_widths)
        cells = centres[pairs] + diagonals
        shifts = starts[pairs] + diagonals
        rows = np.maximum(
            np.maximum(furthest[cells], furthest[cells + 1]) + 1, furthest[cells - 1]
        )
        rows = np.minimum(rows, np.minimum(len(query), lengths[pairs] - diagonals))
        extending = np.flatnonzero(
            padded_query[rows] == padded_candidates[rows + shifts]
        )
        while len(extending):
            positions = rows[extending, None] + lookahead
            is_match = np.logical_and.accumulate(
                padded_query[positions]
                == padded_candidates[positions + shifts[extending, None]],
                1,
            )
            rows[extending] += is_match.sum(1)
            extending = extending[is_match[:, -1]]
        furthest[cells] = rows
        is_within[active] = furthest[centres[active] + target] == len(query)
        active = active[~is_within[active] & (edits_left > 0)]
        n_edits = n_edits + 1
    return is_within
