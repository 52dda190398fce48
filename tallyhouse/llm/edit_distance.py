"""Vectorized bounded Levenshtein distance, using Hyyrö's banded variant of Myers' bit-vector algorithm."""

from itertools import count

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

MAX_BAND = 15


def _common_run_length(
    code_points: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int
) -> np.ndarray:
    """Count consecutive matching code points from positions ``a`` and ``b``, advancing by ``step``, up to ``limit``."""
    offsets = lengths_to_offsets(limit)
    pair = offsets_to_row_indices(offsets)
    shift = step * concat_ranges(0, limit)
    mismatches = np.append(
        np.flatnonzero(code_points[a[pair] + shift] != code_points[b[pair] + shift]),
        offsets[-1],
    )
    return np.minimum(
        mismatches[np.searchsorted(mismatches, offsets[:-1])] - offsets[:-1], limit
    )


def bounded_edit_distances(
    code_points: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Compute the edit distance between texts ``left[i]`` and ``right[i]`` for each pair.

    Results are exact up to ``max_distance``; more distant pairs get some value greater than ``max_distance``.
    Common prefixes and suffixes are trimmed first. One machine word then holds the deltas between adjacent cells in a
    column of the distance matrix, for diagonals ``-max_distance`` to ``max_distance``, and shifts down one row per
    column. The distance is tracked along the diagonal of the final cell, where it is non-decreasing.
    """
    a = offsets[left]
    b = offsets[right]
    lengths = np.diff(offsets)
    min_len = np.minimum(lengths[left], lengths[right])
    prefix_len = _common_run_length(code_points, a, b, min_len, 1)
    suffix_len = _common_run_length(
        code_points,
        offsets[left + 1] - 1,
        offsets[right + 1] - 1,
        min_len - prefix_len,
        -1,
    )
    a = a + prefix_len
    b = b + prefix_len
    num_columns = lengths[right] - prefix_len - suffix_len
    len_diff = lengths[left] - lengths[right]

    distance = np.abs(len_diff)
    active = np.flatnonzero((num_columns > 0) & (distance <= max_distance))
    band = np.arange(-max_distance, max_distance + 1)
    bit_values = 1 << np.arange(2 * max_distance + 1)
    vert_neg = np.full(len(active), (1 << max_distance) - 1)
    vert_pos = ~vert_neg
    for column in count():
        if not len(active):
            return distance
        window = code_points.take(a[active, None] + column + band, mode="clip")
        matches = (window == code_points[b[active] + column, None]) @ bit_values
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = horiz_neg | ~(diag_zero >> 1 | horiz_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
        distance[active] += ~diag_zero >> max_distance + len_diff[active] & 1

        still_active = (column + 1 < num_columns[active]) & (
            distance[active] <= max_distance
        )
        active = active[still_active]
        vert_pos = vert_pos[still_active]
        vert_neg = vert_neg[still_active]
