"""Myers' (1999) bit-parallel edit distance between a pattern and its best match within a text."""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


def _myers_step(match_mask, v_pos, v_neg):
    """Advance by one text symbol. Accepts Python integers or arrays of machine words.

    ``v_pos`` and ``v_neg`` are bit vectors of the +1 and -1 vertical deltas in the current column
    of the dynamic programming matrix. Returns the vertical deltas of the next column, followed by
    the +1 and -1 horizontal deltas between the two columns.
    """
    x_v = match_mask | v_neg
    x_h = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
    h_pos, h_neg = v_neg | ~(x_h | v_pos), v_pos & x_h
    return (h_neg << 1) | ~(x_v | (h_pos << 1)), (h_pos << 1) & x_v, h_pos, h_neg


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    if pattern in text:
        return 0
    symbol_masks = [0] * 256
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(
            symbol_masks[symbol], v_pos & full_mask, v_neg
        )
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def substring_edit_distances(
    symbol_masks: np.ndarray,
    pattern_ids: np.ndarray,
    lengths: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute :func:`substring_edit_distance` for a batch of patterns of at most 64 symbols each.

    ``symbol_masks[p, s]`` is a bitmask of the positions of symbol ``s`` in pattern ``p``. Query
    ``i`` searches for pattern ``pattern_ids[i]``, of length ``lengths[i]``, in the window of
    ``width`` symbols starting at ``text[starts[i]]``.
    """
    last_bit = (lengths - 1).astype(np.uint64)
    one = np.uint64(1)
    row_offsets = pattern_ids * symbol_masks.shape[1]
    flat_masks = symbol_masks.ravel()
    v_neg = np.zeros(len(pattern_ids), np.uint64)
    v_pos = ~v_neg
    distances = last_bit + one
    min_distances = last_bit + one
    for step in range(width):
        match_masks = flat_masks[row_offsets + text.take(starts + step, mode="clip")]
        v_pos, v_neg, h_pos, h_neg = _myers_step(match_masks, v_pos, v_neg)
        distances += (h_pos >> last_bit & one) - (h_neg >> last_bit & one)
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances.astype(np.int64)
