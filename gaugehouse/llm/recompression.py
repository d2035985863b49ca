"""Recompression of word sequences, and anchor symbol selection for each sliding window.

Rounds alternate between merging runs of equal symbols and merging left/right pairs (Jeż, "Faster
fully compressed pattern matching by recompression", 2015). A new symbol is identified by a hash of
its parts, which also determines its side in each round. All tasks therefore compute the same hashes
without coordination, and equal passages get equal symbols except near their boundaries.

Each symbol also tracks its *context* (``reach_from`` to ``reach_to``): the range of words it
depends on. Wherever those words recur, so does the symbol. A window's anchor is the long symbol
with the shortest context that lies entirely inside the window. Equal windows therefore always have
equal anchors, and most adjacent windows share one.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

# Odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
# Symbols shorter than 1/7 of a window recur by chance too often to be useful anchors.
_WINDOW_PER_ANCHOR = 7
_INDEX_BITS = 28
_TIE_BITS = 16


class _SymbolSequence(NamedTuple):
    """Parallel arrays of symbol hashes, word offsets (plus the end offset) and context ranges."""

    names: np.ndarray
    bounds: np.ndarray
    reach_from: np.ndarray
    reach_to: np.ndarray


def compute_window_hashes(words: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` words using prefix doubling."""
    hashes, length = words, 1
    while length < window_size:
        shift = min(length, window_size - length)
        hashes = _name(hashes[:-shift], hashes[shift:])
        length = length + shift
    return hashes


def find_anchors(
    words: np.ndarray, window_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor hash and whether the window starts a new anchor occurrence.

    A window with no long symbol, such as one inside a run, falls back to its own window hash.
    """
    window_size = len(words) - len(window_hashes) + 1
    hashes, context_start, context_end = _find_long_symbols(words, window_size)
    window_counts = (window_size + 1 - (context_end - context_start)).astype(np.int64)
    tiebreakers = (hashes >> np.uint64(64 - _TIE_BITS)).astype(np.int64)
    ranks = (window_counts << _TIE_BITS | tiebreakers) << _INDEX_BITS | np.arange(
        len(hashes)
    )
    first = np.maximum(context_end - window_size, 0)
    last = np.minimum(context_start, len(window_hashes) - 1)
    best_ranks = _max_covering_rank(first, last, ranks, len(window_hashes), window_size)

    anchors = window_hashes.copy()
    anchors[best_ranks > 0] = hashes[best_ranks[best_ranks > 0] % 2**_INDEX_BITS]
    return anchors, (best_ranks == 0) | np.r_[True, best_ranks[1:] != best_ranks[:-1]]


def _find_long_symbols(words: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Return hashes and context ranges of all rounds' long symbols whose context fits a window."""
    offsets = np.arange(len(words) + 1, dtype=np.int32)
    symbols = _SymbolSequence(words, offsets, offsets[:-1], offsets[1:])
    candidates = []
    for round_no in count():
        merge = _merge_pairs if round_no % 2 else _merge_runs
        symbols, new_indices = merge(symbols, words, np.uint64(round_no))
        lengths = symbols.bounds[new_indices + 1] - symbols.bounds[new_indices]
        fits_window = symbols.reach_to - symbols.reach_from <= window_size
        new_indices = new_indices[
            fits_window[new_indices] & (lengths * _WINDOW_PER_ANCHOR >= window_size)
        ]
        candidates.append(
            (
                symbols.names[new_indices],
                symbols.reach_from[new_indices],
                symbols.reach_to[new_indices],
            )
        )
        if not fits_window.any():
            return [np.concatenate(column) for column in zip(*candidates, strict=True)]


def _merge_runs(
    symbols: _SymbolSequence, words: np.ndarray, salt: np.uint64
) -> tuple[_SymbolSequence, np.ndarray]:
    """Merge runs of equal symbols, returning the new sequence and the new symbols' indices."""
    hashes, bounds = symbols.names, symbols.bounds
    # One differing word proves that a neighbour is a different symbol. Otherwise the result
    # depends on the neighbour's entire context.
    first_words = words[bounds[:-1]]
    last_words = words[bounds[1:] - 1]
    context = (
        np.minimum(symbols.reach_from, bounds[:-1] - 1),
        np.maximum(symbols.reach_to, bounds[1:] + 1),
    )
    _extend_reach(
        context, symbols, np.flatnonzero(last_words[1:] == last_words[:-1]) + 1, -1
    )
    _extend_reach(
        context, symbols, np.flatnonzero(first_words[1:] == first_words[:-1]), 1
    )

    repeat_indices = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    merged, target_indices = _merge_into_previous(symbols, context, repeat_indices)
    new_indices, repeat_counts = np.unique(target_indices, return_counts=True)
    merged.names[new_indices] = _name(
        merged.names[new_indices] + salt, repeat_counts.astype(np.uint64)
    )
    return merged, new_indices


def _merge_pairs(
    symbols: _SymbolSequence, _: np.ndarray, salt: np.uint64
) -> tuple[_SymbolSequence, np.ndarray]:
    """Merge left/right pairs, returning the new sequence and the new symbols' indices."""
    is_left = _name(symbols.names, salt).view(np.int64) < 0
    context = symbols.reach_from.copy(), symbols.reach_to.copy()
    _extend_reach(context, symbols, np.flatnonzero(is_left[:-1]), 1)
    _extend_reach(context, symbols, np.flatnonzero(~is_left[1:]) + 1, -1)

    right_indices = np.flatnonzero(is_left[:-1] & ~is_left[1:]) + 1
    merged, new_indices = _merge_into_previous(symbols, context, right_indices)
    merged.names[new_indices] = _name(
        merged.names[new_indices] + salt, symbols.names[right_indices]
    )
    return merged, new_indices


def _extend_reach(
    context: tuple, symbols: _SymbolSequence, indices: np.ndarray, direction: int
) -> None:
    """Extend the contexts at ``indices`` in place to include the neighbour's in ``direction``."""
    neighbours = indices + direction
    context[0][indices] = np.minimum(
        context[0][indices], symbols.reach_from[neighbours]
    )
    context[1][indices] = np.maximum(context[1][indices], symbols.reach_to[neighbours])


def _merge_into_previous(
    symbols: _SymbolSequence, context: tuple, indices: np.ndarray
) -> tuple[_SymbolSequence, np.ndarray]:
    """Merge the given symbols into their predecessors; return the sequence and target indices."""
    keep_mask = np.ones(len(symbols.bounds), bool)
    keep_mask[indices] = False
    keep_indices = np.flatnonzero(keep_mask)
    target_indices = indices - np.arange(1, len(indices) + 1)
    context_start = context[0][keep_indices[:-1]]
    context_end = context[1][keep_indices[:-1]]
    np.minimum.at(context_start, target_indices, context[0][indices])
    np.maximum.at(context_end, target_indices, context[1][indices])
    # The first and last symbols lack a neighbour, so they may not recur wherever their words do.
    context_start[0], context_end[-1] = -(2**29), 2**29
    return (
        _SymbolSequence(
            symbols.names[keep_indices[:-1]],
            symbols.bounds[keep_indices],
            context_start,
            context_end,
        ),
        target_indices,
    )


def _max_covering_rank(
    first: np.ndarray, last: np.ndarray, ranks: np.ndarray, size: int, max_length: int
) -> np.ndarray:
    """Return the highest rank of any range covering each of ``size`` positions, or 0 if none.

    Uses a reverse sparse table: each range is covered by two blocks of power-of-two length, and
    each block propagates its maximum to its two halves.
    """
    blocks = np.zeros((max_length.bit_length(), size), np.int64)
    is_nonempty = first <= last
    first = first[is_nonempty]
    last = last[is_nonempty]
    ranks = ranks[is_nonempty]
    levels = np.log2(last - first + 1).astype(np.int64)
    for start in (first, last + 1 - (1 << levels)):
        np.maximum.at(blocks.ravel(), levels * size + start, ranks)
    for level in range(len(blocks) - 1, 0, -1):
        parents = blocks[level]
        children = blocks[level - 1]
        half = 1 << level - 1
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return blocks[0]


def _name(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    mixed = left * _GOLDEN_RATIO_64 + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)
