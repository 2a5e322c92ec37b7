"""A bit-sliced position index that finds words within edit distance 1 of a query, 64 words per operation.

For every position and letter, a bitset marks the words with that letter at that position. Scanning a query from left
to right updates four bitsets at once (after Wu and Manber, 1992, but parallel over words rather than positions): exact
prefix matches, and matches with one substitution, insertion or deletion. Insertions look up the query's letter at the
next position, and deletions at the previous one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def build_bitsets(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Build one bitset for each of ``n_codes`` values, marking the positions where it occurs in ``codes``."""
    positions = np.arange(len(codes), dtype=np.uint64)
    bitsets = np.zeros((n_codes, -(-len(codes) // 64)), np.uint64)
    np.bitwise_or.at(bitsets, (codes, positions >> 6), np.uint64(1) << (positions & 63))
    return bitsets


def lowest_set_bits(bitsets: np.ndarray) -> np.ndarray:
    """Return the index of the lowest set bit in each bitset. The bitsets must be non-empty."""
    lane = (bitsets != 0).argmax(axis=1)
    bits = bitsets[np.arange(len(bitsets)), lane]
    return 64 * lane + np.bitwise_count((bits - 1) & ~bits)


class Matches(NamedTuple):
    """Per-query bitsets of the words that share its first ``width`` letters and the words at edit distance 1."""

    same_start: np.ndarray
    one_edit: np.ndarray


class PositionIndex:
    """An index over short words (``width`` letters) and long words (``width + 1`` letters).

    ``letters`` has one row per word and ``width + 1`` columns; the last column is ignored for short words.
    """

    def __init__(self, letters: np.ndarray, is_long: np.ndarray):
        alphabet, codes = np.unique(letters, return_inverse=True)
        self._codes = codes.reshape(letters.shape)
        self._is_long = is_long
        self._having = [
            build_bitsets(column, len(alphabet)) for column in self._codes.T
        ]
        self._short, self._long = build_bitsets(is_long.astype(int), 2)

    def search(self, queries: slice, candidates: np.ndarray) -> Matches:
        """Match a slice of the indexed words against one candidate bitset each. Two long words never match."""
        *columns, last = self._codes[queries].T
        exact, substituted, inserted, deleted = candidates, *np.zeros(
            (3, *candidates.shape), np.uint64
        )
        for position, letter in enumerate(columns):
            has_letter = self._having[position][letter]
            substituted = substituted & has_letter | exact & ~has_letter
            inserted = (inserted | exact) & self._having[position + 1][letter]
            deleted = deleted & self._having[position - 1][letter] | exact
            exact = exact & has_letter
        short_query_matches = (
            substituted & self._short | (inserted | exact) & self._long
        )
        long_query_matches = (deleted & self._having[-2][last] | exact) & self._short
        return Matches(
            exact,
            np.where(
                self._is_long[queries, None], long_query_matches, short_query_matches
            ),
        )
