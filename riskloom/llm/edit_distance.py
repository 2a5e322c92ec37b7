"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a Spark SQL expression."""

from __future__ import annotations

from riskloom.functions.expressions import literal, struct

# The diagonal band must fit in a long, with room for a carry bit.
MAX_EDITS = 30


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once, even if ``body`` uses it repeatedly or in a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def common_prefix_length(left: str, right: str) -> str:
    """Return SQL for the common prefix length of two strings in code points, using binary search."""
    prefix_matches = f"n + step <= shortest AND substr({left}, n + 1, step) = substr({right}, n + 1, step)"
    steps = literal([2**power for power in range(30, -1, -1)])
    binary_search = (
        f"aggregate({steps}, 0, (n, step) -> IF({prefix_matches}, n + step, n))"
    )
    return _let("shortest", f"least(length({left}), length({right}))", binary_search)


def _strip_prefix_and_reverse(pair: str) -> str:
    """Return SQL that strips the common prefix from a pair of strings and reverses each remainder."""
    prefix_length = common_prefix_length("texts[0]", "texts[1]")
    return _let(
        "texts",
        pair,
        _let(
            "common",
            prefix_length,
            "transform(texts, text -> reverse(substr(text, common + 1)))",
        ),
    )


def banded_levenshtein(left: str, right: str, max_edits: int) -> str:
    """Return SQL for the Levenshtein distance between two strings in code points, capped at ``max_edits + 1``.

    The common prefix and suffix are stripped first. Each column of the dynamic programming matrix then takes a few
    operations on one machine word, whose bits represent the diagonals within ``max_edits`` of the main diagonal.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    band_mask = 2 ** (2 * max_edits + 1) - 1
    upper_band_mask = 2**max_edits - 1
    match_mask = " | ".join(
        f"IF(get(letters[0], at + {bit - max_edits}) <=> letter, {2**bit}L, 0L)"
        for bit in range(2 * max_edits + 1)
    )
    # "rises" and "falls" are the +1 and -1 vertical delta bit vectors (VP and VN); "level" marks cells equal to
    # their diagonal predecessor (D0). The distance accumulates along the diagonal that ends in the last cell.
    diagonal_zero = f"((((equal & state.rises) + state.rises) ^ state.rises) | equal | state.falls) & {band_mask}L"
    horizontal_pos = "(state.falls | ~(level | state.rises))"
    horizontal_neg = "(level & state.rises)"
    initial_state = struct(
        {
            "rises": f"{band_mask - upper_band_mask}L",
            "falls": f"{upper_band_mask}L",
            "edits": "bigint(abs(gap))",
        }
    )
    next_state = {
        "rises": f"({horizontal_neg} | ~(shiftright(level, 1) | {horizontal_pos})) & {band_mask}L",
        "falls": f"shiftright(level, 1) & {horizontal_pos}",
        "edits": f"state.edits + 1 - (shiftright(level, {max_edits} + gap) & 1)",
    }
    column_masks = f"transform(letters[1], (letter, at) -> {match_mask})"
    distance = f"aggregate({column_masks}, {initial_state}, (state, equal) -> {_let('level', diagonal_zero, struct(next_state))}).edits"

    trimmed_pair = _strip_prefix_and_reverse(
        _strip_prefix_and_reverse(f"array({left}, {right})")
    )
    char_arrays = (
        f"transform({trimmed_pair}, core -> IF(core = '', array(), split(core, '')))"
    )
    capped_distance = f"IF(abs(gap) > {max_edits}, {max_edits + 1}, least({_let('letters', char_arrays, distance)}, {max_edits + 1}))"
    return _let("gap", f"length({left}) - length({right})", capped_distance)
