"""SQL expressions that assign numeric values to labelled or numbered bins."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.functions.expressions import flag, literal, total


def _bin_case_expr(
    expr: str, operator: str, edges: Sequence, labels: Sequence, missing: object
) -> str:
    when_clauses = " ".join(
        f"WHEN ({expr}) {operator} {literal(edge)} THEN {literal(label)}"
        for edge, label in zip(edges, labels[:-1], strict=True)
    )
    return f"CASE WHEN ({expr}) IS NULL THEN {literal(missing)} {when_clauses} ELSE {literal(labels[-1])} END"


def bin_right_closed(
    expr: str, edges: Sequence[float], labels: Sequence, missing: object = None
) -> str:
    """Label values using right-closed bins. The first and last bins are unbounded."""
    return _bin_case_expr(expr, "<=", edges, labels, missing)


def bin_left_closed(
    expr: str, edges: Sequence[float], labels: Sequence, missing: object = None
) -> str:
    """Label values using left-closed bins. The first and last bins are unbounded."""
    return _bin_case_expr(expr, "<", edges, labels, missing)


def count_edges_below(expr: str, edges: str, max_edges: int) -> str:
    """Count the edges strictly below the value, in an array of at most ``max_edges`` elements."""
    return total(
        [flag(f"get({edges}, {index}) < {expr}") for index in range(max_edges)]
    )


def rank_bin(rank: str, row_count: str, num_bins: int) -> str:
    """Map a rank in ``[1, row_count]`` to a 1-based equal-frequency bin, using rank quantiles as edges."""
    bin_index = f"({num_bins} * ({rank} - 1) + {row_count} - 2) div greatest({row_count} - 1, 1)"
    return f"int(greatest(1, {bin_index}))"
