"""Binary labelling of a small graph by minimum cut, using Dinic's maximum-flow algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    level_graph = {
        node: [v for v in residual[node] if levels.get(v) == level + 1]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            path_edges = list(zip(path, path[1:], strict=False))
            flow = min(residual[tail][head] for tail, head in path_edges)
            for tail, head in path_edges:
                residual[tail][head] -= flow
                residual[head][tail] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()


def label_by_min_cut(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties in favour of the fewest True labels.

    A node costs the absolute value of its score if the score is positive and it is labelled False, or negative and it
    is labelled True. An edge costs its weight if its endpoints have different labels.
    """
    source = len(unary_scores)
    sink = len(unary_scores) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    for node, score in enumerate(unary_scores):
        tail, head = (source, node) if score > 0 else (node, sink)
        residual[tail][head], residual[head][tail] = abs(score), 0
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]
