"""Minimum-cost flow on small graphs."""

from __future__ import annotations


def min_cost_flow(edges: list[tuple[int, int, int, int]], source: int, sink: int) -> list[int]:
    """Flow on each (from, to, capacity, cost) edge of a cheapest maximum flow.

    Successive shortest paths: each round sends as much as fits along the
    cheapest path of the residual graph. Capacities and costs are integers,
    costs are not negative.
    """
    to, left, cost = [], [], []
    around: dict[int, list[int]] = {source: [], sink: []}
    for a, b, capacity, price in edges:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            around.setdefault(x, []).append(len(to))
            to.append(y)
            left.append(c)
            cost.append(p)
    while True:
        best, via, queue = {source: 0}, {}, [source]
        while queue:
            later = []
            for x in queue:
                for e in around[x]:
                    if left[e] and best[x] + cost[e] < best.get(to[e], float("inf")):
                        best[to[e]], via[to[e]] = best[x] + cost[e], e
                        later.append(to[e])
            queue = list(dict.fromkeys(later))
        if sink not in best:
            return [edges[k][2] - left[2 * k] for k in range(len(edges))]
        path, x = [], sink
        while x != source:
            path.append(via[x])
            x = to[via[x] ^ 1]
        sent = min(left[e] for e in path)
        for e in path:
            left[e] -= sent
            left[e ^ 1] += sent
