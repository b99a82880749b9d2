"""Exact binary labelling of a small graph by minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def find_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source-side nodes of a minimum cut, choosing the fewest nodes on ties.

    A positive terminal capacity is the capacity from the source to that node, and a negative one
    is the capacity from the node to the sink. Edges are undirected `(u, v, capacity)` tuples.

    Flow is pushed along shortest augmenting paths. Nodes with no remaining augmenting path are
    assigned to the source side and excluded from later searches.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((predecessors[node], node))
                    node = predecessors[node]
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            on_source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            target = path[0][1]
            flow = min(
                excess[start], -excess[target], *(residual[u][v] for u, v in path)
            )
            excess[start] -= flow
            excess[target] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side
