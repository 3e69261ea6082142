"""Brute-force reference implementations in plain Python, used to test the distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import combinations

AdjacencyMap = dict[object, set]


def itemsets(baskets: Iterable[set], min_support: float) -> dict[tuple, int]:
    """Return the support count of every sorted itemset that occurs in at least ``min_support`` baskets."""
    frequent, stack = {}, [((), list(baskets))]
    while stack:
        prefix, prefix_baskets = stack.pop()
        for item, support in Counter(
            x
            for basket in prefix_baskets
            for x in basket
            if not prefix or x > prefix[-1]
        ).items():
            if support >= min_support:
                frequent[(*prefix, item)] = support
                stack.append(
                    (
                        (*prefix, item),
                        [basket for basket in prefix_baskets if item in basket],
                    )
                )
    return frequent


def group_by_key(pairs: Iterable[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def build_adjacency(edges: Iterable[tuple]) -> AdjacencyMap:
    """Build an undirected adjacency map, dropping self-loops but keeping their vertices."""
    adjacency = group_by_key(arc for a, b in edges for arc in ((a, b), (b, a)))
    return {vertex: neighbors - {vertex} for vertex, neighbors in adjacency.items()}


def list_edges(graph: AdjacencyMap) -> list[tuple]:
    return [(a, b) for a in graph for b in graph[a] if a < b]


def search(graph: AdjacencyMap, root: object) -> tuple[dict, dict]:
    """Return the distance and the number of shortest paths to each reachable vertex, in BFS order."""
    dist = {root: 0}
    n_paths = Counter({root: 1})
    queue = [root]
    for vertex in queue:
        for neighbor in graph[vertex]:
            if neighbor not in dist:
                dist[neighbor] = dist[vertex] + 1
                queue.append(neighbor)
            if dist[neighbor] > dist[vertex]:
                n_paths[neighbor] += n_paths[vertex]
    return dist, n_paths


def components(
    graph: AdjacencyMap, vertices: Iterable | None = None
) -> list[frozenset]:
    result, visited = [], set()
    for vertex in graph if vertices is None else vertices:
        if vertex not in visited:
            result.append(frozenset(search(graph, vertex)[0]))
            visited |= result[-1]
    return result


def credits(graph: AdjacencyMap, root: object) -> dict[tuple, float]:
    """Return the betweenness credit of each ``(parent, child)`` edge in the shortest-path DAG from ``root``."""
    (dist, n_paths), vertex_credits, edge_credits = (
        search(graph, root),
        defaultdict(lambda: 1.0),
        {},
    )
    for child in reversed(dist):
        for parent in graph[child]:
            if dist[parent] < dist[child]:
                edge_credits[parent, child] = (
                    vertex_credits[child] * n_paths[parent] / n_paths[child]
                )
                vertex_credits[parent] += edge_credits[parent, child]
    return edge_credits


def betweenness(
    graph: AdjacencyMap, vertices: Iterable | None = None
) -> dict[tuple, float]:
    scores = defaultdict(float)
    for root in graph if vertices is None else vertices:
        for (a, b), credit in credits(graph, root).items():
            scores[min(a, b), max(a, b)] += credit / 2
    return dict(scores)


def edge_betweenness(graph: AdjacencyMap) -> dict[tuple, Fraction]:
    """Compute exact edge betweenness by summing each vertex pair's fraction of shortest paths through the edge."""
    bfs_results = {vertex: search(graph, vertex) for vertex in graph}
    scores = defaultdict(Fraction)
    for s, t in combinations(graph, 2):
        (dist_s, paths_s), (dist_t, paths_t) = bfs_results[s], bfs_results[t]
        for a in dist_s if t in dist_s else ():
            for b in graph[a]:
                if dist_s[a] + 1 + dist_t[b] == dist_s[t]:
                    scores[min(a, b), max(a, b)] += Fraction(
                        paths_s[a] * paths_t[b], paths_s[t]
                    )
    return dict(scores)


def modularity_contribution(
    graph: AdjacencyMap, community: frozenset | set, m: int
) -> Fraction:
    internal_degree = sum(len(graph[v] & community) for v in community)
    volume = sum(len(graph[v]) for v in community)
    return Fraction(internal_degree, 2 * m) - Fraction(volume, 2 * m) ** 2


def modularity(graph: AdjacencyMap, communities: Iterable) -> Fraction:
    m = len(list_edges(graph))
    return sum(
        modularity_contribution(graph, community, m) for community in communities
    )


def girvan_newman_partitions(
    graph: AdjacencyMap,
) -> Iterator[tuple[list[frozenset], int, Fraction]]:
    """Yield each distinct partition of a global Girvan-Newman run, with its remaining edge count and modularity."""
    residual = {vertex: set(neighbors) for vertex, neighbors in graph.items()}
    m = len(list_edges(graph))
    if not m:
        return
    scores, max_scores, contributions = {}, {}, {}

    def add_component(component: frozenset) -> Fraction:
        scores[component] = {
            edge: float(f"{value:.9e}")
            for edge, value in betweenness(residual, component).items()
        }
        max_scores[component], contributions[component] = max(
            scores[component].values(), default=0
        ), modularity_contribution(graph, component, m)
        return contributions[component]

    total_modularity = sum(map(add_component, components(residual)))
    n_remaining_edges = m
    prev_n_components = 0
    while n_remaining_edges:
        if len(max_scores) != prev_n_components:
            prev_n_components = len(max_scores)
            yield list(max_scores), n_remaining_edges, total_modularity
        global_max = max(max_scores.values())
        for component in [
            component
            for component, max_score in max_scores.items()
            if max_score == global_max
        ]:
            for (a, b), score in scores.pop(component).items():
                if score == global_max:
                    residual[a].remove(b)
                    residual[b].remove(a)
                    n_remaining_edges -= 1
            del max_scores[component]
            total_modularity -= contributions.pop(component)
            total_modularity += sum(map(add_component, components(residual, component)))


def find_best_partition(graph: AdjacencyMap) -> tuple[list[frozenset], float | None]:
    communities, _, score = max(
        girvan_newman_partitions(graph),
        key=lambda state: state[2],
        default=([], 0, None),
    )
    return communities, None if score is None else float(score)


def most_common(values: Iterable) -> object:
    """Return the most frequent value (the smallest on ties), or None for empty input."""
    return min(
        Counter(values).items(), key=lambda pair: (-pair[1], pair[0]), default=(None,)
    )[0]


def propagate_labels(graph: AdjacencyMap, rounds: int = 5) -> dict:
    labels = {vertex: vertex for vertex in graph}
    for _ in range(rounds):
        labels = {
            v: most_common(labels[neighbor] for neighbor in graph[v] or [v])
            for v in graph
        }
    return labels


def label_propagation_communities(graph: AdjacencyMap, rounds: int = 5) -> list[set]:
    return list(
        group_by_key(
            (label, vertex) for vertex, label in propagate_labels(graph, rounds).items()
        ).values()
    )


def bridges(graph: AdjacencyMap) -> list[tuple]:
    """Return ``(src, dst, src_side, dst_side, betweenness)`` for each bridge, found by removing each edge in turn."""
    rows = []
    component_size = {
        vertex: len(component)
        for component in components(graph)
        for vertex in component
    }
    for a, b in list_edges(graph):
        visited, frontiers = [{a}, {b}], [graph[a] - {b}, graph[b] - {a}]
        while all(frontiers) and not visited[0] & visited[1]:
            i = len(visited[0]) + len(frontiers[0]) > len(visited[1]) + len(
                frontiers[1]
            )
            visited[i] |= frontiers[i]
            frontiers[i] = {
                neighbor for vertex in frontiers[i] for neighbor in graph[vertex]
            } - visited[i]
        if not visited[0] & visited[1]:
            src_size = (
                component_size[a] - len(visited[1]) if frontiers[0] else len(visited[0])
            )
            rows.append(
                (
                    a,
                    b,
                    src_size,
                    component_size[a] - src_size,
                    src_size * (component_size[a] - src_size),
                )
            )
    return rows


def centrality(graph: AdjacencyMap) -> list[tuple]:
    """Return ``(vertex, n_reachable, betweenness, closeness, eccentricity)`` for each vertex."""
    vertex_betweenness = defaultdict(float)
    for root in graph:
        for (parent, _), credit in credits(graph, root).items():
            vertex_betweenness[parent] += credit / 2 * (parent != root)
    rows = []
    for vertex in graph:
        distances = search(graph, vertex)[0].values()
        n = len(distances) - 1
        rows.append(
            (
                vertex,
                n,
                vertex_betweenness[vertex],
                n / sum(distances) if n else None,
                max(distances),
            )
        )
    return rows
