"""Brute-force reference implementations in plain Python, used to verify the Spark operators."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def shared_features(entries, min_common):
    """Return ``{(a, b): sorted shared features}`` from ``(owner, feature)`` rows."""
    features_by_owner = defaultdict(set)
    for owner, feature, *_ in entries:
        features_by_owner[owner].add(feature)
    shared = {
        (a, b): sorted(features_by_owner[a] & features_by_owner[b])
        for a, b in combinations(sorted(features_by_owner), 2)
    }
    return {
        pair: features
        for pair, features in shared.items()
        if len(features) >= min_common
    }


def itemset_supports(baskets, min_support):
    counts = Counter(
        items
        for basket in baskets
        for size in range(len(basket))
        for items in combinations(sorted(basket), size + 1)
    )
    return {items: count for items, count in counts.items() if count >= min_support}


def centroid(points):
    return [math.fsum(axis) / len(points) for axis in zip(*points)]


def linkage(points, k=1, initial_clusters=None):
    """Merge ``{id: vector}`` into ``k`` clusters; return merges ``(a, b, distance, size)`` and ``{cluster: ids}``."""
    clusters = {
        min(ids): list(ids) for ids in initial_clusters or [[point] for point in points]
    }
    merges = []
    while len(clusters) > k:
        centroids = {
            cluster_id: centroid([points[member] for member in ids])
            for cluster_id, ids in clusters.items()
        }
        pairs = combinations(sorted(clusters), 2)
        distance, a, b = min(
            (round(math.dist(centroids[a], centroids[b]), 9), a, b) for a, b in pairs
        )
        clusters[a] += clusters.pop(b)
        merges.append((a, b, distance, len(clusters[a])))
    return merges, clusters


def adjacency(edges):
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return neighbors


def depths(neighbors, root):
    """Return ``{vertex: distance from root}`` in BFS order."""
    depth, queue = {root: 0}, [root]
    for vertex in queue:
        for neighbor in neighbors.get(vertex, ()):
            if neighbor not in depth:
                depth[neighbor] = depth[vertex] + 1
                queue.append(neighbor)
    return depth


def parents(neighbors, depth):
    return {
        vertex: [
            neighbor
            for neighbor in neighbors[vertex]
            if depth[neighbor] < depth[vertex]
        ]
        for vertex in depth
    }


def components(edges, vertices=()):
    """Return ``{vertex: smallest vertex ID in its connected component}``."""
    neighbors, labels = adjacency(edges), {}
    for vertex in sorted({*neighbors, *vertices}):
        if vertex not in labels:
            labels.update(dict.fromkeys(depths(neighbors, vertex), vertex))
    return labels


def bfs_from_hubs(edges):
    """Return ``(root, parent, child, depth, n_parents)`` for a BFS from each component's highest-degree vertex."""
    neighbors = adjacency(edges)
    component = components(edges)
    rows = []
    for component_id in set(component.values()):
        root = min(
            (vertex for vertex in component if component[vertex] == component_id),
            key=lambda v: (-len(neighbors[v]), v),
        )
        depth = depths(neighbors, root)
        for child, parent_ids in parents(neighbors, depth).items():
            rows += [
                (root, parent, child, depth[child], len(parent_ids))
                for parent in parent_ids
            ]
    return rows


def distance_profile(edges):
    neighbors = adjacency(edges)
    counts = Counter(
        (root, depth)
        for root in list(neighbors)
        for depth in depths(neighbors, root).values()
        if depth
    )
    return [(*key, count) for key, count in counts.items()]


def directed_credit(edges, by_paths):
    """Return ``{(parent, child): betweenness credit propagated from child to parent}``, summed over all roots."""
    neighbors = adjacency(edges)
    edge_credit = defaultdict(float)
    for root in list(neighbors):
        parents_of = parents(neighbors, depths(neighbors, root))
        weights = {}
        for vertex in parents_of:
            weights[vertex] = (
                sum(weights[parent] for parent in parents_of[vertex])
                if by_paths and vertex != root
                else 1
            )
        vertex_credit = dict.fromkeys(parents_of, 1.0)
        for vertex in reversed(parents_of):
            total_weight = sum(weights[parent] for parent in parents_of[vertex])
            for parent in parents_of[vertex]:
                share = vertex_credit[vertex] * weights[parent] / total_weight
                vertex_credit[parent] += share
                edge_credit[parent, vertex] += share
    return dict(edge_credit)


def vertex_betweenness(edges):
    """Return ``{vertex: fraction of shortest paths through it, summed over all pairs of other vertices}``."""
    neighbors = adjacency(edges)
    depth = {}
    n_paths = {}
    for root in list(neighbors):
        depth[root] = depths(neighbors, root)
        for vertex, parent_ids in parents(neighbors, depth[root]).items():
            n_paths[root, vertex] = (
                sum(n_paths[root, parent] for parent in parent_ids) or 1
            )
    return {
        vertex: math.fsum(
            n_paths[vertex, a] * n_paths[vertex, b] / n_paths[a, b]
            for a, b in combinations(distance.keys() - {vertex}, 2)
            if distance[a] + distance[b] == depth[a][b]
        )
        for vertex, distance in depth.items()
    }


def levels(edges, by_paths):
    """Return ``{edge: betweenness score in units of 1e-5}``."""
    credit = directed_credit(edges, by_paths)
    return {edge: math.floor((credit[edge] + 1e-7) * 1e5) for edge in edges}


def pair_modularity(edges, labels):
    neighbors, m = adjacency(edges), len(edges)
    pairs = (
        (a, b) for a, b in combinations(sorted(neighbors), 2) if labels[a] == labels[b]
    )
    numerator = sum(
        2 * m * (b in neighbors[a]) - len(neighbors[a]) * len(neighbors[b])
        for a, b in pairs
    )
    return Fraction(numerator, 2 * m * m)


def textbook_modularity(edges, labels):
    degree_sums = Counter(labels[vertex] for edge in edges for vertex in edge)
    n_internal_edges = sum(labels[a] == labels[b] for a, b in edges)
    return Fraction(n_internal_edges, len(edges)) - sum(
        Fraction(count, 2 * len(edges)) ** 2 for count in degree_sums.values()
    )


def cut_until_modularity_falls(scores, max_score=618_500, undo_fall=False):
    vertices = list(adjacency(scores))
    remaining = [edge for edge in scores if scores[edge] <= max_score]
    modularity = (
        pair_modularity(list(scores), dict.fromkeys(vertices, 0)) if scores else None
    )
    while remaining:
        prev_edges, top_score = remaining, max(map(scores.get, remaining))
        remaining = [edge for edge in remaining if scores[edge] < top_score]
        if remaining:
            prev_modularity = modularity
            modularity = pair_modularity(remaining, components(remaining))
            if modularity < prev_modularity:
                return components(prev_edges if undo_fall else remaining, vertices)
    return components([], vertices)


def cut_at_best_modularity(scores):
    component, best_labels = components(scores), {}
    for component_id in set(component.values()):
        edges = [edge for edge in scores if component[edge[0]] == component_id]
        thresholds = [math.inf, *sorted({scores[edge] for edge in edges}, reverse=True)]
        candidates = (
            components(
                [edge for edge in edges if scores[edge] < threshold], adjacency(edges)
            )
            for threshold in thresholds
        )
        best_labels.update(
            max(candidates, key=lambda labels: textbook_modularity(edges, labels))
        )
    return best_labels


def highest_edges(scores):
    component = components(scores)
    top_scores = defaultdict(int)
    for (src, _), score in scores.items():
        top_scores[component[src]] = max(top_scores[component[src]], score)
    return [edge for edge in scores if scores[edge] == top_scores[component[edge[0]]]]


def divisive_clustering(edges, by_paths=True, undo_fall=True):
    """Cut and rescore each component until its modularity decreases; return ``{edge: iteration removed, or None}``."""
    component = components(edges)
    removed_at = dict.fromkeys(edges)
    for component_id in set(component.values()):
        remaining = component_edges = [
            edge for edge in edges if component[edge[0]] == component_id
        ]
        prev_modularity = modularity = iteration = 0
        while modularity >= prev_modularity:
            scores, iteration = levels(remaining, by_paths), iteration + 1
            top_score = max(scores.values())
            remaining = [edge for edge in remaining if scores[edge] < top_score]
            prev_modularity = modularity
            modularity = textbook_modularity(
                component_edges, components(remaining, adjacency(component_edges))
            )
            if modularity >= prev_modularity or not undo_fall:
                removed_at.update(
                    {edge: iteration for edge in scores if scores[edge] == top_score}
                )
    return removed_at


def dense_core(pairs, min_movies, min_raters):
    """Iteratively prune users and movies below the minimum counts; return ``(user, movie, n_movies, n_raters)``."""
    while True:
        n_movies, n_raters = (Counter(pair[side] for pair in pairs) for side in (0, 1))
        remaining = [
            pair
            for pair in pairs
            if n_movies[pair[0]] >= min_movies and n_raters[pair[1]] >= min_raters
        ]
        if len(remaining) == len(pairs):
            return [
                (user, movie, n_movies[user], n_raters[movie])
                for user, movie in remaining
            ]
        pairs = remaining
