"""Brute-force reference implementations used to verify results in tests."""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest


def find_component_roots(edges):
    """Map each non-root node to the smallest node in its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    roots = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack += adjacency[node]
    return {node: root for node, root in roots.items() if node != root}


def _segment_cost(values):
    mean = Fraction(sum(values), len(values))
    scaled_sse = sum(
        (value * mean.denominator - mean.numerator) ** 2 for value in values
    )
    return Fraction(scaled_sse, mean.denominator**2)


def find_level_segments(values, min_points, start=0, total_cost=None):
    """Return ``(start, points, mean)`` per segment using exhaustive binary segmentation."""
    total_cost = _segment_cost(values) if total_cost is None else total_cost
    splits = range(min_points, len(values) - min_points + 1)
    split_cost, split = min(
        ((_segment_cost(values[:i]) + _segment_cost(values[i:]), i) for i in splits),
        default=(0, None),
    )
    if split is None or (_segment_cost(values) - split_cost) * 10 <= total_cost:
        return [(start, len(values), sum(values) / len(values))]
    left_segments = find_level_segments(values[:split], min_points, start, total_cost)
    return left_segments + find_level_segments(
        values[split:], min_points, start + split, total_cost
    )


def fit_exact_least_squares(feature_a, feature_b, target):
    """Return least-squares weights for two features using exact arithmetic, or None if singular."""
    x, z, y = (
        np.array(list(map(Fraction, column)))
        for column in (feature_a, feature_b, target)
    )
    determinant = (x @ x) * (z @ z) - (x @ z) ** 2
    if not determinant:
        return None
    return (
        float(((x @ y) * (z @ z) - (z @ y) * (x @ z)) / determinant),
        float(((z @ y) * (x @ x) - (x @ y) * (x @ z)) / determinant),
    )


def find_first_alert(levels, baseline, limit):
    """Return ``(month, rising_since, cusum)`` for a practice's first CUSUM above ``limit``."""
    cusum, rising_since = 0, None
    for n_months, month in enumerate(levels.index[baseline:], baseline + 1):
        rising_since = rising_since if cusum else month
        percentile_rank = (levels.iloc[:n_months].rank().iloc[-1] - 0.5) / n_months
        cusum = max(cusum + percentile_rank - 0.7, 0)
        if cusum > limit:
            return month, rising_since, cusum
    return None


def _distances(points, centroids):
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def _compute_kmeans_cost(points, k, seed):
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:k]
    while True:
        labels = _distances(points, centroids).argmin(axis=1)
        means = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
        if np.array_equal(means, centroids):
            return (_distances(points, centroids).min(axis=1) ** 2).sum()
        centroids = means


def assert_good_clustering(points, result, k):
    """Assert correct distances, convergence and a cost within 10% of the best of ten k-means runs."""
    labels = result.cluster.to_numpy()
    n_clusters = min(k, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(n_clusters))
    distances = _distances(
        points, np.array([points[labels == n].mean(axis=0) for n in range(n_clusters)])
    )
    assert result.distance.to_numpy() == pytest.approx(
        distances[range(len(labels)), labels], abs=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    best_cost = min(_compute_kmeans_cost(points, k, seed) for seed in range(10))
    assert (result.distance**2).sum() <= 1.1 * best_cost + 1e-12


def assert_good_neighbours(ids, matrix, rows, k=5):
    """Assert up to ``k`` distinct ranked neighbours per id, correct similarities and 95% recall."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    index_by_id = {query_id: index for index, query_id in enumerate(ids)}
    n_neighbours = max(min(k, len(ids) - 1), 0)
    assert len(rows) == len(ids) * n_neighbours
    matches_by_id = defaultdict(list)
    for query_id, *match in sorted(rows):
        matches_by_id[query_id].append(match)
    hits = 0
    for query_id, matches in matches_by_id.items():
        ranks, neighbour_ids, similarities = zip(*matches, strict=True)
        expected = unit_vectors @ unit_vectors[index_by_id[query_id]]
        assert ranks == tuple(range(1, n_neighbours + 1))
        assert len(set(neighbour_ids) - {query_id}) == n_neighbours
        assert list(similarities) == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [expected[index_by_id[neighbour_id]] for neighbour_id in neighbour_ids],
            abs=1e-9,
        )
        kth_similarity = np.sort(np.delete(expected, index_by_id[query_id]))[
            -n_neighbours
        ]
        hits += sum(similarity >= kth_similarity - 1e-9 for similarity in similarities)
    assert hits >= 0.95 * len(rows)
