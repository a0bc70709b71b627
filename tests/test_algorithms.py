"""Test the distributed algorithms against brute force on inputs with ties, skew and duplicates."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rxtrends.algorithms.clustering import k_means
from rxtrends.algorithms.components import connected_components
from rxtrends.algorithms.correlation import lagged_correlations
from rxtrends.algorithms.neighbours import nearest_neighbours
from rxtrends.algorithms.percentiles import exact_percentiles
from rxtrends.algorithms.segmentation import find_segment_starts
from rxtrends.algorithms.smoothing import seasonal_smoothing
from rxtrends.session import create_local_dataframe
from tests import brute_force


@pytest.mark.parametrize("resolution", [2**8, 2**5])
@pytest.mark.parametrize("max_bucket_size", [1_000_000, 10])
def test_weighted_percentiles_match_numpy(spark, max_bucket_size, resolution):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(size=3000),
        "one bucket": 1 + rng.random(500) * 1e-6,
        "ties": rng.choice([-1.0, 0.0, 0.0, 2.5], 1001),
        "extremes": np.array([-1e300, -5e-324, -0.0, 5e-324, 1e300]),
        "single": np.array([7.0]),
    }
    weights = {
        name: np.append(rng.integers(0, 4, len(v) - 1), 1) for name, v in groups.items()
    }
    rows = [
        (name, value, weight)
        for name, values in groups.items()
        for value, weight in zip(values.tolist(), weights[name].tolist(), strict=True)
    ]
    df = create_local_dataframe(spark, rows, "name string, x double, w long")
    percents = [0, 1, 33, 50, 90, 100]
    value, weight = col("x"), col("w")
    result = exact_percentiles(
        df, ["name"], value, percents, weight, max_bucket_size, resolution
    ).collect()
    assert len(result) == len(groups) * len(percents)
    for name, percent, count, value in result:
        expanded = np.repeat(groups[name], weights[name])
        assert count == len(expanded)
        assert value == pytest.approx(np.percentile(expanded, percent), rel=1e-12)


def test_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1400), 400)
    edges = [(n, n + 1) for n in range(400)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(2999, n) for n in range(2000, 2500)] + [(5000, 5000)]
    edges += [
        (rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(300)
    ] * 2
    df = create_local_dataframe(spark, edges, "a long, b long").repartition(12)
    assert dict(connected_components(df).collect()) == brute_force.find_component_roots(
        edges
    )


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(
            create_local_dataframe(spark, [], "a string, b string")
        ).collect()
        == []
    )


def cluster(spark, points, k, partitions=1):
    df = create_local_dataframe(
        spark, enumerate(points.tolist()), "id int, vector array<double>"
    )
    return k_means(df.repartition(partitions), k).orderBy("id").toPandas()


def test_k_means_finds_small_outlier_cluster_across_many_partitions(spark):
    rng = np.random.default_rng(0)
    sizes = {0: 6000, 3: 2000, 6: 1000, 200: 3}
    points = np.concatenate(
        [centre + rng.normal(size=(n, 4)) for centre, n in sizes.items()]
    )
    result = cluster(spark, points, 4, partitions=20)
    brute_force.assert_good_clustering(points, result, 4)
    assert result.cluster.tail(4).tolist() == [2, 3, 3, 3]


def test_k_means_with_fewer_distinct_points_than_clusters(spark):
    result = cluster(spark, np.array([[0.1, 0.7]] * 3 + [[1.0, 0.0]]), 5)
    assert result.cluster.tolist() == [0, 0, 0, 1]
    assert result.distance.max() < 1e-12
    assert cluster(spark, np.empty((0, 2)), 5).empty


def test_k_means_raises_on_non_convergence(spark):
    points_df = create_local_dataframe(
        spark, [[[n**0.5]] for n in range(500)], "vector array<double>"
    )
    with pytest.raises(RuntimeError, match="not converged"):
        k_means(points_df, 5, restarts=1, max_iterations=1)


def collect_neighbours(spark, matrix, **options):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hashes = np.random.default_rng(1).integers(-(2**62), 2**62, matrix.shape[1])
    rows = [
        (str(n), hashes[v > 0].tolist(), v[v > 0].tolist())
        for n, v in enumerate(unit_vectors)
    ]
    df = create_local_dataframe(
        spark, rows, "id string, features array<long>, weights array<double>"
    )
    return nearest_neighbours(df, 5, **options).collect()


def test_neighbours_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    cluster_profiles = rng.gamma(0.3, size=(12, 60))
    matrix = rng.poisson(5 * cluster_profiles[rng.integers(12, size=1500)]).astype(
        float
    )
    matrix[:500] = matrix[0]
    neighbours = collect_neighbours(spark, matrix, group_size=40)
    brute_force.assert_good_neighbours(
        [str(n) for n in range(1500)], matrix, neighbours
    )


def test_comparisons_scale_near_linearly_on_unclustered_vectors(spark):
    rng = np.random.default_rng(0)
    feature_rates = 100 / np.arange(1, 41)
    comparison_counts = {}
    for count in (2000, 16_000):
        matrix = rng.poisson(feature_rates, (count, len(feature_rates))).astype(float)
        comparison_counts[count] = spark.sparkContext.accumulator(0)
        neighbours = collect_neighbours(
            spark, matrix, comparisons=comparison_counts[count]
        )
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        fifth_best = np.sort(unit_vectors[:500] @ unit_vectors.T)[:, -6]
        hits = [
            r.similarity >= fifth_best[int(r.id)] - 1e-9
            for r in neighbours
            if int(r.id) < 500
        ]
        assert len(neighbours) == 5 * count and np.mean(hits) >= 0.9
    assert comparison_counts[16_000].value < 14 * comparison_counts[2000].value


@pytest.mark.parametrize("count", [0, 1, 2, 6, 40])
def test_neighbours_with_few_orthogonal_vectors(spark, count):
    neighbours = collect_neighbours(spark, np.eye(count))
    brute_force.assert_good_neighbours(
        [str(n) for n in range(count)], np.eye(count), neighbours
    )


def test_correlations_handle_multiple_blocks_and_constant_series(spark):
    values = np.random.default_rng(0).integers(0, 9, (11, 20)) + 10**15
    values[0] = 3
    rows = [
        (str(series_id), series) for series_id, series in enumerate(values.tolist())
    ]
    df = create_local_dataframe(spark, rows, "id string, series array<long>")
    alignments = {lag: [(t, t + lag) for t in range(20 - lag)] for lag in (0, 2, 20)}
    result = lagged_correlations(df, alignments, block_size=3).collect()
    assert len({row[:3] for row in result}) == len(result) == 11 * 10 * 3
    for leader, follower, lag, num_pairs, correlation in result:
        assert num_pairs == 20 - lag
        if "0" in (leader, follower) or not num_pairs:
            assert correlation is None
        else:
            leader_values = values[int(leader), :num_pairs] % 100
            follower_values = values[int(follower), lag:] % 100
            assert correlation == pytest.approx(
                np.corrcoef(leader_values, follower_values)[0, 1], abs=1e-12
            )


def test_smoothing_handles_different_starts_gaps_and_short_series(spark):
    series = {
        "a": {0: 2, 1: 4, 3: 8},
        "b": {7: 2**60 + 1, 9: 2**60 + 1},
        "short": {5: 1},
    }
    rows = [
        (name, *point) for name, points in series.items() for point in points.items()
    ]
    points = create_local_dataframe(spark, rows, "id string, step int, value long")
    assert sorted(seasonal_smoothing(points, 2, 0.5, 0.25).collect()) == [
        ("a", 2, None, 2.0, 3.0),
        ("a", 3, 8, 4.0, 5.0),
        ("b", 9, 2**60 + 1, 2.0**60, 2.0**60),
    ]
    assert (
        seasonal_smoothing(points.where("id = 'short'"), 2, 0.5, 0.25).collect() == []
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(-2, 3), min_size=1, max_size=25),
    st.integers(1, 4),
    st.sampled_from([0, 10**9, 2**60]),
)
def test_segments_match_brute_force(values, min_points, offset):
    batch = np.array([values, values[::-1], sorted(values)])
    start_masks = find_segment_starts(batch + offset, min_points, Fraction(1, 10))
    for series, is_start in zip(batch.tolist(), start_masks, strict=True):
        expected = [
            start for start, *_ in brute_force.find_level_segments(series, min_points)
        ]
        assert np.flatnonzero(is_start).tolist() == expected
