"""Cluster symbols with similar returns into sector-like groups.

A single k-means run often converges to a poor local optimum, and many restarts over all symbols are expensive.
The symbols are therefore first summarised as a fixed number of micro-clusters, seeded as in "Scalable K-Means++"
(Bahmani et al., 2012). Restarts run on the micro-cluster means, and only the best result is refined on all symbols.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    pmod,
    xxhash64,
    zip_with,
)

from barflow.functions.nested import dot
from barflow.models.profiles import PROFILE_MONTHS, build_return_profiles

N_CLUSTERS = 8
N_STARTS = 64
SEEDING_ROUNDS, SEEDS_PER_CLUSTER = 3, 8
MAX_STEPS, LEAST_GAIN = 15, 0.002


def cluster_symbols(
    history: DataFrame, n_clusters: int = N_CLUSTERS, n_starts: int = N_STARTS
) -> DataFrame:
    """Cluster symbols by their last year of returns, including each one's `squared_distance` to its cluster mean."""
    profiles = build_return_profiles(history)
    cluster = (
        lit(0)
        if profiles.isEmpty()
        else _nearest(_fit_centroids(profiles, n_clusters, n_starts))["cluster"]
    )
    assigned = profiles.withColumn("cluster", cluster)

    # Recompute the means, because the centroids lag one iteration behind the final assignment.
    means = assigned.groupBy("cluster").agg(_mean_profile_expr().alias("mean"))
    residual = zip_with("profile", "mean", lambda value, mean: value - mean)
    distance = dot(residual, residual).alias("squared_distance")
    return assigned.join(broadcast(means), "cluster").select(
        "symbol", "cluster", distance
    )


def _fit_centroids(profiles: DataFrame, n_clusters: int, n_starts: int) -> np.ndarray:
    micro_centroids, sizes, _ = _update_centroids(
        profiles, _seeds(profiles, SEEDS_PER_CLUSTER * n_clusters)
    )
    runs = (
        _run_weighted_kmeans(
            micro_centroids, sizes, n_clusters, np.random.default_rng(seed)
        )
        for seed in range(n_starts)
    )
    centroids = min(runs, key=lambda run: run[1])[0]
    cost = np.inf
    for _ in range(MAX_STEPS):
        prev_cost, (centroids, _, cost) = cost, _update_centroids(profiles, centroids)
        if cost >= prev_cost * (1 - LEAST_GAIN):
            break
    return centroids


def _seeds(profiles: DataFrame, seeds_per_round: int) -> np.ndarray:
    """Sample seed profiles in rounds, weighted by squared distance to the nearest seed from earlier rounds."""
    seeds = []
    for round_idx in range(SEEDING_ROUNDS):
        cost = _nearest(np.array(seeds))["cost"] if seeds else lit(1.0)
        uniform = (pmod(xxhash64("symbol", lit(round_idx)), lit(2**32)) + 0.5) / 2**32
        sampled = profiles.orderBy((cost / -log(uniform)).desc(), "symbol").limit(
            seeds_per_round
        )
        seeds += [row.profile for row in sampled.collect()]
    return np.unique(seeds, axis=0)


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one Lloyd iteration, returning each non-empty cluster's mean and size, and the cost before the update."""
    groups = profiles.withColumn("nearest", _nearest(centroids)).groupBy(
        "nearest.cluster"
    )
    _, means, sizes, costs = zip(
        *sorted(
            groups.agg(
                _mean_profile_expr(), count("*"), F.sum("nearest.cost")
            ).collect()
        )
    )
    return np.array(means), np.array(sizes), sum(costs)


def _run_weighted_kmeans(
    points: np.ndarray, sizes: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run k-means++ once on `points` weighted by `sizes`, and return the centroids and cost."""

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, weights = [], sizes
    while len(centroids) < n_clusters and weights.any():
        centroids.append(rng.choice(points, p=weights / weights.sum()))
        weights = sizes * squared_distances(centroids).min(axis=1)
    for _ in range(MAX_STEPS):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [
            np.average(points, axis=0, weights=sizes * (labels == label))
            for label in np.unique(labels)
        ]
    return np.array(centroids), sizes @ squared_distances(centroids).min(axis=1)


def _nearest(centroids: np.ndarray) -> Column:
    """Return a struct with the index (`cluster`) of and squared distance (`cost`) to each `profile`'s nearest centroid."""

    @arrow_udf("cluster int, cost double")
    def assign_clusters(profiles: pa.Array) -> pa.Array:
        points = profiles.flatten().to_numpy().reshape(-1, centroids.shape[1])
        clusters = (
            ((centroids**2).sum(axis=1) - 2 * points @ centroids.T)
            .argmin(axis=1)
            .astype(np.int32)
        )
        costs = ((points - centroids[clusters]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays([clusters, costs], ["cluster", "cost"])

    return assign_clusters("profile")


def _mean_profile_expr() -> Column:
    return array(*(avg(col("profile")[month]) for month in range(PROFILE_MONTHS)))
