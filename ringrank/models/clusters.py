"""Cluster phone numbers into profiles with k-means.

A single random initialization often converges to a poor local optimum and depends on partitioning.
The initial centers are therefore the best of several runs on a coarse, fixed-size histogram of the
points. Lloyd's algorithm then runs on all points in Spark and needs only a few iterations.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.functions import formula
from ringrank.models.fitting import ConvergenceError
from ringrank.operators.metrics import PAIR_KEYS
from ringrank.operators.scoring import score_pairs
from ringrank.settings import Settings
from ringrank.sources.scratch import materialize
from ringrank.sources.tables import create_small_df

# Feature columns, each in the range [0, 1].
COORDINATES = (
    "answer_rate_phone",
    "rpc_rate_phone",
    "answer_rate_client",
    "relief_phone",
)

# The histogram has at most (GRID + 1) ** 4 bins.
GRID = 20
STARTS = 12
MAX_PASSES = 100

# Convergence tolerance: stop once at most this fraction of the points would change cluster.
SETTLED_SHARE = 0.005


def build_pair_features(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Return each pair with its clustering features."""
    scored = score_pairs(pairs, settings, keep=["rpc_rate_phone"])
    with_relief = scored.withColumn("relief_phone", formula.relief("phone", settings))
    return with_relief.select(*PAIR_KEYS, *COORDINATES)


def cluster(points: DataFrame, num_clusters: int) -> tuple[DataFrame, DataFrame]:
    """Return the points with `profile_id` and `center_distance`, plus cluster centers and sizes."""
    if num_clusters < 1:
        raise ValueError(f"clusters must be at least 1, got {num_clusters}")
    points = materialize(points)
    bin_key = F.array(*(F.floor(F.col(name) * GRID) for name in COORDINATES))
    bin_means, weights = _compute_centroids(points, bin_key)
    prev_centers = _init_centers(bin_means, weights, num_clusters)
    for _ in range(MAX_PASSES):
        cluster_id = _nearest_center(prev_centers)
        centers, sizes = _compute_centroids(points, cluster_id)
        outlier = (
            _farthest_point(points, centers) if len(centers) < num_clusters else []
        )
        is_stable = not outlier and len(centers) == len(prev_centers)
        if (
            is_stable
            and _reassigned_fraction(points, prev_centers, centers) <= SETTLED_SHARE
        ):
            break
        prev_centers = np.vstack([centers, *outlier])
    else:
        raise ConvergenceError(f"the clusters did not settle in {MAX_PASSES} passes")
    distance = F.sqrt(F.get(_squared_distances(centers), "profile_id"))
    summary = create_small_df(
        points.sparkSession,
        [(i, *center, sizes[i]) for i, center in enumerate(centers.tolist())],
        f"profile_id int, {', '.join(f'{name} double' for name in COORDINATES)}, pairs bigint",
    )
    return (
        points.withColumn("profile_id", cluster_id).withColumn(
            "center_distance", distance
        ),
        summary,
    )


def _compute_centroids(
    points: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's centroid and size. Decimal sums are independent of row order."""
    totals = (F.sum(F.col(name).cast("decimal(16, 15)")) for name in COORDINATES)
    rows = sorted(points.groupBy(group_key).agg(F.count("*"), *totals).collect())
    means = [[total / size for total in totals] for _, size, *totals in rows]
    return np.array(means, float).reshape(-1, len(COORDINATES)), np.array(
        [row[1] for row in rows]
    )


def _squared_distances(centers: np.ndarray) -> Column:
    def build_distance_sql(center: list[float]) -> str:
        diffs = (f"({name} - {value!r}D)" for name, value in zip(COORDINATES, center))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(
        f"CAST(array({', '.join(map(build_distance_sql, centers.tolist()))}) AS ARRAY<DOUBLE>)"
    )


def _nearest_center(centers: np.ndarray) -> Column:
    distances = _squared_distances(centers)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _reassigned_fraction(
    points: DataFrame, before: np.ndarray, after: np.ndarray
) -> float:
    """Return the fraction of points that change cluster between two sets of centers."""
    return (
        points.agg(
            F.avg((_nearest_center(before) != _nearest_center(after)).cast("int"))
        ).first()[0]
        or 0.0
    )


def _farthest_point(points: DataFrame, centers: np.ndarray) -> list:
    """Return the point farthest from its nearest center, to seed a missing cluster.

    The result is empty if every point coincides with a center.
    """
    distance = F.array_min(_squared_distances(centers))
    ranked = (
        points.select(*COORDINATES)
        .filter(distance > 1e-24)
        .orderBy(distance.desc(), *COORDINATES)
    )
    return ranked.take(1)


def _init_centers(
    bin_means: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the best of several weighted k-means++ runs (Arthur and Vassilvitskii 2007)."""
    if len(bin_means) <= num_clusters:
        return bin_means
    rng = np.random.default_rng(0)

    def sq_distances(centers: np.ndarray) -> np.ndarray:
        return ((bin_means[:, None] - centers) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centers, seed_weights = bin_means[:0], weights
        while len(centers) < num_clusters:
            centers = np.vstack(
                [centers, rng.choice(bin_means, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * sq_distances(centers).min(axis=1)
        for _ in range(MAX_PASSES):
            members = (
                np.eye(len(centers))[sq_distances(centers).argmin(axis=1)].T * weights
            )
            members = members[members.any(axis=1)]
            prev_centers = centers
            centers = members @ bin_means / members.sum(axis=1, keepdims=True)
            if np.array_equal(prev_centers, centers):
                break
        return centers

    best = min(
        (run_kmeans() for _ in range(STARTS)),
        key=lambda run: weights @ sq_distances(run).min(axis=1),
    )
    return best[np.argsort(-best[:, 0], kind="stable")]
