"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.functions.arithmetic import sum_money
from packhouse.sources.scratch import materialize

MEASURES = ("recency_days", "orders", "revenue")

_FEATURE_COLUMNS = tuple(f"{measure}_z" for measure in MEASURES)

# Initial centroids come from the best of _NUM_INITS runs on a grid of at most _GRID_STEPS ** 3 cells.
_GRID_STEPS = 24
_NUM_INITS = 12

# K-means has converged once every centroid coordinate moves less than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def value_clusters(
    orders: DataFrame, as_of: date, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buying customer's recency, order count and revenue, with a k-means ``cluster`` on their logs.

    Clusters are numbered by ascending revenue. Multiple restarts on the full data would take hundreds of
    passes, so they run on a coarse grid and only the best result is refined on the full data.
    """
    customers = materialize(
        orders.dropna(subset="order_date")
        .groupBy("customer_id")
        .agg(
            F.greatest(F.datediff(F.lit(as_of), F.max("order_date")), F.lit(0)).alias(
                "recency_days"
            ),
            F.count("*").alias("orders"),
            sum_money("order_value").alias("revenue"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("cluster", F.lit(0))
    points = _standardise_features(customers)
    centroids = _initial_centroids(
        *_group_means(points, F.col("cell")), clusters, np.random.default_rng(seed)
    )
    # Convergence is guaranteed: the sum of squared distances never increases and there are finitely many assignments.
    converged = False
    while not converged:
        updated, _sizes = _group_means(points, _nearest_centroid(centroids))
        converged = (
            updated.shape == centroids.shape
            and np.abs(updated - centroids).max() < _CONVERGENCE_TOLERANCE
        )
        centroids = updated
    sorted_centroids = centroids[
        np.argsort(centroids[:, MEASURES.index("revenue")], kind="stable")
    ]
    return points.select(
        *customers.columns, _nearest_centroid(sorted_centroids).alias("cluster")
    )


def _exact_mean(value: Column) -> Column:
    """Compute the mean with exact decimal sums, so the result does not depend on partitioning."""
    return F.avg(value.cast("decimal(18,12)")).cast("double")


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed measure and the customer's grid ``cell``."""
    log_cols = [F.log1p(measure) for measure in MEASURES]
    stats = customers.agg(
        *[
            F.array(_exact_mean(col), _exact_mean(col * col), F.min(col), F.max(col))
            for col in log_cols
        ]
    ).first()
    features, cell = {}, F.lit(0)
    for name, col, (mean, mean_square, min_value, max_value) in zip(
        _FEATURE_COLUMNS, log_cols, stats, strict=True
    ):
        variance = mean_square - mean * mean
        if min_value == max_value or variance <= 0:
            features[name] = F.lit(0.0)
            continue
        features[name] = (col - mean) / variance**0.5
        bin_index = F.floor((col - min_value) / (max_value - min_value) * _GRID_STEPS)
        cell = cell * _GRID_STEPS + F.least(bin_index, F.lit(_GRID_STEPS - 1))
    return customers.withColumns({**features, "cell": cell})


def _group_means(points: DataFrame, group_key: Column) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's centroid and size, sorted by key. Groups (cells or clusters) are few enough to collect."""
    means = [_exact_mean(F.col(name)) for name in _FEATURE_COLUMNS]
    stats = np.array(
        sorted(points.groupBy(group_key).agg(F.count("*"), *means).collect()),
        dtype=float,
    )
    return stats[:, 2:], stats[:, 1]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each row's feature vector."""

    def score_centroid(centroid: np.ndarray) -> Column:
        terms = (
            F.col(name) * float(coordinate)
            for name, coordinate in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )
        return sum(terms, F.lit(-float(centroid @ centroid) / 2))

    scores = F.array(*map(score_centroid, centroids))
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def _initial_centroids(
    cells: np.ndarray, sizes: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids from the best of several k-means++ runs on grid cells weighted by size."""
    if len(cells) <= clusters:
        return cells

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = cells[:0], sizes
        for _ in range(clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = sizes * squared_distances(centroids).min(axis=1)
        while True:
            weights = (
                np.eye(clusters)[squared_distances(centroids).argmin(axis=1)].T * sizes
            )
            if not weights.any(axis=1).all():
                break
            previous = centroids
            centroids = weights @ cells / weights.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centroids):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_INITS)),
        key=lambda c: sizes @ squared_distances(c).min(axis=1),
    )
