"""Segment stores by data quality profile, using k-means on their five issue rates.

Several random initializations are updated together in each pass over the stores, and only their centroids
are collected to the driver. Unlike MLlib's k-means, this never returns an empty cluster, and its result does
not depend on how the stores are partitioned.
"""

import json
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, from_json, lit, posexplode

from tillscope.functions.lines import null_safe_hash
from tillscope.functions.numbers import exponential_from_hash, weighted_mean
from tillscope.operators.frames import aggregate, with_columns
from tillscope.operators.health import RATE_COLUMNS
from tillscope.workspace import checkpoint

Centroids = list[list[float]]

_FEATURE_INDICES = range(len(RATE_COLUMNS))
_CONVERGENCE_TOLERANCE = 1e-12


def cluster_stores_by_health(
    store_health: DataFrame, n_segments: int = 4, n_runs: int = 8, seed: int = 0
) -> DataFrame:
    """Return each store's rates, `segment` (0 has the lowest total issue rate) and `distance` to its centroid.

    Fewer than `n_segments` are returned only if there are fewer distinct combinations of rates.
    """
    stores = store_health.select(
        "store_name", *RATE_COLUMNS, array(*RATE_COLUMNS).alias("point")
    )
    points = checkpoint(aggregate(stores, ["point"], weight="count(*)"))
    centroids = _run_kmeans(points, _init_centroids(points, n_segments, n_runs, seed))
    return _assign_clusters(stores, [centroids]).selectExpr(
        "store_name",
        *RATE_COLUMNS,
        "bigint(segment) AS segment",
        "sqrt(cost) AS distance",
    )


def _assign_clusters(points: DataFrame, centroids_by_run: list[Centroids]) -> DataFrame:
    """Return the nearest `segment` and its squared distance (`cost`) for each point and run (`attempt`)."""
    all_centroids = from_json(
        lit(json.dumps(centroids_by_run)), "array<array<array<double>>>"
    )
    cost = " + ".join(
        f"pow(point[{dim}] - centre[{dim}], 2)" for dim in _FEATURE_INDICES
    )
    nearest = f"array_min(transform(centres, (centre, n) -> struct({cost} AS cost, n AS segment)))"
    points_by_run = points.select(
        "*", posexplode(all_centroids).alias("attempt", "centres")
    )
    return with_columns(points_by_run, nearest=nearest).select(
        *points.columns, "attempt", "nearest.*"
    )


def _init_centroids(
    points: DataFrame, n_segments: int, n_runs: int, seed: int
) -> list[Centroids]:
    """Initialize with k-means++, sampling points in proportion to their squared distance to the nearest centroid."""
    centroids_by_run: list[Centroids] = [[] for _ in range(n_runs)]
    for step in range(n_segments):
        random_draw = exponential_from_hash(
            null_safe_hash(["attempt", "point"], seed * n_segments + step)
        )
        candidates = with_columns(
            _assign_clusters(points, centroids_by_run),
            odds="weight * coalesce(cost, 1)",
            luck=random_draw,
        )
        sampled = aggregate(
            candidates.filter("odds > 0"),
            ["attempt"],
            point="max_by(point, odds / luck)",
        )
        for run, point in sampled.collect():
            centroids_by_run[run].append(point)
    return centroids_by_run


def _run_kmeans(points: DataFrame, centroids_by_run: list[Centroids]) -> Centroids:
    """Run Lloyd's algorithm until the lowest-cost run converges, and return its centroids.

    Convergence is guaranteed because every iteration that moves a centroid lowers the cost.
    """
    mean = array(
        *(weighted_mean(f"point[{dim}]", "weight") for dim in _FEATURE_INDICES)
    )
    while True:
        centroids_by_run = [
            sorted(centroids, key=sum) for centroids in centroids_by_run
        ]
        cluster_stats = aggregate(
            _assign_clusters(points, centroids_by_run),
            ["attempt", "segment"],
            mean=mean,
            cost="sum(cost * weight)",
            outlier="max(struct(cost, point))",
        ).collect()
        stats_by_run = [
            sorted(row for row in cluster_stats if row.attempt == run)
            for run in range(len(centroids_by_run))
        ]
        updated_centroids = [
            _update_centroids(rows, len(centroids))
            for rows, centroids in zip(stats_by_run, centroids_by_run)
        ]
        costs = [round(sum(row.cost for row in rows), 10) for rows in stats_by_run]
        best_run = costs.index(min(costs))
        shifts = map(math.dist, centroids_by_run[best_run], updated_centroids[best_run])
        if (
            len(stats_by_run[best_run]) == len(centroids_by_run[best_run])
            and max(shifts, default=0) <= _CONVERGENCE_TOLERANCE
        ):
            return centroids_by_run[best_run]
        centroids_by_run = updated_centroids


def _update_centroids(cluster_stats: list[Row], n_segments: int) -> Centroids:
    """Return the cluster means, reinitializing empty clusters at the point farthest from its centroid."""
    means = [cluster.mean for cluster in cluster_stats]
    reinitialized = [
        max(cluster.outlier for cluster in cluster_stats).point
        for _ in range(len(means), n_segments)
    ]
    return means + reinitialized
