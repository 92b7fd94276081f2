"""Approximate Euclidean silhouette coefficients in linear time.

The coefficient requires each point's mean distance to every cluster, which naively
means computing all pairwise distances. MLlib avoids this by using squared distances,
a different metric that tends to give higher scores. This module instead divides each
cluster into a fixed number of small cells and estimates a point's mean distance to a
cell from the cell's size, mean and variance. Every point is scored and contributes to
its cell's statistics.

Distances are exact for a cluster with no more distinct points than cells. Otherwise the
error in a cluster's mean coefficient is typically 0.001 to 0.002.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from shoptrail.functions import geometry
from shoptrail.functions.hashing import uniform
from shoptrail.functions.matrices import iter_slices, sum_over_batches, to_matrix
from shoptrail.operators.kmeans import importance
from shoptrail.operators.ordering import top_n_per_group
from shoptrail.settings import SEED

CELLS_PER_CLUSTER = 512

_GROUP_COLUMNS = ("clustering", "cluster_no")
_POINT_BATCH_SIZE = 256

GroupKey = tuple[int, int]


def compute_silhouette_scores(
    assignments: DataFrame, num_cells: int = CELLS_PER_CLUSTER, seed: int = SEED
) -> DataFrame:
    """Return customers, silhouette and overall_silhouette per clustering and cluster.

    ``assignments`` has columns clustering, cluster_no and point. It should be stored or
    materialized, as it is scanned three times; all clusterings share those scans. Both
    silhouette columns are null for a clustering with a single cluster.
    """
    assignments = assignments.select(*_GROUP_COLUMNS, "point")
    cell_stats = _summarize_cells(
        assignments, _sample_pivots(assignments, num_cells, seed)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["point"])
            coefficients = np.zeros(batch.num_rows)
            for group in cell_stats:
                indices = _member_indices(batch, group)
                for chunk in iter_slices(len(indices), _POINT_BATCH_SIZE):
                    coefficients[indices[chunk]] = _silhouette_coefficients(
                        points[indices[chunk]], group, cell_stats
                    )
            yield batch.select(_GROUP_COLUMNS).append_column(
                "coefficient", pa.array(coefficients, from_pandas=True)
            )

    window = Window.partitionBy("clustering")
    overall_score = F.sum(col("silhouette") * col("customers")).over(window) / F.sum(
        "customers"
    ).over(window)
    return (
        assignments.mapInArrow(
            score_batches, "clustering int, cluster_no int, coefficient double"
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(count("*").alias("customers"), avg("coefficient").alias("silhouette"))
        .withColumn("overall_silhouette", overall_score)
    )


class _CellStats:
    """Per-cell statistics for one cluster, derived from the moments of each cell's points about its pivot."""

    def __init__(self, pivots: np.ndarray, moments: np.ndarray) -> None:
        self.sizes, mean_offsets, scatter = geometry.describe(moments)
        self.size = self.sizes.sum()
        self.means = pivots + mean_offsets
        # Only variance perpendicular to the point-to-cell direction increases the mean distance.
        self.spread = scatter / np.maximum(self.sizes, 1) * (1 - 1 / pivots.shape[1])

    def total_distance(self, points: np.ndarray) -> np.ndarray:
        """Estimate the sum of distances from each of ``points`` to all points in the cluster."""
        squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(
            self.means
        ).sum(axis=1)
        # The factor absorbs floating-point error, so identical points have a distance of exactly 0.
        squared_distances = squared_norms * (1 - 1e-14) - 2 * points @ self.means.T
        return np.sqrt(np.maximum(squared_distances, 0) + self.spread) @ self.sizes


def _sample_pivots(
    assignments: DataFrame, num_cells: int, seed: int
) -> dict[GroupKey, np.ndarray]:
    """Sample up to ``num_cells`` distinct points per cluster as cell pivots, weighted towards outliers."""
    priority = uniform(seed, "point") / importance()
    sampled_rows = top_n_per_group(
        assignments.distinct(), [priority], num_cells, by=_GROUP_COLUMNS
    ).collect()
    pivots = defaultdict(list)
    for row in sorted(sampled_rows):
        pivots[row.clustering, row.cluster_no].append(row.point)
    return {group: np.array(points) for group, points in pivots.items()}


def _summarize_cells(
    assignments: DataFrame, pivots: dict[GroupKey, np.ndarray]
) -> dict[GroupKey, _CellStats]:
    if not pivots:
        return {}

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        points, moments = to_matrix(batch["point"]), []
        for group, group_pivots in pivots.items():
            group_points = points[_member_indices(batch, group)]
            cell_ids = geometry.nearest(group_points, group_pivots)
            moments.append(
                geometry.moments(
                    group_points - group_pivots[cell_ids], cell_ids, len(group_pivots)
                )
            )
        return np.vstack(moments)

    num_pivots, num_dims = np.vstack(list(pivots.values())).shape
    total_moments = sum_over_batches(
        assignments, compute_moments, (num_pivots, num_dims + 2)
    )
    group_moments = np.split(
        total_moments,
        np.cumsum([len(group_pivots) for group_pivots in pivots.values()]),
    )
    return {
        group: _CellStats(group_pivots, moments)
        for (group, group_pivots), moments in zip(pivots.items(), group_moments)
    }


def _member_indices(batch: pa.RecordBatch, group: GroupKey) -> np.ndarray:
    clustering, cluster_no = (batch[name].to_numpy() for name in _GROUP_COLUMNS)
    return np.flatnonzero((clustering == group[0]) & (cluster_no == group[1]))


def _silhouette_coefficients(
    points: np.ndarray, group: GroupKey, cell_stats: dict[GroupKey, _CellStats]
) -> np.ndarray:
    group_stats = cell_stats[group]
    other_stats = [
        stats
        for key, stats in cell_stats.items()
        if key[0] == group[0] and key != group
    ]
    if not other_stats:
        return np.full(len(points), np.nan)
    if group_stats.size == 1:
        return np.zeros(len(points))
    intra_cluster_dist = group_stats.total_distance(points) / (group_stats.size - 1)
    nearest_cluster_dist = np.min(
        [stats.total_distance(points) / stats.size for stats in other_stats], axis=0
    )
    max_dist = np.maximum(intra_cluster_dist, nearest_cluster_dist)
    return (nearest_cluster_dist - intra_cluster_dist) / np.where(
        max_dist > 0, max_dist, 1
    )
