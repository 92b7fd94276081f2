"""Approximate top-n scoring with an inverted file (IVF) index: cluster products into cells and probe a few per user.

The index is a table of products ordered by cell, built once in a few scans. Only the cell centroids,
at most ``MAX_CELLS`` of them, are broadcast. Users are joined to the shards that contain their probed
cells, so the shard size does not affect the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, collect_list, exists

from shoptrail.functions import geometry
from shoptrail.functions.matrices import iter_slices, sum_over_batches, to_matrix
from shoptrail.functions.vector_search import SCORES_AT_ONCE, Shard, unit_vectors
from shoptrail.operators import scoring
from shoptrail.operators.factors import Factors
from shoptrail.operators.ordering import sample_n_per_group
from shoptrail.session import materialize
from shoptrail.settings import SEED
from shoptrail.sources.schemas import RECOMMENDATION
from shoptrail.sources.tables import create_empty_df

MAX_CELLS = 2048

# Number of users sampled to tune the probe count.
TUNING_SAMPLE_USERS = 1000

_KMEANS_ITERATIONS = 6

# A cell's best score is estimated as its centroid's score plus this fraction of its radius.
_CELL_RADIUS_FACTOR = 0.3


@dataclass(frozen=True)
class CellStats:
    """Each cell's centroid, expected score margin of its best product over the centroid, and product count."""

    centres: np.ndarray
    reach: np.ndarray
    sizes: np.ndarray

    def by_promise(self, user_factors: pa.Array) -> np.ndarray:
        """Return all cell ids for each user, sorted by estimated best score in descending order."""
        return np.argsort(
            -(unit_vectors(to_matrix(user_factors)) @ self.centres.T + self.reach),
            axis=1,
            kind="stable",
        )


@dataclass(frozen=True)
class CellIndex:
    """An IVF index of materialized ``products`` with their cell and shard, ordered by cell."""

    products: DataFrame
    cells: CellStats
    shard_size: int

    def probes_for(self, users: DataFrame, n: int, recall: float) -> int:
        """Estimate the probe count needed to reach ``recall`` of the exact top ``n``, using a sample of ``users``."""
        nonzero_users = users.filter(exists("factors", lambda value: value != 0))
        sampled_users = materialize(
            sample_n_per_group(nonzero_users, "user_id", TUNING_SAMPLE_USERS, SEED)
        )
        exact_top_n = broadcast(
            materialize(
                scoring.recommend_top_n(Factors(sampled_users, self.products), n=n)
            )
        )
        cells = (
            self.products.join(exact_top_n, "product_id")
            .groupBy("user_id")
            .agg(collect_list("cell").alias("cells"))
        )
        if not (
            ground_truth := sampled_users.join(cells, "user_id").toArrow()
        ).num_rows:
            return 1
        cell_ranks = self.cells.by_promise(ground_truth["factors"]).argsort(axis=1)
        return 1 + int(
            np.quantile(
                np.take_along_axis(cell_ranks, to_matrix(ground_truth["cells"]), 1),
                recall,
                method="higher",
            )
        )

    def recommend(
        self, users: DataFrame, exclude: DataFrame | None, n: int, num_probes: int
    ) -> DataFrame:
        """Return each user's top ``n`` from ``num_probes`` cells, probing more if needed to find ``n`` unseen products."""
        query_users = scoring.users_with_seen(Factors(users, self.products), exclude)
        schema = f"{query_users.schema.toDDL()}, shard int, cells array<int>"
        shard_queries = query_users.mapInArrow(
            partial(_plan_probes, self.cells, self.shard_size, n, num_probes), schema
        )
        candidates = scoring.search_shards(
            shard_queries, self.products, users.count(), n, Shard.best_in_cells
        )
        return scoring.unseen_lists(scoring.rank_candidates(candidates, n))


def build_index(
    products: DataFrame, shard_size: int = scoring.PRODUCTS_PER_SHARD
) -> CellIndex:
    """Build the index with a few k-means iterations over all product vectors. ``products`` must be stored and non-empty."""
    products = products.select("product_id", "factors")
    seeds = sample_n_per_group(
        products, "product_id", min(3 * math.isqrt(products.count()), MAX_CELLS), SEED
    )
    means = to_matrix(seeds.toArrow().sort_by("product_id")["factors"]).astype(
        np.float64
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids, shape = means, (len(means), means.shape[1] + 2)
        sizes, means, scatter = geometry.describe(
            sum_over_batches(products, partial(_cluster_moments, centroids), shape)
        )
        means = np.where(sizes[:, None] > 0, means, centroids)

    @arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_nearest_centroids(to_matrix(vectors), centroids), pa.int32())

    sharded_products = scoring.cut_into_shards(
        products.withColumn("cell", assign_cell("factors")), ["cell"], shard_size
    )
    cell_counts = sharded_products.groupBy("cell").count().toArrow()
    sizes = np.bincount(
        cell_counts["cell"], cell_counts["count"], len(centroids)
    ).astype(np.int64)
    margins = np.where(
        sizes > 0,
        _CELL_RADIUS_FACTOR * np.sqrt(scatter / np.maximum(sizes, 1)),
        -np.inf,
    )
    return CellIndex(sharded_products, CellStats(means, margins, sizes), shard_size)


def approx_recommend_top_n(
    factors: Factors,
    exclude: DataFrame | None = None,
    n: int = scoring.LIST_LENGTH,
    recall: float = 0.98,
    shard_size: int = scoring.PRODUCTS_PER_SHARD,
) -> DataFrame:
    """Approximate ``scoring.recommend_top_n`` by scoring each user against a fraction of the catalogue.

    The probe count is tuned on a sample of users to reach roughly the target ``recall``.
    Lists have the same length as in the exact search, and their scores are exact.
    """
    if factors.products.isEmpty():
        return create_empty_df(factors.users.sparkSession, RECOMMENDATION)
    index = build_index(factors.products, shard_size)
    return index.recommend(
        factors.users, exclude, n, index.probes_for(factors.users, n, recall)
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = iter_slices(len(vectors), SCORES_AT_ONCE // len(centroids))
    return np.concatenate(
        [geometry.nearest(vectors[chunk], centroids) for chunk in chunks]
    )


def _cluster_moments(centroids: np.ndarray, products: pa.RecordBatch) -> np.ndarray:
    vectors = to_matrix(products["factors"]).astype(np.float64)
    return geometry.moments(
        vectors, _nearest_centroids(vectors, centroids), len(centroids)
    )


def _plan_probes(
    cells: CellStats,
    shard_size: int,
    n: int,
    num_probes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per user and shard, listing the cells to probe there. A large cell can span several shards."""
    cell_ends = np.cumsum(cells.sizes)
    segment_starts = np.union1d(
        cell_ends - cells.sizes, np.arange(0, cell_ends[-1], shard_size)
    )
    segment_starts = segment_starts[segment_starts < cell_ends[-1]]
    segment_cells = np.searchsorted(cell_ends, segment_starts, "right").astype(np.int32)
    segment_shards = segment_starts // shard_size
    for users in (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(len(batch), SCORES_AT_ONCE // len(segment_starts))
    ):
        probe_order = cells.by_promise(users["factors"])
        preceding_counts = (
            np.cumsum(cells.sizes[probe_order], axis=1) - cells.sizes[probe_order]
        )
        min_candidates = n + users["seen"].value_lengths().fill_null(0).to_numpy()
        is_probed = np.empty(probe_order.shape, bool)
        np.put_along_axis(
            is_probed,
            probe_order,
            (np.arange(probe_order.shape[1]) < num_probes)
            | (preceding_counts < min_candidates[:, None]),
            1,
        )
        rows, segments = np.nonzero(is_probed[:, segment_cells])
        shards = segment_shards[segments]
        bounds = np.flatnonzero(
            np.r_[True, (np.diff(rows) != 0) | (np.diff(shards) != 0), True]
        ).astype(np.int32)
        shard_queries = users.take(rows[bounds[:-1]]).append_column(
            "shard", pa.array(shards[bounds[:-1]], pa.int32())
        )
        yield shard_queries.append_column(
            "cells", pa.ListArray.from_arrays(bounds, segment_cells[segments])
        )
