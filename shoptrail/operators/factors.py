"""Latent factor vectors for users and products, either fitted here or supplied externally."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, forall, lit, size, struct

from shoptrail.functions.least_squares import Equations, outer_sum
from shoptrail.functions.matrices import from_matrix, sum_over_batches, to_matrix
from shoptrail.operators.combining import skew_safe_join, union_by_name

# L2 regularization strength.
REGULARIZATION = 0.1


@dataclass(frozen=True)
class Factors:
    """User factors (user_id, factors) and product factors (product_id, factors)."""

    users: DataFrame
    products: DataFrame

    def of_users(self, df: DataFrame) -> Factors:
        """Filter the user factors to the users in ``df``, keeping all product factors."""
        return Factors(
            self.users.join(df.select("user_id").distinct(), "user_id", "left_semi"),
            self.products,
        )

    def stacked(self) -> DataFrame:
        """Union the user and product factors into one table of side, id and factors."""
        return union_by_name(
            vectors.select(
                lit(side).alias("side"), col(f"{side}_id").alias("id"), "factors"
            )
            for side, vectors in (("user", self.users), ("product", self.products))
        )


def filter_valid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Keep rows whose ``factors`` array contains exactly ``rank`` values, all finite."""
    all_finite = forall("factors", lambda value: F.abs(value) < float("inf"))
    return vectors.filter((size("factors") == rank) & all_finite)


def fold_in(
    interactions: DataFrame,
    product_factors: DataFrame,
    rank: int,
    regularization: float = REGULARIZATION,
) -> DataFrame:
    """Fit each user's factors with the product factors held fixed, returning user_id and factors.

    Products a user has not interacted with enter the normal equations through one small shared
    Gram matrix, so each user is joined only to their own products, whose number the bot threshold
    bounds. Users with no interactions on a product that has factors are omitted.
    """
    regularized_gram = regularization * np.eye(rank) + sum_over_batches(
        product_factors.select("factors"),
        lambda batch: outer_sum(to_matrix(batch["factors"])),
        (rank, rank),
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user_indices = batch["touched"].value_parent_indices().to_numpy()
            scores, factors = batch["touched"].flatten().flatten()
            vectors = to_matrix(factors).astype(np.float64)
            equations = Equations.of(
                user_indices, np.arange(len(user_indices)), scores.to_numpy(), vectors
            )
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"],
                    "factors": from_matrix(equations.solve(regularized_gram)),
                }
            )

    return (
        skew_safe_join(interactions, product_factors, "product_id", spread_by="user_id")
        .groupBy("user_id")
        .agg(collect_list(struct("interaction_score", "factors")).alias("touched"))
        .mapInArrow(solve_batches, "user_id long, factors array<double>")
    )
