"""Tests for matrix factorisation, top-N scoring and evaluation against brute-force NumPy references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from shoptrail.operators.factors import Factors
from shoptrail.operators.interactions import index_interactions
from shoptrail.plans.models import recommend_products, tune_recommender
from shoptrail.sources import schemas
from tests.builders import at, make_df, collect_sorted
from tests.compare import assert_same_rows

PAIR_SCHEMA = {"user_id": "bigint", "product_id": "bigint"}
SCORED_PAIR_SCHEMA = {**PAIR_SCHEMA, "interaction_score": "bigint"}

# Use few distinct values so that ties, duplicates and zero vectors are common.
SMALL_VECTORS = arrays(
    np.float32,
    st.tuples(st.integers(1, 40), st.just(3)),
    elements=st.sampled_from([-1, 0, 2]),
)


def solve_weighted_least_squares(scores, fixed_factors):
    """Return the regularised weighted least-squares solution for each row of a dense score matrix."""
    ridge = 0.1 * np.eye(fixed_factors.shape[1])
    normal_matrices = (
        ridge + (fixed_factors.T * np.maximum(row, 1)) @ fixed_factors for row in scores
    )
    return np.array(
        [
            np.linalg.solve(matrix, row @ fixed_factors)
            for matrix, row in zip(normal_matrices, scores)
        ]
    )


def weighted_squared_error(scores, user_factors, product_factors):
    return (
        np.maximum(scores, 1)
        * np.square((scores > 0) - user_factors @ product_factors.T)
    ).sum()


def collect_ids_and_matrix(vectors_df):
    ids, factors = zip(*collect_sorted(vectors_df))
    return list(ids), np.array(factors)


def create_factors(spark, user_factors, product_factors):
    return Factors(
        make_df(spark, enumerate(user_factors.tolist()), schemas.USER_VECTOR),
        make_df(spark, enumerate(product_factors.tolist()), schemas.PRODUCT_VECTOR),
    )


def test_indexes_are_dense_and_reversible(shop):
    indexed_df = index_interactions(shop.interactions)
    assert_same_rows(indexed_df.select(*SCORED_PAIR_SCHEMA), shop.interactions)
    for entity in ("user", "product"):
        ids, indexes = zip(
            *sorted(set(collect_sorted(indexed_df, f"{entity}_id", f"{entity}_idx")))
        )
        assert indexes == tuple(range(len(set(ids))))


def test_published_recommendations_are_unseen_ranked_and_match_user_categories(
    warehouse, shop
):
    published = recommend_products(warehouse, shop.events, shop.products)
    recs_pdf = published.rows.toPandas().sort_values(["user_id", "rank"])
    interactions_pdf = shop.interactions.toPandas()
    assert (
        list(recs_pdf["rank"])
        == list(range(1, 11)) * interactions_pdf.user_id.nunique()
    )
    assert recs_pdf.groupby("user_id").score.is_monotonic_decreasing.all()
    assert recs_pdf.merge(interactions_pdf).empty
    categories_pdf = (
        shop.products.where("category_code != 'Unknown'")
        .select("product_id", "category_code")
        .toPandas()
    )
    user_categories_pdf = interactions_pdf.merge(categories_pdf)[
        ["user_id", "category_code"]
    ].drop_duplicates()
    assert (
        len(recs_pdf.merge(categories_pdf).merge(user_categories_pdf))
        > len(recs_pdf) / 3
    )
    assert published.row_count == len(recs_pdf)
    assert published.reports["training_fit"][0].recall_at_k > 0.5
    assert [row.product_id for row in published.reports["preview"]] == list(
        recs_pdf.product_id[:10]
    )
