"""Tests for exact and approximate RFM scoring."""

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from shoptrail.operators import rfm
from shoptrail.queries.customers import approx_rfm_scores
from tests.builders import make_df, collect_sorted

BUYER_SCHEMA = {
    "user_id": "bigint",
    "recency_days": "int",
    "frequency": "bigint",
    "monetary": "double",
}


def generate_buyers(n, first_id=0):
    rng = np.random.default_rng(n)
    columns = (
        first_id + np.arange(n),
        rng.integers(-1, 300, n),
        rng.geometric(0.6, n),
        rng.integers(1, 50, n) / 4,
    )
    return pd.DataFrame(dict(zip(BUYER_SCHEMA, columns)))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n", [2, 7, 11, 503])
def test_scores_match_pandas_quintiles(spark, n):
    buyers_pdf = generate_buyers(n)
    scored_pdf = (
        rfm.score_buyers(
            make_df(spark, buyers_pdf.itertuples(index=False), BUYER_SCHEMA)
        )
        .toPandas()
        .sort_values("user_id")
    )
    assert list(scored_pdf.r_score) == list(
        5 - pd.qcut(buyers_pdf.recency_days, 5, labels=False)
    )
    for score_col, measure_col in (("f_score", "frequency"), ("m_score", "monetary")):
        assert list(scored_pdf[score_col]) == list(
            1 + pd.qcut(buyers_pdf[measure_col].rank(method="first"), 5, labels=False)
        )


def test_duplicate_recency_cut_points_are_counted_separately(spark):
    buyers_df = make_df(
        spark,
        [(user_id, days, 1, 1.0) for user_id, days in enumerate([0] * 7 + [3, 3, 9])],
        BUYER_SCHEMA,
    )
    assert set(
        collect_sorted(rfm.score_buyers(buyers_df), "recency_days", "r_score")
    ) == {(0, 5), (3, 2), (9, 1)}


@pytest.mark.parametrize("find_cuts", [rfm.exact_cuts, rfm.approximate_cuts])
def test_scores_single_buyer(spark, find_cuts):
    buyers_df = make_df(spark, [(1, 4, 2, 9.5)], BUYER_SCHEMA)
    assert collect_sorted(
        rfm.score_buyers(buyers_df, find_cuts(buyers_df)), "rfm_score", "rfm_segment"
    ) == [(511, "New Customers")]


def test_all_score_combinations_map_to_expected_segments(spark):
    scores_df = make_df(
        spark,
        product(range(1, 6), repeat=3),
        dict.fromkeys(["r_score", "f_score", "m_score"], "int"),
    )
    assert Counter(
        segment
        for (segment,) in collect_sorted(
            rfm.assign_rfm_segments(scores_df), "rfm_segment"
        )
    ) == {
        "Champions": 8,
        "Loyal Customers": 37,
        "New Customers": 20,
        "At Risk": 18,
        "Lost": 20,
        "Potential": 22,
    }


@pytest.mark.parametrize("n", [23, 60_000])
def test_approximate_cuts_are_within_half_percent_rank_error_even_with_ties(spark, n):
    buyers_pdf = generate_buyers(n, first_id=2**62)
    buyers_df = make_df(
        spark, buyers_pdf.itertuples(index=False), BUYER_SCHEMA
    ).repartition(5)
    cuts = rfm.approximate_cuts(buyers_df)
    scored_pdf = rfm.score_buyers(buyers_df, cuts).toPandas()
    max_rank_error = np.ceil(0.005 * n) + 1
    expected_ranks = np.arange(1, 5) * (n - 1) // 5
    for score_col, measure_col in (("f_score", "frequency"), ("m_score", "monetary")):
        ordered_scores = scored_pdf.sort_values([measure_col, "user_id"])[score_col]
        assert ordered_scores.is_monotonic_increasing
        assert (
            np.abs(
                ordered_scores.searchsorted([1, 2, 3, 4], side="right")
                - 1
                - expected_ranks
            ).max()
            <= max_rank_error
        )
    sorted_recency = np.sort(buyers_pdf.recency_days)
    for cut, rank in zip(cuts["recency_days"], expected_ranks, strict=True):
        assert (
            sorted_recency[int(rank - max_rank_error)]
            <= cut.value
            <= sorted_recency[int(rank + max_rank_error)]
        )


def test_approximate_scores_differ_from_exact_only_near_cut_points(
    spark, medium_dir, shop
):
    exact_pdf = shop.scored_buyers.toPandas().set_index("user_id").sort_index()
    approx_pdf = (
        approx_rfm_scores(spark, medium_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert approx_pdf[list(rfm.RFM_MEASURES)].equals(exact_pdf[list(rfm.RFM_MEASURES)])
    for score_col in ("f_score", "m_score"):
        assert (approx_pdf[score_col] - exact_pdf[score_col]).abs().sum() <= 4 * (
            np.ceil(0.005 * len(exact_pdf)) + 1
        )
    assert approx_pdf.sort_values(
        ["recency_days", "r_score"]
    ).r_score.is_monotonic_decreasing
    assert (approx_pdf.rfm_segment == exact_pdf.rfm_segment)[
        approx_pdf.rfm_score == exact_pdf.rfm_score
    ].all()
