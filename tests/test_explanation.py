"""Tests for the surrogate random forest and its SHAP values, checked against the Shapley value definition."""

from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, when

from shoptrail.operators.forest import fit_forest
from shoptrail.operators.scaling import FEATURES
from shoptrail.operators.shapley import feature_importance, shap_values
from shoptrail.queries.customers import segment_explanation
from tests.builders import make_buyers_df, collect_sorted

FEATURE_INDICES = range(len(FEATURES))


@pytest.fixture(scope="module")
def forest(shop):
    return fit_forest(shop.labeled_buyers)


@pytest.fixture(scope="module")
def values(forest):
    return shap_values(forest).toPandas()


def expected_probabilities(nodes, point, coalition):
    """Return the forest's expected class probabilities when only the features in ``coalition`` are known."""

    def traverse(node):
        if node.left < 0:
            return np.divide(node.class_weights, sum(node.class_weights))
        left = nodes[node.tree, node.left]
        right = nodes[node.tree, node.right]
        if node.feature in coalition:
            return traverse(left if point[node.feature] <= node.threshold else right)
        return sum(
            sum(child.class_weights) * traverse(child) for child in (left, right)
        ) / sum(node.class_weights)

    return np.mean([traverse(node) for node in nodes.values() if node.id == 0], axis=0)


def test_forest_reproduces_cluster_labels(forest):
    predictions = forest.predictions().toPandas()
    assert (predictions.cluster_no == predictions.predicted_cluster_no).mean() >= 0.85
    assert predictions.probability.between(0.25, 1).all()


def test_values_add_up(values):
    per_cluster = values.groupby(["user_id", "cluster_no"]).agg(
        {"shap": "sum", "base_value": "first", "probability": "first"}
    )
    assert np.allclose(
        per_cluster.base_value + per_cluster.shap,
        per_cluster.probability,
        rtol=0,
        atol=1e-9,
    )
    assert np.allclose(
        per_cluster.groupby("user_id")[["base_value", "probability"]].sum(), 1
    )
    assert np.allclose(values.groupby(["user_id", "feature"]).shap.sum(), 0)


def test_shap_values_match_brute_force_over_all_coalitions(forest, values):
    nodes = {(node.tree, node.id): node for node in forest.nodes()}
    coalitions = [
        frozenset(subset)
        for size in range(len(FEATURE_INDICES) + 1)
        for subset in combinations(FEATURE_INDICES, size)
    ]
    for buyer in forest.buyers.orderBy("user_id").take(2):
        payoffs = {
            coalition: expected_probabilities(nodes, buyer.point, coalition)
            for coalition in coalitions
        }
        for feature_idx, feature in enumerate(FEATURES):
            expected = sum(
                (payoffs[coalition | {feature_idx}] - payoffs[coalition])
                / (
                    len(FEATURE_INDICES)
                    * comb(len(FEATURE_INDICES) - 1, len(coalition))
                )
                for coalition in coalitions
                if feature_idx not in coalition
            )
            actual = values[
                (values.user_id == buyer.user_id) & (values.feature == feature)
            ].sort_values("cluster_no")
            assert actual.shap.to_numpy() == pytest.approx(expected, abs=1e-12)
            assert set(actual.feature_value) == {buyer[feature]}


def test_importance_is_mean_abs_shap_and_recency_ranks_first_for_at_risk(
    forest, values
):
    importance = (
        feature_importance(forest)
        .toPandas()
        .set_index(["cluster_no", "feature"])
        .sort_index()
    )
    assert np.allclose(
        importance.mean_abs_shap,
        values.shap.abs().groupby([values.cluster_no, values.feature]).mean(),
    )
    assert importance[importance.cluster_label == "At risk"].mean_abs_shap.idxmax() == (
        3,
        "recency_days",
    )


def test_segment_explanation_is_consistent_and_reports_cluster_sizes(
    spark, medium_dir, shop
):
    explanation = segment_explanation(spark, medium_dir).toPandas()
    importance = explanation.pivot(
        index="cluster_label", columns="feature", values="mean_abs_shap"
    )
    assert (
        sorted(importance.columns) == sorted(FEATURES)
        and explanation.mean_abs_shap.between(0, 1).all()
    )
    assert (2 * importance.max() <= importance.sum() + 1e-12).all()
    assert importance.loc["At risk"].idxmax() == "recency_days"
    cluster_sizes = shop.labeled_buyers.groupBy("cluster_no").count()
    assert set(zip(explanation.cluster_no, explanation.customers)) == set(
        collect_sorted(cluster_sizes)
    )


def test_unused_features_have_zero_shap_with_two_arbitrary_cluster_numbers(spark):
    # Using an Observation makes the session unserializable, which can break binary classification models.
    spark.range(1).observe(Observation(), count("*")).collect()
    buyers = make_buyers_df(
        spark, np.outer(np.arange(200) % 2, np.eye(len(FEATURE_INDICES))[0])
    )
    labeled = buyers.withColumn(
        "cluster_no", when(col("recency_days") == 0, -4).otherwise(1000)
    )
    forest = fit_forest(labeled, trees=1)
    assert set(collect_sorted(forest.predictions().drop("user_id"))) == {
        (-4, -4, 1.0),
        (1000, 1000, 1.0),
    }
    nonzero_shap = shap_values(forest).where("shap != 0").toPandas()
    assert (set(nonzero_shap.feature), len(nonzero_shap)) == ({"recency_days"}, 400)
    assert np.allclose(
        nonzero_shap.shap, nonzero_shap.probability - nonzero_shap.base_value
    )


@pytest.mark.parametrize("cluster_numbers", [[5], [5, 5, 5], [1, 2]])
def test_values_add_up_for_small_inputs(spark, cluster_numbers):
    buyers = make_buyers_df(
        spark, np.outer(range(len(cluster_numbers)), np.ones(len(FEATURE_INDICES)))
    )
    labeled = buyers.withColumn(
        "cluster_no", lit(cluster_numbers)[col("user_id").cast("int")]
    )
    values = shap_values(fit_forest(labeled)).toPandas()
    assert len(values) == len(cluster_numbers) * len(set(cluster_numbers)) * len(
        FEATURE_INDICES
    )
    test_values_add_up(values)
