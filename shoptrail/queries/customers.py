"""Customer queries: RFM scoring, clustering and model explainability."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import clusters, rfm, scaling, segments, shapley
from shoptrail.operators.forest import fit_forest
from shoptrail.plans import models
from shoptrail.queries.shop import ShopDataset, open_warehouse
from shoptrail.session import run_concurrently
from shoptrail.sources.schemas import RFM_SEGMENT


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, frequency and monetary (RFM) scores and segment of each buyer."""
    return ShopDataset(spark, data_dir).scored_buyers.select(*RFM_SEGMENT)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, avoiding a global sort."""
    buyers = ShopDataset(spark, data_dir).buyer_spending
    return rfm.score_buyers(buyers, rfm.approximate_cuts(buyers)).select(*RFM_SEGMENT)


def rfm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers in each RFM segment."""
    return segments.count_by_segment(
        ShopDataset(spark, data_dir).scored_buyers, "rfm_segment"
    )


def rfm_migration(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish RFM scores, replace them with scores that include the feed, and count segment transitions."""
    warehouse = open_warehouse(spark, location)
    _, rescored = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "rfm_segments", ShopDataset(spark, data_dir).scored_buyers
        ),
        lambda: ShopDataset(spark, data_dir, with_feed=True).scored_buyers,
    )
    return models.replace_rfm_scores(warehouse, rescored)


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's share of buyers and share of revenue."""
    shop = ShopDataset(spark, data_dir)
    return segments.revenue_share(
        segments.with_label_or_default(shop.scored_buyers, shop.labels)
    )


def segment_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by the share of their buyers who have been inactive for two weeks."""
    shop = ShopDataset(spark, data_dir)
    return segments.churn_risk(
        segments.with_label_or_default(shop.scored_buyers, shop.labels)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the six buyer features to z-scores."""
    return scaling.standardize_features(ShopDataset(spark, data_dir).buyers)


def labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and cluster of each labeled buyer."""
    return ShopDataset(spark, data_dir).labeled_buyers


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, size and feature means of each labeled cluster."""
    return clusters.cluster_profile(ShopDataset(spark, data_dir).labeled_buyers)


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and averages of each labeled cluster, as shown on the dashboard."""
    return segments.cluster_stats(ShopDataset(spark, data_dir).labeled_buyers)


def customer_segmentation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Score all buyers, group them into four named clusters and publish the result."""
    return models.segment_customers(
        open_warehouse(spark, location), ShopDataset(spark, data_dir).features
    ).rows


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette score for k from 2 to 8, and identify the best k."""
    return clusters.cluster_count_sweep(ShopDataset(spark, data_dir).buyers)


def segmentation_study(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Select the best k from 2 to 8, publish the clusters and explain each buyer's assignment."""
    return models.tune_segmentation(
        open_warehouse(spark, location), ShopDataset(spark, data_dir).features
    ).rows


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores to measure the separation of the labeled clusters."""
    shop = ShopDataset(spark, data_dir)
    return clusters.cluster_silhouette(shop.buyers, shop.labels)


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the existing labels so that cluster IDs stay stable."""
    shop = ShopDataset(spark, data_dir)
    return clusters.warm_start(shop.buyers, shop.labels)


def assign_new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unlabeled buyers to the existing clusters."""
    shop = ShopDataset(spark, data_dir)
    return clusters.assign_new_buyers(shop.buyers, shop.labels)


def surrogate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a surrogate random forest on the cluster labels and score each labeled buyer."""
    return fit_forest(ShopDataset(spark, data_dir).labeled_buyers).predictions()


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values that attribute each labeled buyer's cluster probabilities to the six features."""
    return shapley.shap_values(fit_forest(ShopDataset(spark, data_dir).labeled_buyers))


def segment_explanation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the feature importances of each labeled cluster."""
    shop = ShopDataset(spark, data_dir)
    return models.explain_segments(
        open_warehouse(spark, location), shop.features, shop.labels
    ).rows
