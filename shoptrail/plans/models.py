"""Jobs that train the customer and product models and publish their results."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from shoptrail.operators import (
    clusters,
    entities,
    evaluation,
    kmeans,
    lookups,
    rfm,
    scoring,
    segments,
    shapley,
)
from shoptrail.operators.als import AlsSettings, fit_als
from shoptrail.operators.combining import union_by_name
from shoptrail.operators.forest import NUM_TREES, fit_forest
from shoptrail.operators.interactions import interaction_scores, sample_users
from shoptrail.operators.scaling import FEATURES
from shoptrail.session import (
    materialize,
    run_concurrently,
    short_lived_shuffles,
    materialize_as_parquet,
)
from shoptrail.settings import SEED
from shoptrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelJobResult:
    """A model job's output, the row count of its published table, and summary reports for manual review."""

    rows: DataFrame
    row_count: int
    reports: dict[str, list[Row]]


def materialize_buyer_features(features: DataFrame) -> DataFrame:
    """Materialize each buyer's user_id and six features, since training scans them repeatedly."""
    return materialize(
        entities.buyers(features)
        .select("user_id", *FEATURES)
        .hint("rebalance", "user_id")
    )


def segment_customers(
    warehouse: Warehouse,
    features: DataFrame,
    *,
    k: int = len(clusters.CLUSTER_NAMES),
    starts: int = kmeans.STARTS,
    seed: int = SEED,
) -> ModelJobResult:
    """Compute RFM scores and ``k`` k-means clusters for all buyers, and overwrite customer_segmentation."""
    buyers = materialize_buyer_features(features)
    cut_points, clustered = run_concurrently(
        warehouse.spark,
        lambda: rfm.exact_cuts(buyers),
        lambda: clusters.kmeans_clusters(buyers, k, starts, seed),
    )
    return _publish_segments(
        warehouse, rfm.score_buyers(clustered, cut_points), clusters.names_for(k)
    )


def to_cluster_labels(segmentation: DataFrame) -> DataFrame:
    """Project customer_segmentation to user_id, cluster_no and cluster_label."""
    return segmentation.selectExpr("user_id", "cluster AS cluster_no", "cluster_label")


def explain_segments(
    warehouse: Warehouse,
    features: DataFrame,
    labels: DataFrame,
    *,
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> ModelJobResult:
    """Compute SHAP feature importance per cluster and overwrite segment_explanation."""
    labeled = segments.join_cluster_labels(
        entities.buyers(features).select("user_id", *FEATURES), labels
    )
    forest = fit_forest(labeled, trees, seed=seed)
    published_df = warehouse.publish(
        "segment_explanation", shapley.feature_importance(forest)
    )
    return _build_job_result(
        "segment_explanation",
        published_df,
        labels=segments.count_by_segment(forest.buyers, "cluster_label"),
    )


def tune_segmentation(
    warehouse: Warehouse,
    features: DataFrame,
    *,
    ks: Iterable[int] = clusters.SWEPT_COUNTS,
    starts: int = kmeans.STARTS,
    trees: int = 100,
    seed: int = SEED,
) -> ModelJobResult:
    """Sweep over ``ks``, select the k with the best silhouette score, and explain its clusters.

    cluster_count_sweep, customer_segmentation and segment_explanation are overwritten atomically. If no k
    is less than the number of distinct buyers, they are left empty.

    Returns:
        A result whose ``rows`` hold each buyer's k, silhouette and cluster, with the probability,
        base_value and six SHAP values (shap) for that cluster.
    """
    buyers = materialize_buyer_features(features)
    sweep, clustered = clusters.adopt_best(buyers, ks, starts, seed)
    forest = fit_forest(
        clustered.withColumnRenamed("cluster", "cluster_no"), trees, seed=seed
    )
    explainer = shapley.ForestExplainer(forest)
    with warehouse.release() as staging:
        sweep_rows = (
            staging.publish("cluster_count_sweep", sweep).orderBy("k").collect()
        )
        staging.publish("segment_explanation", explainer.importance())
        cluster_names = clusters.numbered_names(
            max((row.k for row in sweep_rows), default=0)
        )
        result = _publish_segments(
            staging, rfm.score_buyers(clustered, rfm.exact_cuts(buyers)), cluster_names
        )
    shap_df = explainer.for_own_cluster().withColumnRenamed("cluster_no", "cluster")
    output_df = shap_df.select(
        "user_id", "k", "silhouette", "cluster", "probability", "base_value", "shap"
    )
    return ModelJobResult(
        output_df, result.row_count, result.reports | {"sweep": sweep_rows}
    )


def replace_rfm_scores(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Overwrite rfm_segments with the new buyer scores and return the migration between segments."""
    previous = warehouse.table("rfm_segments").read()
    return segments.segment_migration(
        previous, warehouse.publish("rfm_segments", scores)
    )


def recommend_products(
    warehouse: Warehouse,
    events: DataFrame,
    products: DataFrame,
    settings: AlsSettings = AlsSettings(),
    *,
    users: int | None = None,
    evaluated_users: int | None = None,
) -> ModelJobResult:
    """Train on all clean events, and replace product_recommendations with ten unseen products per user.

    Args:
        products: The product dimension, for the preview.
        users: Publish for a random sample of this size, as in a first roll-out; by default all.
        evaluated_users: Measure the fit on a random sample of this size; by default all.
    """
    interactions = materialize_as_parquet(interaction_scores(events), "interactions")
    factors = fit_als(interactions, settings)
    publish_sample, eval_sample = samples = [
        (
            None
            if size is None
            else materialize(
                sample_users(interactions, size, f"{purpose}:{settings.seed}")
            )
        )
        for purpose, size in (("recommend", users), ("evaluate", evaluated_users))
    ]
    if all(sample is not None for sample in samples):
        factors = factors.of_users(union_by_name(samples))

    def filter_to_sample(sample: DataFrame | None, df: DataFrame) -> DataFrame:
        return df if sample is None else df.join(sample, "user_id", "left_semi")

    ranked = materialize_as_parquet(
        scoring.rank_products(factors, interactions), "ranked"
    )
    published_df = warehouse.publish(
        "product_recommendations",
        filter_to_sample(publish_sample, scoring.unseen_lists(ranked)),
    )
    return _build_job_result(
        "product_recommendations",
        published_df,
        training_fit=evaluation.fit_of_ranking(
            ranked, filter_to_sample(eval_sample, interactions)
        ),
        preview=lookups.recommendation_preview(published_df, products),
    )


def tune_recommender(
    warehouse: Warehouse,
    events: DataFrame,
    products: DataFrame,
    test_start_date: date,
    candidates: Sequence[AlsSettings],
) -> ModelJobResult:
    """Evaluate ALS settings on a holdout from ``test_start_date``, refit the best on all events, and publish.

    recommender_tuning and product_recommendations are overwritten atomically.

    Returns:
        A result with the tuning trials as ``rows`` and the number of recommendations as ``row_count``.
    """
    with short_lived_shuffles(warehouse.spark), warehouse.release() as staging:
        trials = staging.publish(
            "recommender_tuning",
            evaluation.compare_settings(events, test_start_date, candidates),
        )
        best_settings = candidates[trials.filter("is_best").first().setting_no - 1]
        log.info("chose %s", best_settings)
        result = recommend_products(staging, events, products, best_settings)
    return ModelJobResult(trials, result.row_count, result.reports)


def _publish_segments(
    warehouse: Warehouse, scored: DataFrame, cluster_names: Mapping[int, str]
) -> ModelJobResult:
    published_df = warehouse.publish("customer_segmentation", scored)
    profile = clusters.cluster_profile(
        scored.withColumnRenamed("cluster", "cluster_no"), cluster_names
    ).orderBy("cluster_no")
    return _build_job_result(
        "customer_segmentation",
        published_df,
        clusters=profile,
        rfm_segments=segments.count_by_segment(published_df, "rfm_segment"),
    )


def _build_job_result(
    table_name: str, published_df: DataFrame, **summaries: DataFrame
) -> ModelJobResult:
    actions = (summary.collect for summary in summaries.values())
    row_count, *collected = run_concurrently(
        published_df.sparkSession, published_df.count, *actions
    )
    log.info("%s holds %d rows", table_name, row_count)
    for report_name, rows in zip(summaries, collected):
        for row in rows:
            log.info("%s: %s", report_name, row.asDict())
    return ModelJobResult(published_df, row_count, dict(zip(summaries, collected)))
