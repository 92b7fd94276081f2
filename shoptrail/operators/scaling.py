"""Z-score standardization of the six buyer behaviour features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop, struct

from shoptrail.functions.exact import null_to_zero

# Features used to fit and explain the clusters.
FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "view_to_cart_rate",
    "cart_to_purchase_rate",
    "avg_order_value",
)


def z_scores(df: DataFrame, features: Sequence[str] = FEATURES) -> list[Column]:
    """Compute feature statistics in one scan of ``df`` and return a z-score expression per feature.

    Nulls are treated as 0, and a constant feature scores 0. Uses the population standard
    deviation, whereas MLlib's StandardScaler uses the sample standard deviation.
    """
    feature_cols = [null_to_zero(name).cast("double") for name in features]
    stats = df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in feature_cols
        )
    ).first()
    return [
        ((col - mean) / stddev if has_variance else lit(0.0)).alias(name)
        for name, col, (mean, stddev, has_variance) in zip(
            features, feature_cols, stats
        )
    ]


def standardize_features(
    buyers: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return user_id and the z-score of each feature."""
    return buyers.select("user_id", *z_scores(buyers, features))


def with_feature_vector(
    buyers: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``point``, the array of z-scores used as model input."""
    return buyers.withColumn("point", array(*z_scores(buyers, features)))
