"""Implicit feedback scores for user-product interactions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from shoptrail.operators.combining import skew_safe_join
from shoptrail.operators.ordering import add_global_row_number, sample_n_per_group
from shoptrail.session import run_concurrently
from shoptrail.settings import SEED

# Weight of each event type in the interaction score.
EVENT_WEIGHTS = {"view": 1, "cart": 3, "purchase": 5}


def interaction_scores(
    events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Return user_id, product_id and interaction_score for every pair with a positive score."""
    event_score = sum(
        col(f"is_{event_type}") * weight for event_type, weight in weights.items()
    )
    scores = events.groupBy("user_id", "product_id").agg(
        F.sum(event_score).alias("interaction_score")
    )
    return scores.filter(col("interaction_score") > 0)


def seen_products(interactions: DataFrame) -> DataFrame:
    """Collect each user's product ids into ``seen``. The bot threshold bounds the array size."""
    return interactions.groupBy("user_id").agg(collect_list("product_id").alias("seen"))


def sample_users(interactions: DataFrame, n: int, seed: int | str = SEED) -> DataFrame:
    """Sample ``n`` users uniformly at random, regardless of how many interactions each has."""
    return sample_n_per_group(
        interactions.select("user_id").distinct(), "user_id", n, seed
    )


def index_interactions(interactions: DataFrame) -> DataFrame:
    """Add contiguous zero-based user_idx and product_idx, in id order, to stored or materialized interactions.

    Both mappings stay distributed. MLlib's StringIndexer would collect all ids on the driver.
    """

    def build_index(entity: str) -> DataFrame:
        ids = interactions.select(f"{entity}_id").distinct()
        return add_global_row_number(ids, ids.columns, f"{entity}_idx", first=0).rows

    users, products = run_concurrently(
        interactions.sparkSession,
        lambda: build_index("user"),
        lambda: build_index("product"),
    )
    indexed = skew_safe_join(
        interactions, products, "product_id", spread_by="user_id"
    ).join(users, "user_id")
    return indexed.select(*interactions.columns, "user_idx", "product_idx")
