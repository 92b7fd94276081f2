"""Approximate aggregations using mergeable sketches."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

# 2^14 registers give a standard error of 0.8% using at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14

# Per-task sketches are merged into this many buckets before the final merge.
_MERGE_BUCKETS = 64


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the exact event count and a HyperLogLog sketch of user IDs per category and day."""
    return events.groupBy("category_level1", "event_date").agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users_sketch"),
    )


def active_users_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return event counts and approximate distinct users per category over an inclusive date range."""
    in_range = sketches.filter(col("event_date").between(first_day, last_day))
    return in_range.groupBy("category_level1").agg(*_merge_sketch_exprs())


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Return event counts and approximate distinct users per category, for each day and overall ('all')."""
    periods = explode(array(col("event_date").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("category_level1", "period")
        .agg(*_merge_sketch_exprs())
    )


def find_heavy_hitter_products(
    events: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find products with more than ``min_share`` of an event type's events, with approximate counts.

    All products above the threshold are returned, and none below half of it. Each task
    keeps a fixed-size frequent-items sketch, so the long tail is never shuffled.
    """
    top_k = math.ceil(2 / min_share)
    # The count error is at most 3.5 / max_items_tracked of the events, which is under a quarter of min_share.
    max_items_tracked = 8 * top_k
    bucket_sketches = (
        events.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("event_type", "lane")
        .agg(
            count("*").alias("events"),
            expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    type_sketches = bucket_sketches.groupBy("event_type").agg(
        F.sum("events").alias("type_events"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_products = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return type_sketches.select(
        "event_type", top_products.alias("product_id", "approx_events"), "type_events"
    ).filter(col("approx_events") > 0.75 * min_share * col("type_events"))


def _merge_sketch_exprs() -> list[Column]:
    approx_users = hll_sketch_estimate(hll_union_agg("users_sketch"))
    return [F.sum("events").alias("events"), approx_users.alias("approx_users")]
