"""Dashboard metrics computed from clean events.

Reports that take ``by`` accept either clean events or their ``roll_up`` output, and are
computed separately for each group of those columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from shoptrail.functions.exact import exact_sum, null_to_zero, rounded_ratio
from shoptrail.operators.entities import purchase_price
from shoptrail.operators.ordering import top_n_per_group
from shoptrail.settings import UNKNOWN

# Maximum number of brands and categories listed in the dashboard filters.
MAX_BRAND_OPTIONS = 100
MAX_CATEGORY_OPTIONS = 50


def roll_up(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate events, purchases and revenue by ``keys``, from clean events or a finer-grained rollup."""
    return activity.groupBy(*keys).agg(*additive_measures(activity))


def additive_measures(activity: DataFrame) -> list[Column]:
    """Return aggregate expressions for events, purchases and revenue over clean events or a rollup."""
    if "revenue" in activity.columns:
        events = F.sum("events")
        purchases = F.sum("purchases")
        revenue = exact_sum("revenue")
    else:
        events = count("*")
        purchases = F.sum("is_purchase")
        revenue = exact_sum(purchase_price())
    return [
        null_to_zero(events).alias("events"),
        null_to_zero(purchases).alias("purchases"),
        revenue.alias("revenue"),
    ]


def headline_kpis(events: DataFrame) -> DataFrame:
    """Return total users, purchases, revenue and conversion rate (purchases as a percentage of all events)."""
    return _grand_totals(events).select(
        col("users").alias("total_users"),
        col("purchases").alias("total_purchases"),
        _rounded_revenue().alias("total_revenue"),
        rounded_ratio(100 * col("purchases"), col("events"), 2).alias(
            "conversion_rate"
        ),
    )


def summary_kpis(events: DataFrame) -> DataFrame:
    """Return revenue, users, orders and average order value. Each purchase event counts as one order."""
    return _grand_totals(events).select(
        _rounded_revenue().alias("revenue"),
        "users",
        col("purchases").alias("orders"),
        rounded_ratio(col("revenue"), col("purchases"), 2).alias("aov"),
    )


def daily_revenue(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue and orders for each day with at least one event."""
    keys = [*by, "event_date"]
    return (
        roll_up(activity, keys)
        .select(*keys, "revenue", col("purchases").alias("orders"))
        .orderBy(*keys)
    )


def funnel_counts(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the event count (cnt) for each event type present, in descending order."""
    keys = [*by, "event_type"]
    counts = roll_up(activity, keys).select(*keys, col("events").alias("cnt"))
    return counts.orderBy(*by, desc("cnt"), "event_type")


def top_brands(activity: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` brands by revenue, rounded to whole dollars before ranking."""
    return _top_n_by_measure(activity, "brand", F.round("revenue"), "revenue", n, by)


def top_categories(
    activity: DataFrame, n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` top-level categories with the most purchases."""
    return _top_n_by_measure(
        activity, "category_level1", col("purchases"), "purchases", n, by
    )


def brand_options(
    activity: DataFrame, n: int = MAX_BRAND_OPTIONS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` brands with the most events (cnt) of any type."""
    return _top_n_by_measure(activity, "brand", col("events"), "cnt", n, by)


def category_options(
    activity: DataFrame, n: int = MAX_CATEGORY_OPTIONS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` top-level categories with the most events (cnt) of any type."""
    return _top_n_by_measure(activity, "category_level1", col("events"), "cnt", n, by)


def _top_n_by_measure(
    activity: DataFrame,
    key: str,
    measure: Column,
    alias: str,
    n: int,
    by: Sequence[str],
) -> DataFrame:
    """Rank the top ``n`` values of ``key`` by ``measure``, excluding UNKNOWN and breaking ties by ascending key."""
    totals = roll_up(activity.filter(col(key) != UNKNOWN), [*by, key]).select(
        *by, key, measure.alias(alias)
    )
    return top_n_per_group(totals, [desc(alias), key], n, by).select(
        *by, "rank", key, alias
    )


def _grand_totals(events: DataFrame) -> DataFrame:
    per_user = roll_up(events, ["user_id"])
    return per_user.agg(count("*").alias("users"), *additive_measures(per_user))


def _rounded_revenue() -> Column:
    return when(col("purchases") > 0, F.round("revenue"))
