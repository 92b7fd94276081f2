"""Product-level and user-level aggregations of clean events."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    flatten,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
)

from shoptrail.functions.exact import (
    exact_ratio,
    exact_sum,
    null_to_zero,
    rounded_ratio,
)
from shoptrail.operators.cleaning import split_category
from shoptrail.sources import schemas

# Maps each event count column to the flag column it sums.
EVENT_COUNT_COLUMNS = {
    "total_views": "is_view",
    "total_carts": "is_cart",
    "total_purchases": "is_purchase",
}

# Grouping key of an offer: a product with a specific category, brand and price.
OFFER_COLUMNS = ("product_id", "category_code", "brand", "price")


def purchase_price() -> Column:
    """Return the price for purchase events and null for all other events."""
    return when(col("is_purchase") == 1, col("price"))


def offer_counts(events: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count events of each type per offer.

    The whole product table can be derived from these counts. They are additive, so a
    ``weight`` of -1 retracts an event. They also pre-aggregate the events of hot
    products before any shuffle.
    """
    return events.groupBy(*OFFER_COLUMNS).agg(
        *(
            F.sum(col(flag_col) * weight).alias(count_col)
            for count_col, flag_col in EVENT_COUNT_COLUMNS.items()
        )
    )


def products_from_offers(offers: DataFrame) -> DataFrame:
    """Aggregate ``offer_counts`` output to one row per product; see ``product_summary``."""
    event_count = col("total_views") + col("total_carts") + col("total_purchases")
    count_aggs = [
        F.sum(count_col).alias(count_col) for count_col in EVENT_COUNT_COLUMNS
    ]
    variants = offers.groupBy("product_id", "category_code", "brand").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_sum("price", times=event_count).alias("price_sum"),
        F.sum(event_count).alias("total_events"),
        *count_aggs,
    )
    products = variants.groupBy("product_id").agg(
        F.min(struct(-col("total_events"), "category_code", "brand")).alias("usual"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        exact_sum("price_sum").alias("price_sum"),
        F.sum("total_events").alias("total_events"),
        *count_aggs,
    )
    mean_price = exact_ratio(col("price_sum"), col("total_events"))
    enriched = products.withColumns(
        {
            "avg_price": greatest("min_price", least("max_price", mean_price)),
            "category_code": col("usual.category_code"),
            "brand": col("usual.brand"),
        }
    )
    return split_category(enriched).select(*schemas.PRODUCT)


def product_summary(events: DataFrame) -> DataFrame:
    """Return each product's price range, event counts and most frequent category and brand.

    Category and brand come from the most frequent combination, not from the mode of
    each column. Ties are broken by category, then brand, in ascending order.
    """
    return products_from_offers(offer_counts(events))


def product_attributes(events: DataFrame) -> DataFrame:
    """Return the category and brand columns of ``product_summary``."""
    return product_summary(events).select(
        "product_id", "category_code", "category_level1", "category_level2", "brand"
    )


def product_metrics(events: DataFrame) -> DataFrame:
    """Return the price and event count columns of ``product_summary``."""
    return product_summary(events).select(
        "product_id",
        "min_price",
        "max_price",
        "avg_price",
        "total_events",
        *EVENT_COUNT_COLUMNS,
    )


def product_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a product's daily category or brand changes.

    Each day's combination is chosen as in ``product_summary``. valid_to is exclusive, and null for the
    current version. Events are aggregated by day first, so a hot product has at most one row per day in the window.
    """

    def build_aggs(event_count: Column, min_col: str, max_col: str) -> list[Column]:
        return [
            event_count.alias("events"),
            F.min(min_col).alias("min_price"),
            F.max(max_col).alias("max_price"),
        ]

    rollup_aggs = build_aggs(F.sum("events"), "min_price", "max_price")
    date_window, version_window = (
        Window.partitionBy("product_id").orderBy(key)
        for key in ("event_date", "version")
    )
    has_changed = ~col("usual").eqNullSafe(lag("usual").over(date_window))
    return (
        events.groupBy(
            "product_id",
            "event_date",
            struct("category_code", "brand").alias("variant"),
        )
        .agg(*build_aggs(count("*"), "price", "price"))
        .groupBy("product_id", "event_date")
        .agg(
            min_by("variant", struct(-col("events"), "variant")).alias("usual"),
            *rollup_aggs,
        )
        .withColumn("version", count_if(has_changed).over(date_window).cast("int"))
        .groupBy("product_id", "version", "usual.category_code", "usual.brand")
        .agg(F.min("event_date").alias("valid_from"), *rollup_aggs)
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .withColumn("is_current", isnull("valid_to"))
        .select(*schemas.PRODUCT_VERSION)
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Aggregate each user's sets of active days and sessions, event counts and spend.

    The bot threshold bounds the set sizes. Two distinct counts would triple the rows and add a shuffle.
    """
    return events.groupBy("user_id").agg(
        collect_set("event_date").alias("days"),
        collect_set("user_session").alias("sessions"),
        count("*").alias("total_events"),
        *(
            F.sum(flag_col).alias(count_col)
            for count_col, flag_col in EVENT_COUNT_COLUMNS.items()
        ),
        exact_sum(purchase_price()).alias("total_spent"),
    )


def merge_user_activity(partial_activity: DataFrame) -> DataFrame:
    """Merge partial ``user_activity`` aggregates computed from disjoint sets of events."""
    return partial_activity.groupBy("user_id").agg(
        *(
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in ("days", "sessions")
        ),
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("total_events", *EVENT_COUNT_COLUMNS)
        ),
        exact_sum("total_spent").alias("total_spent"),
    )


def summarize_activity(activity: DataFrame) -> DataFrame:
    """Convert ``user_activity`` rows to ``user_summary`` rows."""
    enriched = activity.withColumns(
        {
            "first_seen_date": array_min("days"),
            "last_seen_date": array_max("days"),
            "active_days": size("days").cast("long"),
            "total_sessions": size("sessions").cast("long"),
            "avg_order_value": _ratio_or_zero("total_spent", "total_purchases", 2),
        }
    )
    return enriched.select(*schemas.USER)


def user_summary(events: DataFrame) -> DataFrame:
    """Return each user's active date range, session count, event counts and spend."""
    return summarize_activity(user_activity(events))


def customer_features(users: DataFrame, as_of: date) -> DataFrame:
    """Build the flat feature table for scoring and clustering from ``user_summary`` output.

    Despite their names, first_purchase_date and last_purchase_date are the dates of the
    first and last event of any type, so recency_days counts days since the last activity.
    The two rates may exceed 1, as a purchase needs no cart event and a cart event no view.
    """
    rounded_spend = F.round("total_spent", 2)
    features = users.withColumns(
        {
            "total_spent": rounded_spend,
            "view_to_cart_rate": _ratio_or_zero("total_carts", "total_views", 4),
            "cart_to_purchase_rate": _ratio_or_zero(
                "total_purchases", "total_carts", 4
            ),
            "recency_days": datediff(lit(as_of), "last_seen_date"),
            "frequency": col("total_purchases"),
            "monetary": rounded_spend,
            "first_purchase_date": col("first_seen_date"),
            "last_purchase_date": col("last_seen_date"),
        }
    )
    return features.select(*schemas.CUSTOMER_FEATURES)


def buyers(features: DataFrame) -> DataFrame:
    """Filter to users with at least one purchase, the population used for all scoring and clustering."""
    return features.filter(col("total_purchases") > 0)


def buyer_spending(users: DataFrame, as_of: date) -> DataFrame:
    """Compute buyers' RFM measures and average order value from per-user last_seen_date, purchases and revenue."""
    return users.filter(col("purchases") > 0).select(
        "user_id",
        datediff(lit(as_of), "last_seen_date").alias("recency_days"),
        col("purchases").alias("frequency"),
        F.round("revenue", 2).alias("monetary"),
        _ratio_or_zero("revenue", "purchases", 2).alias("avg_order_value"),
    )


def _ratio_or_zero(numerator: str, denominator: str, scale: int) -> Column:
    return null_to_zero(rounded_ratio(col(numerator), col(denominator), scale))
