"""Shopper behaviour analytics: funnels, retention, traffic patterns and product affinity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    floor,
    inline,
    lag,
    lit,
    posexplode,
    rank,
    row_number,
    size,
    sort_array,
    stack,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from shoptrail.functions.dates import SECONDS_PER_HOUR
from shoptrail.functions.exact import exact_sum
from shoptrail.operators.combining import skew_safe_join
from shoptrail.operators.ordering import top_n_per_group
from shoptrail.operators.reports import roll_up
from shoptrail.session import materialize
from shoptrail.settings import EVENT_TYPES, UNKNOWN


def funnel_conversion(events: DataFrame) -> DataFrame:
    """Compute the event count and conversion rate of each funnel step, and flag the largest drop-off."""
    counts = events.agg(
        *(
            count_if(col("event_type") == event_type).alias(event_type)
            for event_type in EVENT_TYPES
        )
    )
    steps = [
        struct(
            lit(step).alias("step"),
            lit(event_type).alias("event_type"),
            col(event_type).alias("cnt"),
        )
        for step, event_type in enumerate(EVENT_TYPES, start=1)
    ]
    # Unpartitioned windows are safe here: both run over only three rows, one per step.
    previous_count = lag("cnt").over(Window.orderBy("step"))
    drop_off_rank = row_number().over(
        Window.orderBy(desc_nulls_last("drop_off"), "step")
    )
    return (
        counts.select(inline(array(*steps)))
        .withColumn("step_rate", try_divide("cnt", previous_count))
        .withColumn("drop_off", 1 - col("step_rate"))
        .withColumn("is_worst", col("drop_off").isNotNull() & (drop_off_rank == 1))
        .orderBy("step")
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach view, cart and purchase in that order, by session start date.

    A session completes the funnel if and only if a purchase follows the first cart at or
    after its first view, so no self-join is needed. Sessions are also keyed by user, so the
    bot threshold bounds their size even when many users share an invalid session id.
    """

    def event_time_for(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("event_time"))

    next_cart = array_min(
        F.filter("carts", lambda cart_time: cart_time >= col("first_view"))
    )
    sessions = (
        events.filter(col("user_session").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(
            F.min("event_date").alias("session_date"),
            F.min(event_time_for("view")).alias("first_view"),
            collect_set(event_time_for("cart")).alias("carts"),
            F.max(event_time_for("purchase")).alias("last_purchase"),
        )
        .withColumn("next_cart", next_cart)
    )
    purchased_count = count_if(col("last_purchase") >= col("next_cart"))
    return sessions.groupBy("session_date").agg(
        count("*").alias("sessions"),
        count("first_view").alias("viewed"),
        count("next_cart").alias("carted"),
        purchased_count.alias("purchased"),
        (count("last_purchase") - purchased_count).alias("other_purchased"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute active users, buyers, revenue and retention for each first-seen cohort and day with activity."""
    cohort_date = F.min("event_date").over(Window.partitionBy("user_id"))
    # Every user is active on day 0, so the max is the cohort size. A cohort has at most one row per calendar day.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        roll_up(events, ["user_id", "event_date"])
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", datediff("event_date", "cohort_date").alias("days_since")
        )
        .agg(
            count("*").alias("active_users"),
            count_if(col("purchases") > 0).alias("buyers"),
            exact_sum("revenue").alias("revenue"),
        )
        .select(
            "cohort_date",
            "days_since",
            cohort_users.alias("cohort_users"),
            "active_users",
            "buyers",
            "revenue",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def related_products(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each product's top ``n`` related products by session co-occurrence, with confidence and lift.

    The bot threshold bounds the products per session. Pairs are generated in one direction only and
    pre-aggregated map-side, so popular products cause no skew and only partial counts are shuffled.
    """
    by_session = events.filter(col("user_session").isNotNull()).groupBy(
        "user_id", "user_session"
    )
    sessions = materialize(
        by_session.agg(sort_array(collect_set("product_id")).alias("held")).select(
            "held"
        )
    )
    session_counts = materialize(
        sessions.select(explode("held").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    pairs = (
        sessions.select("held", posexplode("held").alias("place", "first"))
        .select(
            "first",
            explode(F.slice("held", col("place") + 2, size("held"))).alias("second"),
        )
        .groupBy("first", "second")
        .agg(count("*").alias("shared_sessions"))
        .selectExpr(
            "stack(2, first, second, second, first) AS (product_id, related_product_id)",
            "shared_sessions",
        )
    )
    top_pairs = materialize(
        top_n_per_group(
            pairs, [desc("shared_sessions"), "related_product_id"], n, by=["product_id"]
        )
    )
    related_counts = session_counts.toDF("related_product_id", "related_count")
    confidence = col("shared_sessions") / col("count")
    return (
        skew_safe_join(
            top_pairs, related_counts, "related_product_id", spread_by="product_id"
        )
        .join(session_counts, "product_id")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * sessions.count() / col("related_count"),
            }
        )
        .select(
            "product_id",
            "rank",
            "related_product_id",
            "shared_sessions",
            "confidence",
            "lift",
        )
    )


def cart_outcomes(
    events: DataFrame, timeout_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Match each distinct cart event to the user's next purchase of that product within the timeout, if any.

    A range join would pair every cart of a high-volume account with each of its purchases.
    Instead, events are bucketed into intervals of ``timeout_seconds``, each purchase is also
    replicated to the previous bucket, and each bucket is scanned once in reverse time order.
    """
    timeout_micros = timeout_seconds * 1_000_000
    is_purchase = col("event_type") == "purchase"
    bucket = floor(unix_seconds("event_time") / timeout_seconds)
    reverse_time_window = (
        Window.partitionBy("user_id", "product_id", "slot")
        .orderBy(desc("event_time"), is_purchase.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_timeout = (
        unix_micros("next_purchase") - unix_micros("event_time") <= timeout_micros
    )
    purchased_at = when(within_timeout, col("next_purchase"))
    return (
        events.filter(col("event_type").isin("cart", "purchase"))
        .select("user_id", "product_id", "event_type", "event_time")
        .distinct()
        .withColumn(
            "slot",
            explode(
                when(is_purchase, array(bucket, bucket - 1)).otherwise(array(bucket))
            ),
        )
        .withColumn(
            "next_purchase",
            F.min(when(is_purchase, col("event_time"))).over(reverse_time_window),
        )
        .filter(~is_purchase)
        .select(
            "user_id",
            "product_id",
            col("event_time").alias("carted_at"),
            purchased_at.alias("purchased_at"),
            purchased_at.isNull().alias("abandoned"),
        )
    )


def view_only_share(events: DataFrame) -> DataFrame:
    """Compute the percentage of users who viewed a product but never added one to the cart."""
    users = events.groupBy("user_id").agg(
        F.max("is_view").alias("viewed"), F.max("is_cart").alias("carted")
    )
    view_only_count = count_if((col("viewed") == 1) & (col("carted") == 0))
    return users.agg(
        count("*").alias("users"),
        view_only_count.alias("view_only"),
        try_divide(100 * view_only_count, count("*")).alias("pct"),
    )


def traffic_by_time(events: DataFrame) -> DataFrame:
    """Rank the 168 hours of the week by event count. Ties share a rank."""
    hourly_counts = events.groupBy("event_dow", "event_hour").agg(
        count("*").alias("events")
    )
    return hourly_counts.withColumn("rank", rank().over(Window.orderBy(desc("events"))))


def category_conversion(events: DataFrame) -> DataFrame:
    """Compute views, purchases and purchases per view for each known top-level category."""
    return (
        events.filter(col("category_level1") != UNKNOWN)
        .groupBy("category_level1")
        .agg(F.sum("is_view").alias("views"), F.sum("is_purchase").alias("purchases"))
        .withColumn("rate", try_divide("purchases", "views"))
    )


def top_product_overlap(products: DataFrame, n: int = 10) -> DataFrame:
    """Compare the top ``n`` products by views with the top ``n`` by purchases."""
    product_cols = ("product_id", "total_views", "total_purchases")
    stacked_counts = stack(
        lit(2), lit("view"), "total_views", lit("purchase"), "total_purchases"
    )
    unpivoted = products.select(
        *product_cols, stacked_counts.alias("list", "cnt")
    ).filter(col("cnt") > 0)
    rank_cols = (
        F.min(when(col("list") == name, col("rank"))).alias(f"{name}_rank")
        for name in ("view", "purchase")
    )
    return (
        top_n_per_group(unpivoted, [desc("cnt"), "product_id"], n, by=["list"])
        .groupBy(*product_cols)
        .agg(*rank_cols, (count("*") == 2).alias("in_both"))
        .select(
            "product_id",
            "view_rank",
            "purchase_rank",
            "total_views",
            "total_purchases",
            "in_both",
        )
    )
