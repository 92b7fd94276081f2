"""Dimension and fact tables for the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_add,
    date_format,
    dayofmonth,
    explode,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from shoptrail.functions import dates
from shoptrail.operators.cleaning import add_event_flags
from shoptrail.operators.ordering import add_global_row_number
from shoptrail.sources import schemas

# Maximum purchase count per buyer tier. Users above the highest limit are assigned TOP_TIER.
BUYER_TIERS = {"Viewer Only": 0, "Occasional Buyer": 2, "Regular Buyer": 9}
TOP_TIER = "Heavy Buyer"

# Surrogate keys follow event time. The other columns are tiebreakers that keep keys deterministic across rebuilds.
FACT_SORT_COLUMNS = (
    "event_time",
    "user_id",
    "product_id",
    "event_type",
    "price",
    "user_session",
)


def dim_date(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build the date dimension, with one row per day from ``first_day`` to ``last_day`` inclusive."""
    offsets = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    day = date_add(lit(first_day), col("id").cast("int"))
    return _build_date_attributes(offsets.select(day.alias("date_day")))


def build_event_calendar(events: DataFrame) -> DataFrame:
    """Build ``dim_date`` rows for every month that contains a clean event.

    This prevents orphaned facts, and an outlier timestamp adds only its own month
    rather than all the years in between.
    """
    months = events.select(trunc("event_date", "month").alias("first_day")).distinct()
    days = explode(sequence("first_day", F.last_day("first_day")))
    return _build_date_attributes(months.select(days.alias("date_day")))


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension from ``entities.product_summary``."""
    return products.select(*schemas.DIM_PRODUCT)


def dim_user(users: DataFrame) -> DataFrame:
    """Build the user dimension by adding the buyer tier to ``entities.user_summary``."""
    tier_exprs = (
        when(col("total_purchases") <= max_purchases, tier)
        for tier, max_purchases in BUYER_TIERS.items()
    )
    return users.withColumn("buyer_segment", coalesce(*tier_exprs, lit(TOP_TIER)))


def fact_events(events: DataFrame) -> DataFrame:
    """Build event facts with a gapless, time-ordered surrogate key. Rows come in long runs of consecutive keys."""
    return add_event_flags(_add_fact_keys(events, "event_sk", 1)).select(
        *schemas.FACT_EVENT
    )


def fact_purchases(events: DataFrame, first_key: int = 1) -> DataFrame:
    """Build purchase facts from clean events or event facts, with a separate gapless surrogate key."""
    purchases = events.filter(col("event_type") == "purchase")
    return (
        _add_fact_keys(purchases, "purchase_sk", first_key)
        .withColumnsRenamed({"price": "purchase_price", "event_time": "purchased_at"})
        .select(*schemas.FACT_PURCHASE)
    )


def with_date_key(events: DataFrame) -> DataFrame:
    """Add date_id, the foreign key to ``dim_date`` for the event's UTC date."""
    return events.withColumn("date_id", dates.date_key(dates.utc_date("event_time")))


def detect_user_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two dim_user snapshots and return each user's latest row with its ``change`` type."""
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(col("old.total_events") != col("new.total_events"), "update")
        .otherwise("unchanged")
    )
    return (
        old_df.select("user_id", struct("*").alias("old"))
        .join(new_df.select("user_id", struct("*").alias("new")), "user_id", "full")
        .select(coalesce("new", "old").alias("latest"), change_type.alias("change"))
        .select("latest.*", "change")
    )


def detect_product_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two dim_product snapshots and return ``new_df`` with is_new and attributes_changed flags."""
    attrs = struct("category_code", "brand")
    old_attrs = col("earlier")
    return (
        new_df.join(
            old_df.select("product_id", attrs.alias("earlier")), "product_id", "left"
        )
        .withColumns(
            {
                "is_new": old_attrs.isNull(),
                "attributes_changed": old_attrs.isNotNull() & (old_attrs != attrs),
            }
        )
        .drop("earlier")
    )


def _add_fact_keys(events: DataFrame, key: str, first_key: int) -> DataFrame:
    sort_order = [asc_nulls_last(name) for name in FACT_SORT_COLUMNS]
    return with_date_key(
        add_global_row_number(
            events.select(*FACT_SORT_COLUMNS), sort_order, key, first_key, wide=True
        ).rows
    )


def _build_date_attributes(days: DataFrame) -> DataFrame:
    return days.select(
        dates.date_key("date_day").alias("date_id"),
        "date_day",
        year("date_day").alias("year"),
        month("date_day").alias("month"),
        dayofmonth("date_day").alias("day"),
        dates.day_of_week("date_day").alias("day_of_week"),
        date_format("date_day", "EEEE").alias("day_name"),
        date_format("date_day", "MMMM").alias("month_name"),
        dates.is_weekend("date_day").alias("is_weekend"),
    )
