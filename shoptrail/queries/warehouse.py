"""Warehouse queries: single-table builds, full builds and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import entities, quality, star
from shoptrail.plans import build
from shoptrail.plans.questions import run_query
from shoptrail.plans.refresh import refresh
from shoptrail.queries.shop import (
    FEED_SETTINGS,
    INPUT_SCHEMAS,
    LOG_SETTINGS,
    ShopDataset,
    open_warehouse,
)
from shoptrail.sources.warehouse import Warehouse

PURCHASES_BY_WEEKEND_CATEGORY_AND_TIER = """
    SELECT is_weekend, category_level1, buyer_segment,
           count(*) AS purchases,
           count(DISTINCT user_id) AS buyers,
           sum(purchase_price) AS revenue
    FROM product_purchases
    JOIN dim_date USING (date_id)
    JOIN dim_user USING (user_id)
    WHERE date_day BETWEEN :first_day AND :last_day
    GROUP BY is_weekend, category_level1, buyer_segment
"""


def silver_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish one row per product with its most frequent attributes, price range and event counts."""
    return _publish_table(
        location,
        "silver_products",
        entities.product_summary(ShopDataset(spark, data_dir).events),
    )


def silver_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish one row per user with their activity period, sessions, event counts and spend."""
    return _publish_table(
        location,
        "silver_users",
        entities.user_summary(ShopDataset(spark, data_dir).events),
    )


def dim_date(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the date dimension for the log's date range, validate its key and warn about out-of-range events."""
    return build.publish_calendar(
        open_warehouse(spark, location),
        ShopDataset(spark, data_dir).bronze,
        LOG_SETTINGS,
    )


def product_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the versioned (SCD Type 2) product dimension, which tracks category and brand changes."""
    return _publish_table(
        location,
        "product_history",
        entities.product_history(ShopDataset(spark, data_dir).events),
    )


def dim_product(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the product dimension and validate its primary key."""
    return _publish_table(
        location, "dim_product", ShopDataset(spark, data_dir).products, key="product_id"
    )


def dim_user(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the user dimension with each user's buyer tier and validate its primary key."""
    users = star.dim_user(entities.user_summary(ShopDataset(spark, data_dir).events))
    return _publish_table(location, "dim_user", users, key="user_id")


def customer_features(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the per-user feature table and validate its primary key."""
    return _publish_table(
        location,
        "customer_features",
        ShopDataset(spark, data_dir).features,
        key="user_id",
    )


def fact_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the cleaned events with gapless surrogate keys assigned in event-time order."""
    return _publish_table(
        location, "fact_events", star.fact_events(ShopDataset(spark, data_dir).events)
    )


def fact_purchases(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the cleaned purchases with gapless surrogate keys assigned in event-time order."""
    return _publish_table(
        location,
        "fact_purchases",
        star.fact_purchases(ShopDataset(spark, data_dir).events),
    )


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for all months that contain a cleaned event."""
    return star.build_event_calendar(ShopDataset(spark, data_dir).events)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct users of each input table as an ingestion audit."""
    shop = ShopDataset(spark, data_dir)
    return quality.table_row_counts(
        {name: shop.read(name) for name in INPUT_SCHEMAS}, users=True
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild and validate all silver and gold tables, and report row counts and failed quality rules."""
    return build.build_warehouse(
        open_warehouse(spark, location),
        ShopDataset(spark, data_dir).bronze,
        LOG_SETTINGS,
    )


def quality_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the warehouse and report the result of each data quality rule."""
    warehouse = open_warehouse(spark, location)
    return build.run_quality_checks(
        warehouse,
        build.build_tables(
            warehouse, ShopDataset(spark, data_dir).bronze, LOG_SETTINGS
        ),
    )


def star_integrity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the warehouse and count orphaned fact rows with no matching user, product or date."""
    return build.check_star_integrity(
        _create_built_warehouse(spark, data_dir, location)
    )


def warehouse_sql(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the warehouse and run a SQL query for purchases by weekend flag, category and buyer tier."""
    params = {"first_day": LOG_SETTINGS.first_day, "last_day": LOG_SETTINGS.last_day}
    return run_query(
        _create_built_warehouse(spark, data_dir, location),
        PURCHASES_BY_WEEKEND_CATEGORY_AND_TIER,
        params,
    )


def refresh_after_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the event feed to bronze, rebuild all tables, retrain both models and return row counts."""
    shop = ShopDataset(spark, data_dir)
    loads = {"log": shop.bronze, "feed": shop.read("event_feed")}
    return refresh(open_warehouse(spark, location), FEED_SETTINGS, loads)


def _publish_table(
    location: str | None, name: str, rows: DataFrame, key: str | None = None
) -> DataFrame:
    with open_warehouse(rows.sparkSession, location).release() as staging:
        published_df = staging.publish(name, rows, presorted=name in build.FACT_TABLES)
        if key is not None:
            quality.validate_primary_key(published_df, key)
    return published_df


def _create_built_warehouse(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    warehouse = open_warehouse(spark, location)
    build.build_tables(warehouse, ShopDataset(spark, data_dir).bronze, LOG_SETTINGS)
    return warehouse
