"""Shopper behaviour queries, computed exactly or approximated with sketches."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import behaviour, entities, sketches
from shoptrail.queries.shop import ShopDataset, open_warehouse


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view-to-cart-to-purchase conversion rates and the step with the largest drop-off."""
    return behaviour.funnel_conversion(ShopDataset(spark, data_dir).events)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that reach the view, cart and purchase steps in that order."""
    return behaviour.session_funnel(ShopDataset(spark, data_dir).events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention, buyer counts and revenue over time for each daily cohort of new users."""
    return behaviour.cohort_retention(ShopDataset(spark, data_dir).events)


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related products for each product, by co-occurrence within a session."""
    return behaviour.related_products(ShopDataset(spark, data_dir).events)


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cart in the event log as purchased within an hour or abandoned."""
    return behaviour.cart_outcomes(ShopDataset(spark, data_dir).events)


def view_only_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of users who view products but never add one to the cart."""
    return behaviour.view_only_share(ShopDataset(spark, data_dir).events)


def traffic_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the week by traffic."""
    return behaviour.traffic_by_time(ShopDataset(spark, data_dir).events)


def top_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ten most viewed products with the ten most purchased."""
    return behaviour.top_product_overlap(
        entities.product_metrics(ShopDataset(spark, data_dir).events)
    )


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases per view for each category."""
    return behaviour.category_conversion(ShopDataset(spark, data_dir).events)


def approx_active_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a user sketch per category and day, and use them to estimate daily and overall active users."""
    daily_sketches = sketches.daily_user_sketches(ShopDataset(spark, data_dir).events)
    return sketches.active_users_by_period(
        open_warehouse(spark, location).publish("active_user_sketches", daily_sketches)
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: products with over 0.2% of views, carts or purchases, with estimated counts."""
    return sketches.find_heavy_hitter_products(ShopDataset(spark, data_dir).events)
