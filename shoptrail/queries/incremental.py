"""Tables that are built from the event log and then updated incrementally from the event feed."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import star
from shoptrail.plans.incremental import IncrementalSilver
from shoptrail.queries.shop import LOG_SETTINGS, ShopDataset, open_warehouse


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge each feed batch into the silver events table and return the final table."""
    shop = ShopDataset(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    silver = IncrementalSilver(warehouse, LOG_SETTINGS)
    silver.apply("log", shop.bronze)
    silver.apply_feed(shop.read("event_feed"))
    return warehouse.read("silver_events")


def late_day_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill the days affected by the feed and return a before/after report per day."""
    shop = ShopDataset(spark, data_dir)
    silver = IncrementalSilver(open_warehouse(spark, location), LOG_SETTINGS)
    silver.apply("log", shop.bronze)
    return silver.backfill("feed", shop.read("event_feed"))


def dim_user_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the user dimension batch by batch, and tell what happened to each user."""
    return star.detect_user_changes(
        *_build_and_apply_feed(spark, data_dir, location, "dim_user")
    )


def dim_product_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the product dimension batch by batch, marking new and relabelled products."""
    return star.detect_product_changes(
        *_build_and_apply_feed(spark, data_dir, location, "dim_product")
    )


def fact_purchases_append(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append each batch's new purchases to the fact table, preserving existing surrogate keys."""
    shop = ShopDataset(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    silver = IncrementalSilver(warehouse, LOG_SETTINGS, follow=["fact_purchases"])
    silver.apply("log", shop.bronze)
    silver.apply_feed(shop.read("event_feed"))
    return warehouse.read("fact_purchases")


def _build_and_apply_feed(
    spark: SparkSession, data_dir: str, location: str | None, name: str
) -> tuple[DataFrame, DataFrame]:
    """Build a gold table from the event log and return its snapshots before and after applying the feed."""
    shop = ShopDataset(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    table = warehouse.table(name)
    silver = IncrementalSilver(warehouse, LOG_SETTINGS, follow=[name])
    silver.apply("log", shop.bronze)
    before_df = table.read()
    silver.apply_feed(shop.read("event_feed"))
    return before_df, table.read()
