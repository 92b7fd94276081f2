"""Queries for each event log cleaning stage, the rows it removes, and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.operators import cleaning, quality
from shoptrail.operators.combining import union_by_name
from shoptrail.plans.build import build_silver_events
from shoptrail.queries.shop import LOG_SETTINGS, ShopDataset, open_warehouse
from shoptrail.settings import EVENT_TYPES
from shoptrail.sources.schemas import EVENT


def silver_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Clean the event log and write it to the silver event table, partitioned by date."""
    return build_silver_events(
        open_warehouse(spark, location),
        ShopDataset(spark, data_dir).bronze,
        LOG_SETTINGS,
    )


def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with brand and category trimmed, and missing values filled in as unknown."""
    return cleaning.normalize_attributes(ShopDataset(spark, data_dir).bronze)


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass validation, including bot events and duplicates."""
    return cleaning.filter_valid_events(ShopDataset(spark, data_dir).bronze)


def human_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows after bot filtering, including duplicates."""
    return cleaning.filter_human_events(ShopDataset(spark, data_dir).bronze)


def rejected_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the rows that fail validation to a quarantine table, each with its rejection reason."""
    rejected = cleaning.rejected_events(ShopDataset(spark, data_dir).bronze)
    return open_warehouse(spark, location).publish("rejected_events", rejected)


def bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that cleaning removes as bots, with supporting metrics."""
    return cleaning.summarize_bots(ShopDataset(spark, data_dir).bronze)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule per day."""
    return cleaning.cleaning_audit(ShopDataset(spark, data_dir).bronze)


def union_event_batches(
    spark: SparkSession, data_dir: str, event_type: str = "purchase"
) -> DataFrame:
    """Union the raw rows of one event type from the initial load and all later batches, without cleaning."""
    dataset = ShopDataset(spark, data_dir)
    batches = dataset.read("event_feed").select(*EVENT, "batch_no")
    return union_by_name(
        [dataset.bronze, batches], where=col("event_type") == event_type
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a null user_id or product_id, once per null column."""
    return quality.find_null_rows(
        ShopDataset(spark, data_dir).bronze, ["user_id", "product_id"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrecognized event types in the raw log, with their counts."""
    return quality.find_unaccepted_values(
        ShopDataset(spark, data_dir).bronze, "event_type", EVENT_TYPES
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with conflicting attributes and sessions shared by multiple users."""
    events = ShopDataset(spark, data_dir).events
    checks = {
        "product_attributes": ("product_id", "category_code", "brand"),
        "session_owner": ("user_session", "user_id"),
    }
    return union_by_name(
        quality.find_duplicate_values(
            events.select(*columns).distinct(), columns[0]
        ).select(
            lit(name).alias("check_name"), col("value").cast("string"), "n_records"
        )
        for name, columns in checks.items()
    )
