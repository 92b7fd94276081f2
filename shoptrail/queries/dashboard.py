"""Dashboard queries: metrics, filter options and pages."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import pages, reports, segments, slicing
from shoptrail.queries.shop import ShopDataset, open_warehouse
from shoptrail.session import materialize
from shoptrail.sources.schemas import EVENT


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, purchase count, revenue and conversion rate."""
    return reports.headline_kpis(ShopDataset(spark, data_dir).events)


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, user count, order count and average order value."""
    return reports.summary_kpis(ShopDataset(spark, data_dir).sales("user_id"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and order count per day."""
    return reports.daily_revenue(ShopDataset(spark, data_dir).sales("event_date"))


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned events by event type."""
    return reports.funnel_counts(ShopDataset(spark, data_dir).events)


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by revenue."""
    return reports.top_brands(ShopDataset(spark, data_dir).sales("brand"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by purchase count."""
    return reports.top_categories(ShopDataset(spark, data_dir).sales("category_level1"))


def category_options_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category filter options for each selectable brand."""
    return pages.category_options_by_brand(ShopDataset(spark, data_dir).events)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked options for the four dashboard filters."""
    shop = ShopDataset(spark, data_dir)
    return pages.filter_options(shop.events, shop.customers)


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine KPIs, top brands, top categories and cluster sizes into one table."""
    shop = ShopDataset(spark, data_dir)
    sales = materialize(shop.sales("user_id", *slicing.PRODUCT_FILTERS))
    return pages.business_summary(
        sales, shop.labels.join(sales.filter("is_purchase = 1"), "user_id", "left_semi")
    )


def slice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events that match each saved filter selection."""
    shop = ShopDataset(spark, data_dir)
    segmented_events = slicing.with_segments(shop.events, shop.customers)
    filtered_events = slicing.events_by_selection(
        segmented_events, shop.read("report_filters")
    )
    return filtered_events.select("filter_id", *EVENT, "event_date", "category_level1")


def slice_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that match each saved filter selection."""
    customers = _selected_customers(spark, data_dir)
    return customers.select(
        "filter_id",
        "user_id",
        "cluster_no",
        "cluster_label",
        "rfm_score",
        "rfm_segment",
    )


def customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 5000 customers per saved filter selection for the scatter plot."""
    return segments.sample_customers(
        _selected_customers(spark, data_dir), by=["filter_id"]
    )


def overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four panels of the overview page for each saved filter selection."""
    shop = ShopDataset(spark, data_dir)
    group_cols = ["user_id", "event_date", "event_type", *slicing.PRODUCT_FILTERS]
    activity = materialize(reports.roll_up(shop.events, group_cols))
    return pages.build_overview_page(
        activity, shop.customers_in(activity), shop.read("report_filters")
    )


def segments_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two panels of the segments page for each saved filter selection."""
    shop = ShopDataset(spark, data_dir)
    sales = materialize(shop.sales("user_id", "event_date", *slicing.PRODUCT_FILTERS))
    return pages.build_segments_page(
        shop.customers_in(sales), sales, shop.read("report_filters")
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish precomputed KPIs for every combination of the four filters."""
    shop = ShopDataset(spark, data_dir)
    cube = pages.dashboard_cube(shop.events_in_small_tasks, shop.customers)
    return open_warehouse(spark, location).publish("dashboard_cube", cube)


def _selected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopDataset(spark, data_dir)
    return slicing.customers_by_selection(
        shop.customers, shop.interests, shop.read("report_filters")
    )
