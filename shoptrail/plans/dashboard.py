"""Dashboard page queries over a stored warehouse, for a filter selection or a single user."""

from functools import cached_property

from pyspark.sql import DataFrame

from shoptrail.operators import lookups, pages, reports, segments
from shoptrail.operators.slicing import (
    CUSTOMER_FILTERS,
    Selection,
    slice_customers,
    slice_events,
)
from shoptrail.sources.warehouse import Warehouse

Page = dict[str, DataFrame]

NO_FILTERS = Selection()


class Dashboard:
    """Build dashboard pages, each a mapping from panel name to a lazily evaluated DataFrame.

    All pages read a warehouse snapshot taken at construction. Create a new instance to see later releases.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse.snapshot()

    def home(self) -> Page:
        """Return the headline KPIs."""
        return {"kpis": reports.headline_kpis(self._events)}

    def choices(self, selection: Selection = NO_FILTERS) -> Page:
        """Return the options for the four filters. Categories are limited to the selected brand."""
        return {
            "brand": reports.brand_options(self._events),
            "category_level1": reports.category_options(
                selection.apply(self._events, ["brand"])
            ),
            **{
                name: segments.count_by_segment(self._customers, name)
                for name in CUSTOMER_FILTERS
            },
        }

    def overview(self, selection: Selection = NO_FILTERS) -> Page:
        """Return daily revenue, funnel counts, and the top brands and categories."""
        events = slice_events(self._events, self._customers, selection)
        return {
            "daily_revenue": reports.daily_revenue(events),
            "funnel": reports.funnel_counts(events),
            "top_brands": reports.top_brands(events),
            "top_categories": reports.top_categories(events),
        }

    def segments(self, selection: Selection = NO_FILTERS) -> Page:
        """Return customer segment sizes and averages, and a sample for the scatter plot."""
        customers = slice_customers(self._customers, self._events, selection)
        customers_with_features = customers.join(
            self._warehouse.read("customer_features"), "user_id"
        )
        return {
            "clusters": segments.count_by_segment(customers, "cluster_label"),
            "rfm_segments": segments.count_by_segment(customers, "rfm_segment"),
            "cluster_stats": segments.cluster_stats(customers_with_features),
            "sample": segments.sample_customers(customers_with_features),
        }

    def recommendations(self, user_id: int) -> Page:
        """Return a user's recommended products and segment."""
        recommendations, products = map(
            self._warehouse.read, ("product_recommendations", "dim_product")
        )
        return {
            "products": lookups.user_recommendations(
                recommendations, products, user_id
            ),
            "segment": lookups.user_segment(self._customers, user_id),
        }

    def users(self) -> Page:
        """Return the sorted list of users who have recommendations."""
        recommendations, users = map(
            self._warehouse.read, ("product_recommendations", "dim_user")
        )
        return {"users": lookups.recommendation_users(recommendations, users)}

    def summary(self) -> Page:
        """Return key business metrics as context for a reader or a chat assistant."""
        return {"facts": pages.business_summary(self._events, self._customers)}

    @cached_property
    def _events(self) -> DataFrame:
        return self._warehouse.read("silver_events")

    @cached_property
    def _customers(self) -> DataFrame:
        return self._warehouse.table("customer_segmentation").read()
