"""Access to a shop's input tables and the derived DataFrames shared across queries."""

from dataclasses import replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import cleaning, entities, reports, rfm, segments, star
from shoptrail.operators.combining import union_by_name
from shoptrail.operators.factors import Factors, filter_valid_vectors
from shoptrail.operators.interactions import interaction_scores
from shoptrail.plans.models import materialize_buyer_features
from shoptrail.session import materialize
from shoptrail.settings import Settings
from shoptrail.sources import schemas
from shoptrail.sources.warehouse import Warehouse

# Date range of the event log, and the same range extended to cover the event feed.
LOG_SETTINGS = Settings(first_day=date(2019, 11, 1), last_day=date(2019, 11, 30))
FEED_SETTINGS = replace(LOG_SETTINGS, last_day=date(2019, 12, 4))

# Dimension of the externally supplied user and product embeddings.
EMBEDDING_DIM = 32

INPUT_SCHEMAS = {
    "bronze_events_raw": schemas.EVENT,
    "event_feed": schemas.DELIVERY,
    "buyer_labels": schemas.BUYER_LABEL,
    "user_vectors": schemas.USER_VECTOR,
    "product_vectors": schemas.PRODUCT_VECTOR,
    "user_lookups": schemas.USER_LOOKUP,
    "report_filters": schemas.SELECTION,
}


def open_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    """Open the warehouse at ``location``, or create a scratch one in the checkpoint directory."""
    return Warehouse(spark, location) if location else Warehouse.scratch(spark)


class ShopDataset:
    """Reads input tables from ``<data_dir>/<name>.parquet`` and memoizes derived DataFrames.

    Args:
        with_feed: Whether to include the incremental event feed in the event log.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, *, with_feed: bool = False
    ) -> None:
        self._spark, self._data_dir = spark, data_dir
        self._logs = (
            ["bronze_events_raw", "event_feed"] if with_feed else ["bronze_events_raw"]
        )
        self._period = FEED_SETTINGS if with_feed else LOG_SETTINGS

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self._spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[name])).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    def sales(self, *columns: str) -> DataFrame:
        """Return cleaned purchases, plus a null-price row for each value of ``columns`` in non-purchase events."""
        return cleaning.clean_sales(self.bronze, columns, self._period.max_events)

    def spending_in(self, activity: DataFrame) -> DataFrame:
        """Compute each buyer's recency, frequency, spend and order value from sales or a user/date rollup."""
        last_seen = F.max("event_date").alias("last_seen_date")
        user_totals = activity.groupBy("user_id").agg(
            last_seen, *reports.additive_measures(activity)
        )
        return materialize(entities.buyer_spending(user_totals, self._period.last_day))

    def customers_in(self, activity: DataFrame) -> DataFrame:
        """Compute ``customers`` from already materialized activity to avoid rescanning the event log."""
        return segments.join_cluster_labels(
            rfm.score_buyers(self.spending_in(activity)), self.labels
        )

    @cached_property
    def bronze(self) -> DataFrame:
        """The raw event log."""
        return union_by_name(
            self.read(name).select(*schemas.EVENT) for name in self._logs
        )

    @cached_property
    def labels(self) -> DataFrame:
        """The precomputed cluster assignment of each labeled user."""
        return self.read("buyer_labels")

    @cached_property
    def events(self) -> DataFrame:
        """The cleaned events."""
        return cleaning.clean_events(self.bronze, self._period.max_events)

    @cached_property
    def events_in_small_tasks(self) -> DataFrame:
        """The cleaned events in small partitions, for memory-intensive per-user processing."""
        partition_fn = partial(cleaning.in_small_tasks, self.bronze.count())
        return cleaning.clean_events(self.bronze, self._period.max_events, partition_fn)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return star.dim_product(entities.product_summary(self.events))

    @cached_property
    def features(self) -> DataFrame:
        """The feature table for all users."""
        return entities.customer_features(
            entities.user_summary(self.events), self._period.last_day
        )

    @cached_property
    def buyers(self) -> DataFrame:
        """The six model features of all buyers, materialized."""
        return materialize_buyer_features(self.features)

    @cached_property
    def labeled_buyers(self) -> DataFrame:
        """Buyer features joined with cluster labels, excluding unlabeled buyers."""
        return segments.join_cluster_labels(self.buyers, self.labels)

    @cached_property
    def buyer_spending(self) -> DataFrame:
        """Recency, frequency, spend and order value of all buyers, materialized."""
        return self.spending_in(self.sales("user_id", "event_date"))

    @cached_property
    def scored_buyers(self) -> DataFrame:
        """``buyer_spending`` with the RFM scores and segment."""
        return rfm.score_buyers(self.buyer_spending)

    @cached_property
    def customers(self) -> DataFrame:
        """The buyers who have both an RFM segment and a cluster label."""
        return segments.join_cluster_labels(self.scored_buyers, self.labels)

    @cached_property
    def interactions(self) -> DataFrame:
        """The interaction score of each observed user-product pair."""
        return interaction_scores(self.events)

    @cached_property
    def touched(self) -> DataFrame:
        """The user-product pairs of ``interactions`` without scores, so event deduplication is not needed."""
        return self.events.select("user_id", "product_id").distinct()

    @cached_property
    def interests(self) -> DataFrame:
        """Each user's distinct combinations of brand and top-level category."""
        return self.events.select("user_id", "brand", "category_level1").distinct()

    @cached_property
    def vectors(self) -> Factors:
        """The supplied user and product embeddings, excluding incomplete vectors."""
        vector_dfs = (self.read(name) for name in ("user_vectors", "product_vectors"))
        return Factors(*(filter_valid_vectors(df, EMBEDDING_DIM) for df in vector_dfs))
