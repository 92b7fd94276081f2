"""Downstream gold tables maintained incrementally from the change sets of ``IncrementalSilver``.

Updates never scan the stored events and write only the rows that a batch changes.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from shoptrail.functions.exact import exact_sum, null_to_zero
from shoptrail.operators import entities, star
from shoptrail.plans.bookkeeping import RunningCounts
from shoptrail.session import run_concurrently, materialize_as_parquet
from shoptrail.settings import Settings
from shoptrail.sources import schemas
from shoptrail.sources.warehouse import Warehouse


class DownstreamTable(ABC):
    """Base class for tables kept in sync with the cleaned events."""

    name: str

    def __init__(self, warehouse: Warehouse, settings: Settings) -> None:
        self._spark, self._settings, self._table = (
            warehouse.spark,
            settings,
            warehouse.table(self.name),
        )

    @abstractmethod
    def start(self, events: DataFrame) -> None:
        """Run the initial load from the cleaned events of the first batch."""

    @abstractmethod
    def update(self, step: int, changes: DataFrame) -> None:
        """Apply a persisted change set. Retrying the latest step is idempotent."""


class _UserAggregateTable(DownstreamTable):
    """One row per user. Distinct day and session counts are not additive, so a state table holds their sets."""

    def __init__(self, warehouse: Warehouse, settings: Settings) -> None:
        super().__init__(warehouse, settings)
        self._activity = warehouse.state_table(self.name, schemas.USER_ACTIVITY)

    def start(self, events: DataFrame) -> None:
        self._activity.replace(entities.user_activity(events))
        self._table.replace(
            self._describe(entities.summarize_activity(self._activity.read()))
        )

    def update(self, step: int, changes: DataFrame) -> None:
        # A user's changes are either all inserts or, for a newly detected bot, deletes of all their events.
        inserts = changes.filter("sign > 0")
        existing = self._activity.read().join(
            inserts.select("user_id").distinct(), "user_id", "left_semi"
        )
        activity = materialize_as_parquet(
            entities.merge_user_activity(
                existing.unionByName(entities.user_activity(inserts))
            ),
            "activity",
        )
        upserts = self._describe(entities.summarize_activity(activity))
        run_concurrently(
            self._spark,
            lambda: self._activity.merge(
                str(step), ["user_id"], remove=changes, add=activity
            ),
            lambda: self._table.merge(
                str(step), ["user_id"], remove=changes, add=upserts
            ),
        )

    @abstractmethod
    def _describe(self, user_summary: DataFrame) -> DataFrame:
        """Transform rows of ``entities.user_summary`` into rows of this table."""


class UserDimension(_UserAggregateTable):
    """Inserts, updates and deletes the rows of dim_user that a batch affects."""

    name = "dim_user"

    def _describe(self, user_summary: DataFrame) -> DataFrame:
        return star.dim_user(user_summary)


class CustomerFeatures(_UserAggregateTable):
    """Inserts, updates and deletes the rows of customer_features that a batch affects."""

    name = "customer_features"

    def _describe(self, user_summary: DataFrame) -> DataFrame:
        return entities.customer_features(user_summary, self._settings.last_day)


class ProductDimension(DownstreamTable):
    """Inserts, updates and deletes the rows of dim_product that a batch affects.

    Every batch touches the best sellers, which account for most of the event log. Products
    are therefore recomputed from running counts per offer instead of rescanning the events.
    """

    name = "dim_product"

    def __init__(self, warehouse: Warehouse, settings: Settings) -> None:
        super().__init__(warehouse, settings)
        key_schema = {
            column: schemas.EVENT[column] for column in entities.OFFER_COLUMNS
        }
        self._offers = RunningCounts(
            self._spark,
            warehouse.state_path(self.name),
            key_schema,
            list(entities.EVENT_COUNT_COLUMNS),
        )

    def start(self, events: DataFrame) -> None:
        self._table.replace(
            self._describe(self._offers.add(0, entities.offer_counts(events)))
        )

    def update(self, step: int, changes: DataFrame) -> None:
        changed_offers = self._offers.add(
            step, entities.offer_counts(changes, col("sign"))
        )
        changed_products = changed_offers.select("product_id").distinct()
        offers = self._offers.totals(step).filter(
            greatest(*entities.EVENT_COUNT_COLUMNS) > 0
        )
        upserts = self._describe(offers).join(
            changed_products, "product_id", "left_semi"
        )
        self._table.merge(str(step), ["product_id"], remove=changed_offers, add=upserts)

    @staticmethod
    def _describe(offers: DataFrame) -> DataFrame:
        return star.dim_product(entities.products_from_offers(offers))


class PurchaseFacts(DownstreamTable):
    """Appends new purchases to fact_purchases and deletes those of newly detected bots.

    Surrogate keys are immutable and never reused, even after a delete.
    """

    name = "fact_purchases"

    def __init__(self, warehouse: Warehouse, settings: Settings) -> None:
        super().__init__(warehouse, settings)
        self._given = RunningCounts(
            self._spark, warehouse.state_path(self.name), {}, ["keys_given"]
        )

    def start(self, events: DataFrame) -> None:
        self._count_keys(0, events)
        self._table.replace(star.fact_purchases(events), presorted=True)

    def update(self, step: int, changes: DataFrame) -> None:
        purchases = changes.filter(col("event_type") == "purchase")
        inserts = purchases.filter(col("sign") > 0)
        deletes = purchases.filter(col("sign") < 0)
        self._count_keys(step, inserts)
        new_facts = star.fact_purchases(
            inserts, first_key=self._given.totals(step - 1).first().keys_given + 1
        )
        self._table.merge(
            str(step), ["user_id"], remove=star.with_date_key(deletes), add=new_facts
        )

    def _count_keys(self, step: int, events: DataFrame) -> None:
        self._given.add(
            step,
            events.agg(count_if(col("event_type") == "purchase").alias("keys_given")),
        )


class DailyRevenue(DownstreamTable):
    """Upserts the days of daily_revenue that a batch changes, and deletes days with no remaining events."""

    name = "daily_revenue"

    def __init__(self, warehouse: Warehouse, settings: Settings) -> None:
        super().__init__(warehouse, settings)
        # Count events per purchase price so that the running totals stay integers.
        key_schema = {"event_date": "date", "paid": "double"}
        self._events = RunningCounts(
            self._spark, warehouse.state_path(self.name), key_schema, ["events"]
        )

    def start(self, events: DataFrame) -> None:
        self._table.replace(
            self._describe(self._count(0, events.withColumn("sign", lit(1))))
        )

    def update(self, step: int, changes: DataFrame) -> None:
        changed_dates = self._count(step, changes).select("event_date").distinct()
        upserts = self._describe(self._events.totals(step)).join(
            changed_dates, "event_date", "left_semi"
        )
        self._table.merge(str(step), ["event_date"], remove=changed_dates, add=upserts)

    def _count(self, step: int, changes: DataFrame) -> DataFrame:
        by_price = changes.groupBy(
            "event_date", entities.purchase_price().alias("paid")
        )
        return self._events.add(step, by_price.agg(F.sum("sign").alias("events")))

    @staticmethod
    def _describe(counts: DataFrame) -> DataFrame:
        order_count = F.sum(when(col("paid").isNotNull(), col("events")))
        by_date = counts.filter(col("events") > 0).groupBy("event_date")
        return by_date.agg(
            exact_sum("paid", times=col("events")).alias("revenue"),
            null_to_zero(order_count).alias("orders"),
        )


DOWNSTREAM_TABLES = {
    table_cls.name: table_cls
    for table_cls in (
        UserDimension,
        CustomerFeatures,
        ProductDimension,
        PurchaseFacts,
        DailyRevenue,
    )
}
