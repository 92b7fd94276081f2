"""Streaming jobs that clean and aggregate the live feed.

``deliveries`` is an unordered stream of ``schemas.DELIVERY`` rows. Lateness depends only on a delivery's
own event and arrival times. No watermark is used, because it would also drop on-time rows from delayed
files. Instead, each batch is deduplicated against the stored events of the days it covers.
Bots are not filtered out here.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.dates import hour_start, utc_date
from shoptrail.functions.exact import exact_sum
from shoptrail.operators import cleaning
from shoptrail.operators.combining import null_safe_anti_join
from shoptrail.operators.entities import purchase_price
from shoptrail.operators.segments import with_label_or_default
from shoptrail.plans.updates import upsert_totals, read_duplicate_candidates
from shoptrail.session import materialize, run_concurrently
from shoptrail.settings import EVENT_TYPES
from shoptrail.sources.schemas import EVENT
from shoptrail.sources.versions import VersionedTable
from shoptrail.sources.warehouse import Warehouse, daily_partitioning
from shoptrail.streaming.runner import commit_each_batch

MAX_DELAY = timedelta(hours=24)


def is_late() -> Column:
    """Return a predicate for deliveries that arrived more than ``MAX_DELAY`` after their event time."""
    delay_micros = unix_micros("arrived_at") - unix_micros("event_time")
    return delay_micros > MAX_DELAY // timedelta(microseconds=1)


def is_usable() -> Column:
    """Return a predicate for deliveries that are valid and on time."""
    return cleaning.is_valid() & ~is_late()


def clean_feed(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated clean events to live_events, and rejected rows to set_aside_deliveries with a reason."""

    def route_batch(batch_df: DataFrame, txn: Warehouse, step_id: str) -> None:
        reason = coalesce(cleaning.first_failed_rule(), when(is_late(), "late"))
        rejected_df = batch_df.withColumn("reason", reason).filter(
            col("reason").isNotNull()
        )
        run_concurrently(
            txn.spark,
            lambda: _append_new_events(batch_df, txn.table("live_events")),
            lambda: txn.table("set_aside_deliveries").append(rejected_df, step_id),
        )

    return commit_each_batch(
        deliveries, warehouse, "live_events", route_batch, interval
    )


def hourly_funnel(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain views, carts, purchases and revenue per hour and category in hourly_funnel."""

    def process_batch(batch_df: DataFrame, txn: Warehouse, step_id: str) -> None:
        events = cleaning.add_derived_columns(
            _append_new_events(batch_df, _dedup_state_table(txn, "hourly_funnel"))
        )
        hourly_totals = events.groupBy(
            hour_start("event_time").alias("window_start"), "category_level1"
        ).agg(
            *(
                F.sum(f"is_{event_type}").alias(f"{event_type}s")
                for event_type in EVENT_TYPES
            ),
            exact_sum(purchase_price()).alias("revenue"),
        )
        upsert_totals(
            txn.table("hourly_funnel"),
            step_id,
            ["window_start", "category_level1"],
            hourly_totals,
        )

    return commit_each_batch(
        deliveries, warehouse, "hourly_funnel", process_batch, interval
    )


def cluster_revenue(
    deliveries: DataFrame,
    labels: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain orders, exact distinct buyers and revenue per day and cluster in cluster_revenue.

    A buyer is counted only on their first purchase of the day, so the distinct count is additive across batches.
    """
    buyer_day_key = [utc_date("event_time").alias("event_date"), "user_id"]

    def process_batch(batch_df: DataFrame, txn: Warehouse, step_id: str) -> None:
        committed_state = _dedup_state_table(warehouse, "cluster_revenue")
        purchases = _append_new_events(
            batch_df, _dedup_state_table(txn, "cluster_revenue")
        )
        known_buyers = committed_state.read(
            committed_state.partitions_of(purchases)
        ).select(*buyer_day_key, lit(True).alias("known"))
        buyer_totals = (
            purchases.groupBy(*buyer_day_key)
            .agg(count("*").alias("orders"), exact_sum("price").alias("revenue"))
            .join(known_buyers.distinct(), ["event_date", "user_id"], "left")
        )
        keys = ["event_date", "cluster_label"]
        by_cluster = with_label_or_default(buyer_totals, labels).groupBy(*keys)
        daily_totals = by_cluster.agg(
            F.sum("orders").alias("orders"),
            count_if(isnull("known")).alias("buyers"),
            exact_sum("revenue").alias("revenue"),
        )
        upsert_totals(txn.table("cluster_revenue"), step_id, keys, daily_totals)

    purchase_deliveries = deliveries.filter(col("event_type") == "purchase")
    return commit_each_batch(
        purchase_deliveries, warehouse, "cluster_revenue", process_batch, interval
    )


def quality_monitor(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of invalid and late deliveries per arrival hour in feed_quality."""
    failure_conditions = {
        "null_user": col("user_id").isNull(),
        "null_product": col("product_id").isNull(),
        "bad_type": ~col("event_type").isin(*EVENT_TYPES),
        "invalid": ~cleaning.is_valid(),
        "late": is_late(),
    }

    def process_batch(batch_df: DataFrame, txn: Warehouse, step_id: str) -> None:
        hourly_counts = batch_df.groupBy(
            hour_start("arrived_at").alias("window_start")
        ).agg(
            count("*").alias("deliveries"),
            *(count_if(cond).alias(name) for name, cond in failure_conditions.items()),
        )
        upsert_totals(
            txn.table("feed_quality"), step_id, ["window_start"], hourly_counts
        )

    return commit_each_batch(
        deliveries, warehouse, "feed_quality", process_batch, interval
    )


def _dedup_state_table(warehouse: Warehouse, job_name: str) -> VersionedTable:
    return warehouse.state_table(job_name, EVENT, daily_partitioning("event_time"))


def _append_new_events(batch_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Normalize and deduplicate the batch's usable events, then append and return those not already in ``table``."""
    usable_df = batch_df.filter(is_usable())
    deduped_df = cleaning.dedup_events(cleaning.normalize_attributes(usable_df))
    new_events = materialize(
        null_safe_anti_join(
            deduped_df, read_duplicate_candidates(table, usable_df), list(EVENT)
        )
    )
    table.append(new_events)
    return new_events
