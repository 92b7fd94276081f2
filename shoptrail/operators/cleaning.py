"""Validation, bot filtering, normalisation and deduplication of the raw event log.

The order of the steps matters: bots are detected after validation but before
deduplication, and deduplication runs after normalisation. A user therefore has
at most ``max_events`` clean events, which bounds the size of every downstream
per-user group.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from shoptrail.functions import dates
from shoptrail.functions.exact import null_to_zero
from shoptrail.functions.text import path_level, strip_or_default
from shoptrail.operators.combining import skew_safe_join
from shoptrail.session import materialize
from shoptrail.settings import EVENT_TYPES, MAX_EVENTS_PER_USER, UNKNOWN
from shoptrail.sources.schemas import EVENT

# Maximum number of bot ids to broadcast.
MAX_BROADCAST_BOTS = 100_000

# A task with chained aggregations keeps a hash table for each, using about 1 KB per event in total.
EVENTS_PER_SMALL_TASK = 250_000


def _validation_rules(event_types: tuple[str, ...]) -> dict[str, Column]:
    """Return the conditions a valid row must meet, keyed by rejection reason, in order of precedence."""
    price = col("price")
    event_type = col("event_type")
    return {
        "null_user": col("user_id").isNotNull(),
        "null_product": col("product_id").isNotNull(),
        "null_time": col("event_time").isNotNull(),
        # Spark sorts NaN above infinity, so the upper bound rules out both.
        "bad_price": price.isNotNull() & (price > 0) & (price < float("inf")),
        "bad_type": event_type.isNotNull() & event_type.isin(*event_types),
    }


@cache
def is_valid(event_types: tuple[str, ...] = EVENT_TYPES) -> Column:
    """Check that a row has a user, a product, a timestamp, a finite positive price and a known event type."""
    return reduce(operator.and_, _validation_rules(event_types).values())


def first_failed_rule(event_types: tuple[str, ...] = EVENT_TYPES) -> Column:
    """Return the name of the first validation rule a row fails, or null for a valid row."""
    return coalesce(
        *(
            when(~condition, reason)
            for reason, condition in _validation_rules(event_types).items()
        )
    )


def filter_valid_events(
    raw: DataFrame, event_types: tuple[str, ...] = EVENT_TYPES
) -> DataFrame:
    """Return the valid rows. Session, category and brand may be missing."""
    return raw.filter(is_valid(event_types))


def rejected_events(raw: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with an added ``reason`` column."""
    return raw.withColumn("reason", first_failed_rule()).filter(
        col("reason").isNotNull()
    )


def normalize_attributes(events: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Trim category and brand, and fill missing values with ``unknown``."""
    return events.withColumns(
        {name: strip_or_default(name, unknown) for name in ("category_code", "brand")}
    )


def count_by_user(valid_events: DataFrame) -> DataFrame:
    """Count the valid events per user, including duplicates."""
    return valid_events.groupBy("user_id").agg(F.count("*").alias("valid_events"))


def detect_bots(
    valid_events: DataFrame, max_events: int = MAX_EVENTS_PER_USER
) -> DataFrame:
    """Return user_id and valid_events for users with more than ``max_events`` rows."""
    return count_by_user(valid_events).filter(col("valid_events") > max_events)


def remove_bots(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Drop all events of the given bots, using a broadcast anti join if the bot list is small enough."""
    human_events = skew_safe_join(
        events,
        materialize(bots.select("user_id")),
        "user_id",
        spread_by="event_time",
        how="left_anti",
    )
    return human_events.select(*events.columns)


def remove_bots_by_user(
    events: DataFrame, bots: DataFrame, max_broadcast: int = MAX_BROADCAST_BOTS
) -> DataFrame:
    """Like ``remove_bots``, but optimised for events that will be grouped by user next.

    Bots are the hot keys that would skew a shuffle by user, and the bot list grows with
    the log. The ``max_broadcast`` most active bots are therefore dropped with a broadcast
    anti join, and the rest with a shuffle hash join. That shuffle leaves the events
    partitioned by user, which deduplication and per-user aggregations then reuse.
    """
    top_bots = bots.orderBy(desc("valid_events"), "user_id").limit(max_broadcast)
    return (
        events.join(broadcast(top_bots), "user_id", "left_anti")
        .join(bots.hint("shuffle_hash"), "user_id", "left_anti")
        .select(*events.columns)
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate on the nine event columns, treating nulls as equal."""
    return events.select(*EVENT).distinct()


def add_time_parts(events: DataFrame) -> DataFrame:
    """Add the UTC date, month, hour and weekday of each event, and a weekend flag."""
    return events.withColumns(_time_parts())


def split_category(rows: DataFrame) -> DataFrame:
    """Add the first two levels of the category path."""
    return rows.withColumns(_category_levels())


def add_event_flags(events: DataFrame) -> DataFrame:
    """Add is_view, is_cart and is_purchase as 0/1 flags for aggregation."""
    return events.withColumns(_event_flags())


def add_derived_columns(events: DataFrame) -> DataFrame:
    """Add all derived columns of the clean event schema: time parts, category levels and event flags."""
    return events.withColumns(_time_parts() | _category_levels() | _event_flags())


def filter_human_events(
    raw: DataFrame, max_events: int = MAX_EVENTS_PER_USER
) -> DataFrame:
    """Return the valid events of non-bot users, without normalising or deduplicating them."""
    valid_events = filter_valid_events(raw.select(*EVENT))
    return remove_bots(valid_events, detect_bots(valid_events, max_events))


def by_time(events: DataFrame) -> DataFrame:
    """Range-partition events by time, which co-locates duplicates. Hot timestamps are split by user."""
    return events.repartitionByRange("event_time", "user_id")


def in_small_tasks(count: int, events: DataFrame) -> DataFrame:
    """Repartition up to ``count`` events by user, scaling the partition count to keep task size bounded."""
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    return events.repartition(
        max(parallelism, math.ceil(count / EVENTS_PER_SMALL_TASK)), "user_id"
    )


def clean_events(
    raw: DataFrame,
    max_events: int = MAX_EVENTS_PER_USER,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Validate, remove bots, normalise, deduplicate and add the derived columns.

    Args:
        partitioner: Repartitions the events by time or id columns (default: by user). This is their only
            shuffle, and the result keeps its partitioning.
    """
    human_events = (
        partitioner(filter_human_events(raw, max_events))
        if partitioner
        else _remove_bots_for_user_grouping(raw, max_events)
    )
    return (
        human_events.transform(normalize_attributes)
        .transform(dedup_events)
        .transform(add_derived_columns)
    )


def clean_sales(
    raw: DataFrame, columns: Sequence[str], max_events: int = MAX_EVENTS_PER_USER
) -> DataFrame:
    """Return ``columns``, is_purchase and price for clean purchases, with other events deduplicated on ``columns``.

    This is sufficient for purchase-only metrics. Views make up most of the log, so they are filtered
    for bots during the scan and deduplicated map-side before the shuffle.
    """
    human_events = filter_human_events(raw, max_events)
    purchase_dedup_cols = (
        when(col("is_purchase") == 1, col(name)).alias(name)
        for name in EVENT
        if name not in columns
    )
    events = add_derived_columns(normalize_attributes(human_events)).select(
        *columns, "is_purchase", *purchase_dedup_cols
    )
    return events.distinct().select(*columns, "is_purchase", "price")


def summarize_bots(raw: DataFrame, max_events: int = MAX_EVENTS_PER_USER) -> DataFrame:
    """Return activity counts and first and last event times per bot. Product ids are only shuffled for bots."""
    valid_events = filter_valid_events(raw)
    bots = materialize(detect_bots(valid_events, max_events))
    return (
        skew_safe_join(
            valid_events, bots, "user_id", spread_by="event_time", how="left_semi"
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("valid_events"),
            count_if(col("event_type") == "purchase").alias("purchases"),
            count_distinct("product_id").alias("products"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def cleaning_audit(raw: DataFrame, max_events: int = MAX_EVENTS_PER_USER) -> DataFrame:
    """Count, per day, the raw rows removed by each cleaning step and the rows that remain."""
    day = dates.utc_date("event_time").alias("day")
    raw_counts = raw.groupBy(day).agg(
        F.count("*").alias("raw_rows"), count_if(is_valid()).alias("valid_rows")
    )
    clean_counts = (
        normalize_attributes(_remove_bots_for_user_grouping(raw, max_events))
        .groupBy(*EVENT)
        .agg(F.count("*").alias("copies"))
        .groupBy(day)
        .agg(
            F.sum("copies").alias("human_rows"),
            F.count("*").alias("clean_rows"),
            count_if(col("brand") == UNKNOWN).alias("unknown_brand_rows"),
            count_if(col("category_code") == UNKNOWN).alias("unknown_category_rows"),
        )
    )
    return raw_counts.join(clean_counts, "day", "left").select(
        coalesce(col("day").cast("string"), lit("unknown")).alias("day"),
        "raw_rows",
        (col("raw_rows") - col("valid_rows")).alias("invalid_rows"),
        (col("valid_rows") - null_to_zero("human_rows")).alias("bot_rows"),
        null_to_zero(col("human_rows") - col("clean_rows")).alias("duplicate_rows"),
        *(
            null_to_zero(name).alias(name)
            for name in ("clean_rows", "unknown_brand_rows", "unknown_category_rows")
        ),
    )


def _remove_bots_for_user_grouping(raw: DataFrame, max_events: int) -> DataFrame:
    valid_events = filter_valid_events(raw.select(*EVENT))
    return remove_bots_by_user(valid_events, detect_bots(valid_events, max_events))


@cache
def _time_parts() -> dict[str, Column]:
    day = dates.utc_date("event_time")
    return {
        "event_date": day,
        "event_month": dates.month_start(day),
        "event_hour": dates.utc_hour("event_time"),
        "event_dow": dates.day_of_week(day),
        "is_weekend": dates.is_weekend(day),
    }


@cache
def _category_levels() -> dict[str, Column]:
    return {
        f"category_level{level}": path_level("category_code", level) for level in (1, 2)
    }


@cache
def _event_flags() -> dict[str, Column]:
    return {
        f"is_{event_type}": when(col("event_type") == event_type, 1).otherwise(0)
        for event_type in EVENT_TYPES
    }
