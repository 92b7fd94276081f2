"""Streaming classification of carts as converted or abandoned."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.dates import utc_date
from shoptrail.functions.literals import is_date_in
from shoptrail.operators.behaviour import cart_outcomes
from shoptrail.session import materialize
from shoptrail.sources.schemas import EVENT
from shoptrail.sources.warehouse import Warehouse, daily_partitioning
from shoptrail.streaming.feed import is_usable
from shoptrail.streaming.runner import commit_each_batch

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_ACTIVITY_SCHEMA = {
    name: EVENT[name] for name in (*_USER_PRODUCT_KEY, "event_type", "event_time")
}


def cart_conversion(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per cart in cart_outcomes, marked as purchased within an hour or abandoned.

    A stream-stream join would delay every open cart by a day and match all carts with all
    purchases of a high-volume user. Instead, a cart is stored as abandoned immediately, and
    its outcome is recomputed whenever the user carts or purchases that product again.
    """

    def upsert_outcomes(batch_df: DataFrame, txn: Warehouse, step_id: str) -> None:
        activity_table = txn.state_table(
            "cart_outcomes", _ACTIVITY_SCHEMA, daily_partitioning("event_time")
        )
        batch_df = materialize(batch_df.distinct())
        activity_table.append(batch_df, step_id)
        cart_days = _with_adjacent_days(activity_table.partitions_of(batch_df), -1)
        candidate_events = activity_table.read(_with_adjacent_days(cart_days, 1))
        affected_events = candidate_events.join(
            batch_df.select(*_USER_PRODUCT_KEY).distinct(),
            _USER_PRODUCT_KEY,
            "left_semi",
        )
        outcomes = cart_outcomes(affected_events).filter(
            is_date_in(utc_date("carted_at"), cart_days)
        )
        txn.table("cart_outcomes").upsert(
            step_id, [*_USER_PRODUCT_KEY, "carted_at"], materialize(outcomes)
        )

    carts_and_purchases = deliveries.filter(
        is_usable() & (col("event_type") != "view")
    ).select(*_ACTIVITY_SCHEMA)
    return commit_each_batch(
        carts_and_purchases, warehouse, "cart_outcomes", upsert_outcomes, interval
    )


def _with_adjacent_days(days: list[date], offset: int) -> list[date]:
    boundary_date = date.max if offset > 0 else date.min
    return sorted(
        {*days, *(day + timedelta(days=offset) for day in days if day != boundary_date)}
    )
