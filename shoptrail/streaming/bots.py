"""Streaming bot detection that emits one alert per user who exceeds the event threshold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.cleaning import filter_valid_events
from shoptrail.operators.combining import skew_safe_join
from shoptrail.operators.ordering import top_n_per_group
from shoptrail.plans.bookkeeping import BatchJournal
from shoptrail.plans.bot_counts import BotCountStore
from shoptrail.settings import MAX_EVENTS_PER_USER
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import for_each_batch


def bot_alerts(
    deliveries: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_events: int = MAX_EVENTS_PER_USER,
) -> StreamingQuery:
    """Append each bot to bot_alerts once, with the arrival time of the delivery that crossed the threshold.

    On the first run, the raw events in ``history`` seed each user's event count.
    Users who already exceed the threshold are recorded with a null ``flagged_at``.
    """
    state_path = warehouse.state_path("bot_alerts")
    journal = BatchJournal(warehouse.spark, f"{state_path}/journal")
    count_store = BotCountStore(warehouse.spark, state_path, max_events)

    def append_alerts(step_id: int, flagged_users: DataFrame) -> None:
        initial_counts = count_store.initial().join(
            count_store.new_bots([step_id]), "user_id", "left_semi"
        )
        alerts = flagged_users.join(initial_counts, "user_id", "left").fillna(
            {"initial_events": 0}
        )
        warehouse.table("bot_alerts").append(alerts, str(step_id))

    def seed_counts(step_id: int) -> None:
        bots = count_store.add(step_id, filter_valid_events(history))
        append_alerts(step_id, bots.select("user_id", lit(None).alias("flagged_at")))

    def update_counts(step_id: int, batch_df: DataFrame) -> None:
        count_store.add(step_id, batch_df)
        append_alerts(
            step_id,
            _find_threshold_crossings(
                batch_df, count_store.new_bots([step_id]), max_events
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.run_once(
            f"stream_{batch_id}", lambda step_id: update_counts(step_id, batch_df)
        )

    journal.require_setup(f"max_events={max_events}")
    journal.run_once("history", seed_counts)
    valid_deliveries = filter_valid_events(deliveries).select(
        "delivery_id", "user_id", "arrived_at"
    )
    return for_each_batch(
        valid_deliveries, warehouse, "bot_alerts", process_batch, interval
    )


def _find_threshold_crossings(
    valid_deliveries: DataFrame, new_bots: DataFrame, max_events: int
) -> DataFrame:
    """Return user_id and flagged_at for the delivery with which each new bot exceeds ``max_events``."""
    bot_deliveries = skew_safe_join(
        valid_deliveries, new_bots, "user_id", spread_by="delivery_id"
    )
    earliest_deliveries = top_n_per_group(
        bot_deliveries, ["arrived_at"], max_events + 1, by=["user_id"]
    )
    crossings = earliest_deliveries.filter(
        col("earlier_events") + col("rank") == max_events + 1
    )
    return crossings.select("user_id", col("arrived_at").alias("flagged_at"))
