"""Running counts of valid events per user, and the bots detected in each batch."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators.cleaning import count_by_user
from shoptrail.plans.bookkeeping import StepResultStore, RunningCounts

_BOT_SCHEMA = {
    "user_id": "bigint",
    "earlier_events": "bigint",
    "valid_events": "bigint",
}


class BotCountStore:
    """Per-user event counts for bot detection. They never expire, so they are stored in tables, not executor memory."""

    def __init__(self, spark: SparkSession, folder: str, max_events: int) -> None:
        self._counts = RunningCounts(
            spark, f"{folder}/user_counts", {"user_id": "bigint"}, ["valid_events"]
        )
        self._bots = StepResultStore(spark, f"{folder}/bots", _BOT_SCHEMA)
        self._max_events = max_events

    def add(self, step: int, valid_df: DataFrame) -> DataFrame:
        """Count a step's valid events idempotently. Return its bots, with their counts before and after the step."""
        batch_counts = self._counts.add(
            step, count_by_user(valid_df)
        ).withColumnRenamed("valid_events", "arrived")
        bots = (
            self._counts.totals(step)
            .join(batch_counts, "user_id", "left_semi")
            .filter(col("valid_events") > self._max_events)
            .join(batch_counts, "user_id")
            .withColumn("earlier_events", col("valid_events") - col("arrived"))
        )
        return self._bots.write_once(step, lambda: bots)

    def new_bots(self, steps: Iterable[int]) -> DataFrame:
        """Return user_id and earlier_events for users who first exceeded the threshold in one of ``steps``."""
        return (
            self._bots.read(steps)
            .filter(col("earlier_events") <= self._max_events)
            .drop("valid_events")
        )

    def initial(self) -> DataFrame:
        """Return the counts from step 0 as user_id and initial_events."""
        return self._counts.totals(0).withColumnRenamed(
            "valid_events", "initial_events"
        )
