"""Incremental batch loads into the silver event table.

The result matches a full rebuild regardless of how the raw rows are split into batches.
A batch can insert events, however late they arrive, and can also delete them: when a
user's valid rows exceed the bot threshold, their previously stored events are removed.

Each batch is first persisted as a change set: cleaned events with a ``sign`` of 1 (insert)
or -1 (delete). The change set is then applied to the event table and its downstream tables
in one atomic release, so readers always see a consistent state.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shoptrail.functions.exact import exact_sum, null_to_zero
from shoptrail.operators import cleaning
from shoptrail.operators.combining import null_safe_anti_join, union_by_name
from shoptrail.operators.reports import roll_up
from shoptrail.plans.bookkeeping import BatchJournal, StepResultStore
from shoptrail.plans.bot_counts import BotCountStore
from shoptrail.plans.build import build_silver_events
from shoptrail.plans.followers import DOWNSTREAM_TABLES, DownstreamTable
from shoptrail.plans.updates import read_duplicate_candidates
from shoptrail.session import run_concurrently
from shoptrail.settings import Settings
from shoptrail.sources import files, schemas
from shoptrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SILVER_TABLE = "silver_events"
_CHANGE_SCHEMA = {**schemas.EVENT, "sign": "int"}
_DAILY_TOTALS_SCHEMA = {"event_date": "date", "events": "bigint", "revenue": "double"}


class IncrementalSilver:
    """The silver_events table of a warehouse, and its followers, maintained batch by batch.

    The first batch builds the tables. From then on the warehouse can only be opened with
    the same settings and followers, and refuses a full rebuild.

    Args:
        follow: Names of the gold tables to keep in step; see ``followers.FOLLOWERS``.
    """

    def __init__(
        self, warehouse: Warehouse, settings: Settings, follow: Sequence[str] = ()
    ) -> None:
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._settings = settings
        self._follow = [DOWNSTREAM_TABLES[name] for name in follow]
        self._table = warehouse.table(_SILVER_TABLE)
        self._state = state_path = warehouse.state_path(_SILVER_TABLE)
        self._journal = BatchJournal(self._spark, f"{state_path}/journal")
        self._counts = BotCountStore(self._spark, state_path, settings.max_events)
        self._changes = StepResultStore(
            self._spark, f"{state_path}/changes", _CHANGE_SCHEMA
        )
        self._journal.require_setup(
            f"max_events={settings.max_events},last_day={settings.last_day},follow={'+'.join(sorted(follow))}"
        )

    def apply(self, batch_id: str, raw_events: DataFrame) -> int:
        """Ingest a batch of raw events exactly once per ``batch_id`` and return its step number.

        New events are appended and newly detected bots are marked as deleted, without rewriting existing files.
        """
        return self._journal.run_once(
            batch_id,
            lambda step: (
                self._take(step, raw_events) if step else self._start(raw_events)
            ),
        )

    def apply_feed(self, feed: DataFrame) -> None:
        """Apply a feed's batches in ascending batch_no order."""
        for batch_no in sorted(
            row.batch_no for row in feed.select("batch_no").distinct().collect()
        ):
            self.apply(f"batch_{batch_no}", feed.filter(col("batch_no") == batch_no))

    def backfill(self, batch_id: str, raw_events: DataFrame) -> DataFrame:
        """Apply late events, rewriting only the affected date partitions, and return daily before/after totals."""
        totals_store = StepResultStore(
            self._spark, f"{self._state}/before_backfill", _DAILY_TOTALS_SCHEMA
        )
        before = totals_store.write_once(
            files.validate_path_component(batch_id),
            lambda: roll_up(self.events(), ["event_date"]),
        )
        step = self.apply(batch_id, raw_events)
        self._table.compact()
        events = self.events()
        changes = (
            self._read_changes(step) if step else events.withColumn("sign", lit(1))
        )
        return _summarize_restated_days(
            before, roll_up(events, ["event_date"]), changes
        )

    def events(self) -> DataFrame:
        """Return the cleaned events, or an empty DataFrame before the first batch."""
        return self._table.read()

    def _start(self, raw_events: DataFrame) -> None:
        with self._warehouse.release() as staging:
            events, _ = run_concurrently(
                self._spark,
                lambda: build_silver_events(staging, raw_events, self._settings),
                lambda: self._counts.add(0, cleaning.filter_valid_events(raw_events)),
            )
            run_concurrently(
                self._spark,
                *(partial(table.start, events) for table in self._followers(staging)),
            )

    def _take(self, step: int, raw_events: DataFrame) -> None:
        valid_events = cleaning.filter_valid_events(raw_events.select(*schemas.EVENT))
        self._changes.write_once(step, lambda: self._find_changes(step, valid_events))
        changes = self._read_changes(step)
        with self._warehouse.release() as staging:
            merge = partial(
                staging.table(_SILVER_TABLE).merge,
                remove=changes.filter("sign < 0"),
                add=changes.filter("sign > 0"),
            )
            updates = (
                partial(table.update, step, changes)
                for table in self._followers(staging)
            )
            # The inserts in a change set are already range-partitioned by time, one range per file.
            run_concurrently(
                self._spark,
                lambda: merge(str(step), ["user_id"], presorted=True),
                *updates,
            )
        log.info("applied step %d", step)

    def _followers(self, staging: Warehouse) -> list[DownstreamTable]:
        return [table_cls(staging, self._settings) for table_cls in self._follow]

    def _find_changes(self, step: int, valid_events: DataFrame) -> DataFrame:
        bots, duplicate_candidates = run_concurrently(
            self._spark,
            lambda: self._counts.add(step, valid_events),
            lambda: read_duplicate_candidates(self._table, valid_events),
        )
        normalized = cleaning.normalize_attributes(
            cleaning.remove_bots(valid_events, bots)
        )
        new_events = null_safe_anti_join(
            normalized, duplicate_candidates, list(schemas.EVENT), cleaning.by_time
        )
        inserts = cleaning.dedup_events(new_events).withColumn("sign", lit(1))
        new_bots = self._counts.new_bots([step]).select("user_id")
        if new_bots.isEmpty():
            return inserts
        deletes = self._table.read().join(new_bots, "user_id", "left_semi")
        return inserts.unionByName(
            deletes.select(*schemas.EVENT, lit(-1).alias("sign"))
        )

    def _read_changes(self, step: int) -> DataFrame:
        return cleaning.add_derived_columns(self._changes.read([step]))


def _summarize_restated_days(
    before: DataFrame, after: DataFrame, changes: DataFrame
) -> DataFrame:
    dfs = [
        before.withColumnsRenamed(
            {"events": "events_before", "revenue": "revenue_before"}
        ),
        after.withColumnsRenamed(
            {"events": "events_after", "revenue": "revenue_after"}
        ),
        changes.select("event_date", "sign"),
    ]
    return (
        union_by_name(dfs)
        .groupBy("event_date")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("events_before", "events_after")
            ),
            count_if(col("sign") > 0).alias("added"),
            count_if(col("sign") < 0).alias("removed"),
            *(
                exact_sum(name).alias(name)
                for name in ("revenue_before", "revenue_after")
            ),
            (count("sign") > 0).alias("rewritten"),
        )
    )
