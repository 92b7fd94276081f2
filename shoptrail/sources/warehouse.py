"""The catalog of tables under a warehouse root."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.dates import utc_date
from shoptrail.session import new_scratch_path
from shoptrail.sources import files, schemas
from shoptrail.sources.tables import Partitioning
from shoptrail.sources.versions import VersionedTable


class TableSpec(NamedTuple):
    """The layer, schema and partitioning of a table."""

    layer: str
    schema: schemas.Schema
    partitioning: Partitioning | None = None


def daily_partitioning(timestamp_col: str) -> Partitioning:
    """Return a spec that partitions by the UTC date of a timestamp column."""
    return Partitioning("day", "date", lambda: utc_date(timestamp_col))


_EVENT_DATE_PARTITIONING = Partitioning("event_date", "date")
_DATE_ID_PARTITIONING = Partitioning("date_id", "int")

TABLES = {
    "bronze_events_raw": TableSpec("bronze", schemas.BRONZE_EVENT),
    "csv_quarantine": TableSpec("bronze", schemas.QUARANTINED_LINE),
    "loaded_files": TableSpec("bronze", schemas.LOADED_FILE),
    "silver_events": TableSpec("silver", schemas.CLEAN_EVENT, _EVENT_DATE_PARTITIONING),
    "rejected_events": TableSpec("silver", schemas.REJECTED_EVENT),
    "silver_products": TableSpec("silver", schemas.PRODUCT),
    "silver_users": TableSpec("silver", schemas.USER),
    "dim_date": TableSpec("gold", schemas.DIM_DATE),
    "dim_product": TableSpec("gold", schemas.DIM_PRODUCT),
    "product_history": TableSpec("gold", schemas.PRODUCT_VERSION),
    "dim_user": TableSpec("gold", schemas.DIM_USER),
    "fact_events": TableSpec("gold", schemas.FACT_EVENT, _DATE_ID_PARTITIONING),
    "fact_purchases": TableSpec("gold", schemas.FACT_PURCHASE, _DATE_ID_PARTITIONING),
    "customer_features": TableSpec("gold", schemas.CUSTOMER_FEATURES),
    "rfm_segments": TableSpec("gold", schemas.RFM_SEGMENT),
    "customer_segmentation": TableSpec("gold", schemas.SEGMENTATION),
    "cluster_count_sweep": TableSpec("gold", schemas.CLUSTER_COUNT_TRIAL),
    "segment_explanation": TableSpec("gold", schemas.FEATURE_IMPORTANCE),
    "product_recommendations": TableSpec("gold", schemas.RECOMMENDATION),
    "recommender_tuning": TableSpec("gold", schemas.RECOMMENDER_TRIAL),
    "quality_report": TableSpec("gold", schemas.RULE_RESULT),
    "dashboard_cube": TableSpec("gold", schemas.CUBE_CELL),
    "active_user_sketches": TableSpec("gold", schemas.USER_SKETCH),
    "daily_revenue": TableSpec("gold", schemas.DAILY_REVENUE),
    "live_events": TableSpec("live", schemas.EVENT, daily_partitioning("event_time")),
    "set_aside_deliveries": TableSpec(
        "live", schemas.REJECTED_DELIVERY, daily_partitioning("arrived_at")
    ),
    "bot_alerts": TableSpec("live", schemas.BOT_ALERT),
    "hourly_funnel": TableSpec(
        "live", schemas.HOURLY_FUNNEL, daily_partitioning("window_start")
    ),
    "cart_outcomes": TableSpec(
        "live", schemas.CART_OUTCOME, daily_partitioning("carted_at")
    ),
    "cluster_revenue": TableSpec(
        "live", schemas.CLUSTER_REVENUE, _EVENT_DATE_PARTITIONING
    ),
    "feed_quality": TableSpec(
        "live", schemas.FEED_QUALITY, daily_partitioning("window_start")
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse with tables at ``<root>/<layer>/<name>`` and job state at ``<root>/state``.

    Attributes:
        pending: ID of the open release, set on the transaction that ``release`` yields.
        visible: IDs of the visible releases, set on a ``snapshot``.
    """

    spark: SparkSession
    root: str
    pending: str | None = None
    visible: frozenset[str] | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @contextmanager
    def release(self) -> Iterator[Warehouse]:
        """Yield a transaction whose writes commit atomically when the block exits, or not at all if it fails.

        A nested call joins the enclosing transaction.
        """
        if self.pending:
            yield self
            return
        txn = replace(self, pending=uuid.uuid4().hex)
        yield txn
        files.touch(self.spark, f"{self._releases}/{txn.pending}")

    def snapshot(self) -> Warehouse:
        """Return a read-only, point-in-time view of all tables that is unaffected by later releases.

        Without a snapshot, tables opened separately may be inconsistent if a release commits in between.
        """
        if self.visible is not None:
            return self
        return replace(
            self, visible=frozenset(files.list_names(self.spark, self._releases))
        )

    def table(self, name: str) -> VersionedTable:
        """Return the named table, whether or not it has been written."""
        spec = TABLES[name]
        return self.table_at(f"{spec.layer}/{name}", spec.schema, spec.partitioning)

    def state_table(
        self,
        name: str,
        schema: schemas.Schema,
        partitioning: Partitioning | None = None,
    ) -> VersionedTable:
        """Return a table for job state that must be committed in the same release as the job's output."""
        return self.table_at(f"state/{name}", schema, partitioning)

    def table_at(
        self,
        relative_path: str,
        schema: schemas.Schema,
        partitioning: Partitioning | None = None,
    ) -> VersionedTable:
        """Return the table at a path relative to the warehouse root."""
        path = f"{self.root}/{relative_path}"
        return VersionedTable(
            self.spark,
            path,
            schema,
            self._releases,
            partitioning,
            self.pending,
            self.visible,
        )

    def state_path(self, name: str) -> str:
        """Return the path where a job stores the state it needs to resume after a restart."""
        return f"{self.root}/state/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it has not been written."""
        table = self.table(name)
        if not table.exists():
            raise FileNotFoundError(
                f"the warehouse at {self.root} has no table {name} yet"
            )
        return table.read()

    def publish(
        self, name: str, df: DataFrame, *, presorted: bool = False
    ) -> DataFrame:
        """Atomically overwrite a table and return the stored rows. A failed write leaves the table unchanged."""
        table = self.table(name)
        table.replace(df, presorted=presorted)
        return table.read()

    @property
    def _releases(self) -> str:
        return f"{self.root}/releases"
