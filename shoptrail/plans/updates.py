"""Helpers shared by the incremental and streaming jobs."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shoptrail.functions.dates import utc_date
from shoptrail.functions.exact import exact_sum
from shoptrail.functions.literals import is_date_in
from shoptrail.session import materialize
from shoptrail.sources.versions import VersionedTable

# Maximum number of (user_id, event_time) join keys to broadcast.
MAX_BROADCAST_MOMENTS = 1_000_000


def read_duplicate_candidates(table: VersionedTable, events: DataFrame) -> DataFrame:
    """Return the rows of a date-partitioned table that could be duplicates of ``events``.

    Only the partitions for the dates in ``events`` are read. Most are old dates with a few
    late-arriving events; these are filtered with a broadcast semi join during the scan to
    avoid shuffling an entire partition. The remaining partitions are returned in full.
    """
    event_keys = events.select(
        "user_id", "event_time", utc_date("event_time").alias("event_date")
    )
    daily_counts = sorted(
        (count, day)
        for day, count in event_keys.groupBy("event_date").count().collect()
    )
    days = [day for _, day in daily_counts]
    num_sparse_days = bisect_right(
        list(accumulate(count for count, _ in daily_counts)), MAX_BROADCAST_MOMENTS
    )
    broadcast_keys = broadcast(
        event_keys.filter(is_date_in(col("event_date"), days[:num_sparse_days]))
    )
    matched_df = table.read(days[:num_sparse_days]).join(
        broadcast_keys, ["user_id", "event_time"], "left_semi"
    )
    return matched_df.unionByName(table.read(days[num_sparse_days:]))


def upsert_totals(
    table: VersionedTable, step: str, keys: Sequence[str], increments: DataFrame
) -> None:
    """Add ``increments`` to the totals in ``table`` by key, once per step. All non-key columns must be additive."""
    increments = materialize(increments.select(*table.schema))
    existing = table.read(table.partitions_of(increments)).join(
        increments, list(keys), "left_semi"
    )
    measures = {name: dtype for name, dtype in table.schema.items() if name not in keys}
    sums = (
        (exact_sum if dtype == "double" else F.sum)(name).alias(name)
        for name, dtype in measures.items()
    )
    table.merge(
        step,
        keys,
        remove=increments,
        add=existing.unionByName(increments).groupBy(*keys).agg(*sums),
    )
