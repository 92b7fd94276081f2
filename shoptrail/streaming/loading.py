"""Streaming ingestion of CSV files into bronze, and of raw events into silver and gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.combining import skew_safe_join
from shoptrail.plans.incremental import IncrementalSilver
from shoptrail.plans.ingest import load_hidden_files, store_lines
from shoptrail.session import cached
from shoptrail.settings import Settings
from shoptrail.sources import csv_exports
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import for_each_batch, commit_each_batch


def ingest_csv(
    source_dir: str,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each CSV export in ``source_dir`` into bronze exactly once, and quarantine its malformed lines.

    Files already recorded in loaded_files by any other load are skipped. Exports that the stream treats as
    hidden files because of their names are loaded separately, at startup and with every batch.
    """

    def ingest_batch(batch_df: DataFrame, txn: Warehouse, step_id: str) -> None:
        loaded_files = txn.table("loaded_files").read().select("file_name")
        store_lines(
            txn,
            skew_safe_join(
                batch_df,
                loaded_files,
                "file_name",
                spread_by="line_text",
                how="left_anti",
            ),
        )
        load_hidden_files(txn, source_dir)

    load_hidden_files(warehouse, source_dir)
    lines = csv_exports.stream_lines(warehouse.spark, source_dir, files_per_batch)
    return commit_each_batch(lines, warehouse, "csv_exports", ingest_batch, interval)


def maintain_tables(
    raw_events: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    follow: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update silver_events and the gold tables in ``follow`` to match a full rebuild.

    Events may arrive out of order and arbitrarily late, and a newly detected bot's events are retracted.
    No watermark can bound this, so the stored clean events serve as the state.
    """
    silver = IncrementalSilver(warehouse, settings, follow)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            silver.apply(f"stream_{batch_id}", batch_df)

    return for_each_batch(
        raw_events, warehouse, "silver_events", process_batch, interval
    )
