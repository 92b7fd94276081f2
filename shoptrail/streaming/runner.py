"""Sources and sinks shared by the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sources import files
from shoptrail.sources.schemas import Schema, to_ddl
from shoptrail.sources.warehouse import Warehouse


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream, regardless of file age."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(**files.stream_options(files_per_batch))
        .parquet(source_dir)
    )


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_fn: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its ID. A batch may be replayed after a restart.

    Without an ``interval``, the query stops once it has processed all available data.
    """
    writer = stream.writeStream.foreachBatch(batch_fn)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.state_path(f"streams/{job_name}")
    ).start()


def commit_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_fn: Callable[[DataFrame, Warehouse, str], object],
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch, a transaction that commits its writes atomically, and a step ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.release() as txn:
            batch_fn(batch_df, txn, f"{job_name}-{batch_id}")

    return for_each_batch(stream, warehouse, job_name, process_batch, interval)
