"""Checkpointing and state storage for sequential, exactly-once batch processing."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources import files
from shoptrail.sources.schemas import Schema
from shoptrail.sources.tables import ImmutableTable, read_partition_dirs


class BatchJournal:
    """Tracks completed batches and the in-progress batch using marker files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def require_setup(self, config: str) -> None:
        """Record the job configuration on the first run, and raise ValueError if it later differs."""
        recorded = files.list_names(self._spark, f"{self._folder}/setup")
        if not recorded:
            files.touch(self._spark, f"{self._folder}/setup/{config}")
        elif recorded != [config]:
            raise ValueError(
                f"this job was started with {recorded[0]} and cannot go on with {config}"
            )

    def run_once(self, batch_id: str, process_fn: Callable[[int], None]) -> int:
        """Run ``process_fn`` unless the batch has already completed, and return its zero-based step number.

        An interrupted batch keeps its step number on retry, so ``process_fn`` can reuse
        any results it stored for that step.
        """
        done_path = f"{self._folder}/done/{files.validate_path_component(batch_id)}"
        if done_steps := files.list_names(self._spark, done_path):
            return int(done_steps[0])
        step = max(files.count_entries(self._spark, f"{self._folder}/begun") - 1, 0)
        last_batch_id = self._batch_of(step)
        if last_batch_id not in (None, batch_id):
            if not files.exists(
                self._spark, f"{self._folder}/done/{last_batch_id}/{step}"
            ):
                raise RuntimeError(
                    f"batch {last_batch_id!r} was interrupted; apply it again before {batch_id!r}"
                )
            step += 1
        files.touch(self._spark, f"{self._folder}/begun/{step}/{batch_id}")
        process_fn(step)
        files.touch(self._spark, f"{done_path}/{step}")
        return step

    def _batch_of(self, step: int) -> str | None:
        return next(
            iter(files.list_names(self._spark, f"{self._folder}/begun/{step}")), None
        )


@dataclass(frozen=True)
class StepResultStore:
    """Write-once storage for each step's result. A retried step reuses it, which keeps retries deterministic."""

    spark: SparkSession
    path: str
    schema: Schema

    def write_once(
        self, step: int | str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Write the result of ``build_fn`` unless a previous attempt completed, and return the stored rows."""
        if not self._folder_of(step):
            ImmutableTable(
                self.spark,
                f"{self.path}/step={step}/attempt=a{uuid.uuid4().hex}",
                self.schema,
            ).write(build_fn())
        return self.read([step])

    def read(self, steps: Iterable[int | str]) -> DataFrame:
        """Read the results of the given steps, skipping any without a completed write."""
        return read_partition_dirs(
            self.spark,
            self.path,
            list(filter(None, map(self._folder_of, steps))),
            self.schema,
        )

    def _folder_of(self, step: int | str) -> str | None:
        folder = f"{self.path}/step={step}"
        attempts = (
            ImmutableTable(self.spark, f"{folder}/{name}", self.schema)
            for name in files.list_names(self.spark, folder)
        )
        return next(
            (attempt.path for attempt in attempts if attempt.is_complete()), None
        )


class RunningCounts:
    """Running counts per key, stored as one small table of deltas per step.

    Each step writes only the keys it changes. A snapshot of the totals is also written
    every ``subtotal_every`` steps, so a read never sums more than that many deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Schema,
        counts: Sequence[str],
        subtotal_every: int = 32,
    ) -> None:
        schema = {**keys, **dict.fromkeys(counts, "bigint")}
        self._differences = StepResultStore(spark, f"{folder}/differences", schema)
        self._subtotals = StepResultStore(spark, f"{folder}/subtotals", schema)
        self._keys = list(keys)
        self._counts = counts
        self._subtotal_every = subtotal_every

    def add(self, step: int, delta_df: DataFrame) -> DataFrame:
        """Write a step's delta idempotently and return the stored rows. Must be called for every step."""
        if step and step % self._subtotal_every == 0:
            self._subtotals.write_once(step, lambda: self.totals(step - 1))
        return self._differences.write_once(step, lambda: delta_df)

    def totals(self, step: int) -> DataFrame:
        """Return cumulative counts through ``step``, inclusive. Spark pushes a semi join with few keys down to the scan."""
        snapshot_step = step - step % self._subtotal_every
        df = self._differences.read(range(snapshot_step, step + 1))
        if snapshot_step:
            df = df.union(self._subtotals.read([snapshot_step]))
        return df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in self._counts)
        )
