"""Spark session setup and helpers for checkpointing, caching and concurrent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Tuned for the jobs' shuffles and file I/O. Results do not depend on any of these settings.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every batch runs the same plans; the default cache size of 100 would recompile them each time.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Per session: the number of active ``short_lived_shuffles`` contexts and the config value to restore.
_active_scopes: dict[SparkSession, tuple[int, str]] = {}
_active_scopes_lock = threading.Lock()


def build_session(
    app_name: str = "shoptrail", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``conf``."""
    options = RECOMMENDED_CONF | (conf or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the whole cluster"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoptrail-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that executor loss cannot change the result."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, for large results that are counted or benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Ensure a stored or materialized DataFrame has at least one partition per core before CPU-heavy work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *keys)
    )


def cores_per_executor(spark: SparkSession) -> int:
    """Return the number of tasks an executor can run concurrently."""
    sc = spark.sparkContext
    if executor_cores := spark.conf.get("spark.executor.cores", None):
        return max(
            int(executor_cores) // int(spark.conf.get("spark.task.cpus", "1")), 1
        )
    # The executor list includes the driver, which runs tasks only in local mode.
    num_executors = len(sc._jsc.sc().statusTracker().getExecutorInfos()) - 1
    return max(sc.defaultParallelism // max(num_executors, 1), 1)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the context and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a job ends instead of waiting for garbage collection.

    Contexts may overlap across threads; the last one to exit restores the original config value.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _active_scopes_lock:
        ref_count, original_value = _active_scopes.get(
            spark, (0, spark.conf.get(conf_key))
        )
        spark.conf.set(conf_key, True)
        _active_scopes[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _active_scopes_lock:
            ref_count, original_value = _active_scopes.pop(spark)
            if ref_count > 1:
                _active_scopes[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(conf_key, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
