"""Conversions between Arrow columns and NumPy matrices, and matrix sums over a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]

# Limits on the partial sums, and their total elements, collected to the driver. Above either limit,
# executors reduce them first. Iterative fits collect once per scan, so a large sum is reduced to one array.
_MAX_PARTIALS = 256
_MAX_COLLECTED_VALUES = 1 << 16

# Approximate fan-in of the tree aggregation; more partial sums than this may need several levels.
_PARTIALS_PER_TASK = 32


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(items: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """Encode items as a binary column with ``counts`` consecutive items per value (one by default).

    Spark transfers a binary value in a single copy, but converts an array element by element.
    """
    items = np.ascontiguousarray(items)
    counts = np.ones(len(items), dtype=int) if counts is None else counts
    item_bytes = items.itemsize * math.prod(items.shape[1:])
    offsets = np.concatenate([[0], np.cumsum(counts) * item_bytes])
    column = pa.Array.from_buffers(
        pa.large_binary(),
        len(counts),
        [None, pa.py_buffer(offsets), pa.py_buffer(items)],
    )
    return column.cast(pa.binary())


def from_binary(
    column: pa.Array | pa.ChunkedArray, item: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``to_binary`` into its items and counts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, item), np.empty(0, int)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], item),
        np.diff(offsets) // item.itemsize,
    )


def iter_slices(length: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` items that cover ``length`` items."""
    size = max(size, 1)
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def sum_over_batches(
    rows: DataFrame, aggregate_batch: BatchAggregator, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``aggregate_batch(batch)`` over all Arrow batches of a stored or materialized DataFrame.

    The input is scanned once and never shuffled: each task emits a single partial sum of ``shape``.
    """
    partials = _partial_sums(rows, aggregate_batch)
    max_partitions = min(
        _MAX_PARTIALS, math.ceil(_MAX_COLLECTED_VALUES / max(math.prod(shape), 1))
    )
    num_partitions = rows.rdd.getNumPartitions()
    while num_partitions > max_partitions:
        num_partitions = math.ceil(num_partitions / _PARTIALS_PER_TASK)
        repartitioned = partials.repartition(num_partitions)
        partials = _partial_sums(
            repartitioned, lambda batch: to_matrix(batch["total"]).sum(axis=0)
        )
    totals = to_matrix(partials.toArrow()["total"])
    return totals.sum(axis=0).reshape(shape) if len(totals) else np.zeros(shape)


def _partial_sums(rows: DataFrame, aggregate_batch: BatchAggregator) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(aggregate_batch(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": from_matrix(total.reshape(1, -1))})

    return rows.mapInArrow(sum_partition, "total array<double>")
