"""Pack tokenized documents into fixed-length training sequences with hierarchical best-fit bin packing.

Each task packs the documents it tokenized and finalizes its nearly full bins. Only the sizes of the
underfull bins are passed up a merge tree, as the items of further best-fit rounds. Token ids are written
once, and are shuffled only if their bin was merged.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm import ragged
from shoptrail.llm.batches import ColumnBatch, map_batches, split_batches
from shoptrail.llm.columns import sanitized_text
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.operators.combining import fits_broadcast, union_by_name
from shoptrail.session import materialize, materialize_as_parquet

# A bin id stores its partition id in the high bits, starting at this bit, so siblings in the merge tree have nearby ids.
_PARTITION_SHIFT = 36

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_PACKED_CHUNK_SCHEMA = pa.schema(
    [*_CHUNK_SCHEMA, ("leaf", pa.int64()), ("offset", pa.int64()), ("fill", pa.int64())]
)

# Maps a task-local bin (a ``leaf`` of the merge tree) to offset ``shift`` in a merged ``bin`` of ``fill`` tokens.
_LEAF_SCHEMA = pa.schema(
    {**dict.fromkeys(["leaf", "bin", "shift", "fill"], pa.int64()), "open": pa.bool_()}
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token id, appended to every document.
        nearly_full: Fraction of the capacity at which a bin is finalized.
        least_task_bytes: Small input partitions are coalesced until they average this size, based on Spark's
            estimate, because best fit needs many lengths to choose from.
        window_tokens: Number of tokens a task buffers and packs at once.
        fan_in: Number of tree nodes merged into one in each round.
        carried_bins: Maximum number of bins a node passes to the next round, emptiest first; the rest are
            finalized. Best fit leaves at most one bin per node half empty, so a round can eliminate at most
            ``fan_in`` bins, and any item that fits in a finalized bin also fits in every carried bin.
    """

    capacity: int = 2048
    end_id: int = 0
    nearly_full: float = 0.99
    least_task_bytes: int = 1 << 20
    window_tokens: int = 16 << 20
    fan_in: int = 16
    carried_bins: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.least_task_bytes) < 1 or self.fan_in < 2:
            raise ValueError(
                "sizes must be positive, and at least two nodes must meet in a round"
            )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and chunk the documents, and assign each chunk to a sequence and an offset.

    Only documents longer than a sequence are split: the first chunk holds the remainder and the rest are
    full length. Null or empty text yields only the end id. Duplicate rows are each packed, null ids are
    passed through, and other columns are ignored. Chunks of equal length are placed in row order, so which
    ones share a sequence depends on the partitioning of ``docs``.

    Returns:
        doc_id, piece (0-based chunk index), start (token offset within the document), length, token_ids
        (little-endian uint32), sequence_id and offset (contiguous from 0 within the sequence).
    """
    texts_df = _coalesce_small_partitions(
        docs.select(col("doc_id").cast("bigint"), sanitized_text()),
        config.least_task_bytes,
    )
    chunks_df = materialize_as_parquet(
        map_batches(
            texts_df, partial(_pack_partition, tokenizer, config), _PACKED_CHUNK_SCHEMA
        ),
        "pieces",
    )
    is_underfull = col("fill") < config.nearly_full * config.capacity
    moves_df = _merge_leaves(
        chunks_df.where(is_underfull & (col("offset") == 0)), config
    )
    # A leaf has at most ``capacity`` chunks, so the join key is not skewed.
    repacked_df = chunks_df.where(is_underfull).join(
        broadcast(moves_df) if fits_broadcast(moves_df) else moves_df, "leaf", "left"
    )
    return union_by_name([chunks_df.where(~is_underfull), repacked_df]).select(
        *_CHUNK_SCHEMA.names,
        coalesce("bin", "leaf").alias("sequence_id"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token_ids, length, and the doc_ids and offsets for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return chunks_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_chunks["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        F.sum("length").alias("length"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin that can hold it.

    Returns:
        For each item, its bin id (the index of the bin's first item), its offset in the bin, and the bin's final fill.
    """
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    sort_order = np.argsort(-sizes, kind="stable")
    for item, size in zip(sort_order.tolist(), sizes[sort_order].tolist()):
        bin_id, free_space = item, capacity
        if (idx := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets, np.bincount(bins, sizes).astype(np.int64)[bins]


def _coalesce_small_partitions(df: DataFrame, min_partition_bytes: int) -> DataFrame:
    """Coalesce to an average of at least ``min_partition_bytes``. Needs no scan or shuffle for materialized input."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_partitions = max(estimated_bytes // min_partition_bytes, 1)
    return df.coalesce(n_partitions) if n_partitions < df.rdd.getNumPartitions() else df


def _pack_partition(
    tokenizer: Tokenizer, config: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    first_leaf_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
    for window in _iter_windows(
        (
            _tokenize_and_chunk(tokenizer, config, batch)
            for batch in split_batches(batches)
        ),
        config.window_tokens,
    ):
        lengths = np.concatenate([chunks["length"] for chunks in window])
        bins, offsets, fills = best_fit_decreasing(lengths, config.capacity)
        bounds = ragged.sizes_to_bounds([len(chunks["length"]) for chunks in window])
        for chunks, batch_slice in zip(window, map(slice, bounds, bounds[1:])):
            yield {
                **chunks,
                "leaf": first_leaf_id + bins[batch_slice],
                "offset": offsets[batch_slice],
                "fill": fills[batch_slice],
            }
        first_leaf_id += len(lengths)


def _iter_windows(
    chunk_batches: Iterator[ColumnBatch], window_tokens: int
) -> Iterator[list[ColumnBatch]]:
    window, buffered_tokens = [], 0
    for chunks in chunk_batches:
        window.append(chunks)
        buffered_tokens += chunks["length"].sum()
        if buffered_tokens >= window_tokens:
            yield window
            window, buffered_tokens = [], 0
    if window:
        yield window


def _tokenize_and_chunk(
    tokenizer: Tokenizer, config: PackingConfig, docs: pa.RecordBatch
) -> ColumnBatch:
    encoded = tokenizer.encode(docs["text"])
    end_token = np.array([config.end_id], np.uint32)
    tokens = np.concatenate(
        [part for ids in encoded for part in (ids, end_token)], dtype="<u4"
    )
    doc_lengths = np.array([len(ids) + 1 for ids in encoded])
    chunk_counts = -(-doc_lengths // config.capacity)
    doc_idx = ragged.parent_indices(chunk_counts)
    chunk_idx = ragged.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * config.capacity
    )
    lengths = np.minimum(ends, config.capacity)
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "piece": chunk_idx,
        "start": ends - lengths,
        "length": lengths,
        "token_ids": ragged.binary_array(
            tokens, tokens.itemsize * ragged.sizes_to_bounds(lengths)
        ),
    }


def _merge_leaves(underfull_df: DataFrame, config: PackingConfig) -> DataFrame:
    """Merge underfull bins up the tree, and return the leaf, bin and shift of each leaf that moved."""
    leaves_df = underfull_df.selectExpr("leaf", "leaf AS bin", "0L AS shift", "fill")
    max_partition_id = (
        leaves_df.agg(F.max("leaf")).first()[0] or 0
    ) >> _PARTITION_SHIFT
    finalized_dfs, partitions_per_node = [], 1
    while not finalized_dfs or partitions_per_node <= max_partition_id:
        partitions_per_node *= config.fan_in
        nodes = leaves_df.groupBy(
            expr(f"shiftright(bin, {_PARTITION_SHIFT}) DIV {partitions_per_node}")
        )
        merged_df = materialize(
            nodes.applyInArrow(
                lambda node: _merge_node(config, node), from_arrow_schema(_LEAF_SCHEMA)
            )
        )
        finalized_dfs.append(merged_df.where(~col("open")))
        leaves_df = merged_df.where("open")
    return union_by_name([*finalized_dfs, leaves_df], where=col("shift") > 0).select(
        "leaf", "bin", "shift"
    )


def _merge_node(config: PackingConfig, leaves: pa.Table) -> pa.Table:
    """Repack the open bins of a node's children, treating each bin as a single item."""
    item_ids, first_rows, item_idx = np.unique(
        leaves["bin"].to_numpy(), return_index=True, return_inverse=True
    )
    bins, offsets, fills = best_fit_decreasing(
        leaves["fill"].to_numpy()[first_rows], config.capacity
    )
    underfull_bins = np.flatnonzero(
        (offsets == 0) & (fills < config.nearly_full * config.capacity)
    )
    open_bins = underfull_bins[
        np.argsort(fills[underfull_bins], kind="stable")[: config.carried_bins]
    ]
    shifts = leaves["shift"].to_numpy() + offsets[item_idx]
    columns = [
        leaves["leaf"],
        item_ids[bins][item_idx],
        shifts,
        fills[item_idx],
        np.isin(bins, open_bins)[item_idx],
    ]
    return pa.table(columns, schema=_LEAF_SCHEMA)
