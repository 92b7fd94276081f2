"""Distributed n-gram counting, with a lookup of the corpus-wide counts for every token.

The count tables are as large as the corpus, so they are never broadcast. Documents are grouped into
blocks. Each block pre-aggregates its n-grams and sends each distinct one, with its local count, to the
shard that owns its hash; the shard sums the counts and returns the totals in request order. This avoids
skew, since even a hot n-gram costs one entry per block. Entries are shuffled as arrays, not rows.

Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, lit, shiftright, when
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm import ragged, varints
from shoptrail.llm.batches import ColumnBatch, map_batches, split_batches
from shoptrail.llm.words import WHITESPACE, split_words
from shoptrail.operators.combining import union_by_name
from shoptrail.session import short_lived_shuffles, materialize_as_parquet

# Neither sentinel can be a real word, because words are non-empty and contain no spaces.
_END = b""
_START = np.uint64(xxhash.xxh64_intdigest(b" "))

# A block id stores its source partition id in the high bits, starting at this bit.
_PARTITION_SHIFT = 32

# A block never mixes held-out ("deleted") documents with others, so weight fitting needs only held-out blocks.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "deleted": pa.bool_(),
        "n_tokens": pa.int64(),
        "training_tokens": pa.int64(),
        "doc_id": pa.list_(pa.int64()),
        "training": pa.list_(pa.bool_()),
        "lengths": pa.binary(),
        "word_hashes": pa.binary(),
        "word_ids": pa.binary(),
    }
)
_MESSAGE_FIELDS = {
    "block": pa.int64(),
    "deleted": pa.bool_(),
    "shard": pa.int64(),
    "counts": pa.binary(),
}
_REQUEST_SCHEMA = pa.schema({**_MESSAGE_FIELDS, "keys": pa.binary()})
_RESPONSE_SCHEMA = pa.schema(
    {**_MESSAGE_FIELDS, "retained_counts": pa.binary(), "n_types": pa.int64()}
)


@dataclass(frozen=True)
class CorpusTotals:
    """Document and token totals of the counted text."""

    docs: int
    tokens: int


class TokenBlock:
    """A block of whole tokenized documents, each stored as its words followed by an end token."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.number = row["block"][0].as_py()
        self.deleted = row["deleted"][0].as_py()
        self.doc_id = row["doc_id"][0].values
        self.training = row["training"][0].values
        self.lengths = varints.decode(row["lengths"])
        self.bounds = ragged.sizes_to_bounds(self.lengths)
        self._words = np.frombuffer(row["word_hashes"][0].as_buffer(), "<u8")
        self._ids = varints.decode(row["word_ids"])

    def previous(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys and, for each token, the index of the n-gram ending there."""
        if n == 1:
            keys, key_indices = factorize_hashes(self._words)
            return keys, key_indices[self._ids]
        keys = token_hashes = self._words[self._ids]
        for _ in range(1, n):
            context = self.previous(keys, _START)
            keys = (context ^ context >> np.uint64(32)) * np.uint64(
                0x9E3779B97F4A7C15
            ) + token_hashes
        return factorize_hashes(keys)


class CountedBlock(TokenBlock):
    """A token block together with its count responses from the shards."""

    def __init__(self, row: pa.Table, responses: pa.Table) -> None:
        super().__init__(row)
        self._answers = responses.sort_by("shard")

    def counts(self, n: int, *, without_deleted: bool = False) -> np.ndarray:
        """Return, for each token, the training-set count of the n-gram ending there.

        ``without_deleted`` excludes held-out documents from the counts and is only available for held-out blocks.
        """
        encoded_counts = self._answers[
            "retained_counts" if without_deleted else "counts"
        ]
        totals = varints.decode(encoded_counts.filter(pc.equal(self._answers["n"], n)))
        return totals.take(self.ngrams(n)[1])


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized token blocks and their count responses.

    Attributes:
        training: Totals over all training documents.
        retained: Totals over the training documents that are not held out.
        n_types: Number of distinct tokens in the training documents.
        shards: Number of ranges the key space is partitioned into.
        stride: Maximum number of blocks produced by one input partition.
    """

    blocks: DataFrame
    answers: DataFrame
    order: int
    training: CorpusTotals
    retained: CorpusTotals
    n_types: int
    shards: int
    stride: int

    def map_blocks(
        self,
        func: Callable[[CountedBlock], ColumnBatch],
        schema: pa.Schema,
        *,
        only_deleted: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each block and its counts, and return the resulting rows."""
        block_filter = col("deleted") if only_deleted else lit(True)
        group_id = (
            shiftright("block", _PARTITION_SHIFT) * self.stride
            + _block_index_in_partition()
        )
        grouped_blocks, grouped_responses = (
            _group_round_robin(df.where(block_filter), group_id, self.shards)
            for df in (self.blocks, self.answers)
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            lambda block, responses: pa.table(
                func(CountedBlock(block, responses)), schema
            ),
            from_arrow_schema(schema),
        )


def count_ngrams(
    docs: DataFrame,
    order: int,
    *,
    block_bytes: int = 8 << 20,
    tokens_per_shard: int = 1 << 21,
) -> CountedCorpus:
    """Count n-grams up to ``order`` in the training documents, and look up the counts for all documents.

    Args:
        docs: doc_id, text, and the flags training and deleted (a held-out subset of training that is also
            counted separately). Only doc_id may be null.
    """
    spark = docs.sparkSession
    # Responses are matched to a block by position, so materialize the blocks: a retried task must see identical ones.
    blocks_df = materialize_as_parquet(
        map_batches(docs, partial(_make_blocks, block_bytes), _BLOCK_SCHEMA),
        "token-blocks",
    )
    training_sizes = F.size(array_remove("training", False)), col("training_tokens")
    retained_sizes = (when(~col("deleted"), size) for size in training_sizes)
    stats = blocks_df.agg(
        F.max(_block_index_in_partition()) + 1,
        *map(F.sum, ["n_tokens", *training_sizes, *retained_sizes]),
    ).first()
    stride, n_tokens, *totals = (value or 0 for value in stats)
    shards = max(
        -(-n_tokens // tokens_per_shard), 2 * spark.sparkContext.defaultParallelism
    )

    responses_by_order = {}
    # Process one n-gram order at a time, largest shuffle first, to keep peak disk usage low.
    with short_lived_shuffles(spark):
        for n in range(order, 0, -1):
            requests_df = map_batches(
                blocks_df, partial(_build_count_requests, n, shards), _REQUEST_SCHEMA
            )
            responses_df = _group_round_robin(
                requests_df, col("shard"), shards
            ).applyInArrow(_serve_count_requests, from_arrow_schema(_RESPONSE_SCHEMA))
            responses_by_order[n] = materialize_as_parquet(
                responses_df.withColumn("n", lit(n)), f"{n}-gram-counts"
            )
    return CountedCorpus(
        blocks_df,
        union_by_name(responses_by_order.values()),
        order,
        training=CorpusTotals(*totals[:2]),
        retained=CorpusTotals(*totals[2:]),
        n_types=responses_by_order[1].agg(F.sum("n_types")).first()[0] or 0,
        shards=shards,
        stride=stride,
    )


def factorize_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the inverse indices, like ``np.unique(return_inverse=True)``.

    NumPy's sort is several times faster than argsort, so each hash's index is packed into its low bits.
    The few hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    sort_order = (packed & index_mask).view(np.int64)
    sorted_keys = keys.take(sort_order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        sort_order = sort_order.take(sorted_keys.argsort(kind="stable"))
        sorted_keys = keys.take(sort_order)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse = np.empty_like(sort_order)
    inverse[sort_order] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first), inverse


def _block_index_in_partition() -> Column:
    return col("block") % (1 << _PARTITION_SHIFT)


def _group_round_robin(
    df: DataFrame, group_id: Column, max_partitions: int
) -> GroupedData:
    """Group rows by ``group_id`` and assign the groups to partitions round-robin.

    Hash partitioning would cause skew with so few, large groups.
    """
    n_partitions = min(
        max_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        df.withColumn("group", group_id.cast("int"))
        .repartitionById(n_partitions, "group")
        .groupBy("group")
    )


def _make_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    batches_by_split = (
        batch.filter(pc.equal(batch["deleted"], is_held_out))
        for batch in batches
        for is_held_out in (False, True)
    )
    first_block_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
    for block_id, docs in enumerate(
        split_batches(batches_by_split, block_bytes), start=first_block_id
    ):
        words = split_words(docs["text"], WHITESPACE)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, [_END, *words.vocabulary.to_numpy(False)]),
            "<u8",
        )
        lengths = np.diff(words.bounds) + 1
        yield {
            "block": [block_id],
            "deleted": docs["deleted"][:1],
            "n_tokens": [lengths.sum()],
            "training_tokens": [lengths[docs["training"].to_numpy(False)].sum()],
            **{name: [docs[name].to_pylist()] for name in ("doc_id", "training")},
            "lengths": varints.encode(lengths),
            "word_hashes": [hashes.tobytes()],
            "word_ids": varints.encode(np.insert(words.ids + 1, words.bounds[1:], 0)),
        }


def _build_count_requests(
    n: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for block in (
        TokenBlock(batch.slice(row, 1))
        for batch in batches
        for row in range(batch.num_rows)
    ):
        keys, key_indices = block.ngrams(n)
        # Keys are range-partitioned into shards, so responses sorted by shard line up with the sorted keys.
        shard_ids = (
            (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        ).astype(np.int64)
        bounds = np.flatnonzero(np.r_[True, shard_ids[1:] != shard_ids[:-1], True])
        training_key_indices = key_indices[
            np.repeat(block.training.to_numpy(False), block.lengths)
        ]
        yield {
            "block": np.full(len(bounds) - 1, block.number),
            "deleted": np.full(len(bounds) - 1, block.deleted),
            "shard": shard_ids[bounds[:-1]],
            "counts": varints.encode(
                np.bincount(training_key_indices, minlength=len(keys)), bounds
            ),
            "keys": ragged.binary_array(keys, bounds * keys.itemsize),
        }


def _serve_count_requests(requests: pa.Table) -> pa.Table:
    data, bounds = ragged.flatten_bytes(requests["keys"].combine_chunks())
    keys, key_indices = factorize_hashes(data.view("<u8"))
    sizes = np.diff(bounds) // keys.itemsize
    is_held_out = requests["deleted"].to_numpy()
    counts = varints.decode(requests["counts"])
    held_out_mask = np.repeat(is_held_out, sizes)
    totals = np.bincount(key_indices, counts)
    retained_totals = totals - np.bincount(
        key_indices[held_out_mask], counts[held_out_mask], len(keys)
    )
    responses = {
        **{name: requests[name] for name in ("block", "deleted", "shard")},
        "counts": varints.encode(totals[key_indices], ragged.sizes_to_bounds(sizes)),
        "retained_counts": varints.encode(
            retained_totals[key_indices[held_out_mask]],
            ragged.sizes_to_bounds(sizes * is_held_out),
        ),
        "n_types": np.pad([np.count_nonzero(totals)], (0, requests.num_rows - 1)),
    }
    return pa.table(responses, _RESPONSE_SCHEMA)
