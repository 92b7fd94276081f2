"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index over one shard of its documents at a time and searches it for every
benchmark n-gram. The documents are never shuffled, so duplicates and frequent passages cause no skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from shoptrail.llm import ragged
from shoptrail.llm.batches import ColumnBatch, add_computed_columns
from shoptrail.llm.columns import wrap_in_struct, sanitized_text
from shoptrail.llm.fm_index import FMIndex
from shoptrail.llm.spans import merge_spans, replace_spans
from shoptrail.llm.words import (
    TokenizedTexts,
    byte_class,
    code_point_offsets,
    split_words,
)
from shoptrail.session import materialize_as_parquet

_SEPARATORS = byte_class(rb"[^0-9A-Za-z\x80-\xFF]")

# Index symbols. A sentinel ends each document so that no match spans two; word ids start at _FIRST_WORD.
_ABSENT, _DOCUMENT_END, _FIRST_WORD = 0, 1, 2

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
_OVERLAP_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(_SPAN_TYPE),
        "clean_text": pa.string(),
    }
)

# Columns whose results are accumulated across benchmark blocks.
_ACCUMULATED_COLUMNS = ("item_ids", "hit_spans")


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of a benchmark block: each is ``words.ids[start:start + length]``, from item ``item_ids[item]``."""

    words: TokenizedTexts
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.StringArray


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_hit_percent: float = 5,
    shard_bytes: int = 4 << 20,
    block_chars: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document that are covered by a benchmark n-gram of ``window`` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` is a single n-gram. Items and documents that are null or have no words match nothing. Item ids are
    deduplicated, and a null id is treated as the empty string. An empty benchmark leaves all documents clean.
    Each input row produces one output row, and a text larger than ``shard_bytes`` gets its own shard.

    Args:
        benchmark: Items with ``item_id`` and ``text``.
        min_hit_percent: A document is contaminated if it has a hit and at least this percentage of its words match.
        shard_bytes: The number of bytes of text covered by one index.
        block_chars: The number of benchmark characters sent to the executors at once. Each additional block
            requires another pass over the documents.

    Returns:
        The documents with n_words, n_hit, item_ids (sorted as strings), hit_spans (merged, as end-exclusive word
        and code point offsets), clean_text (each span replaced by a newline) and contaminated.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    accumulated_columns = [
        array().cast(from_arrow_type(_OVERLAP_SCHEMA.field(name).type)).alias(name)
        for name in _ACCUMULATED_COLUMNS
    ]
    for block_index, block in enumerate(_blocks(benchmark, block_chars)):
        if block_index:
            docs = materialize_as_parquet(docs, "benchmark-overlap")
            accumulated_columns = map(col, _ACCUMULATED_COLUMNS)
        search = partial(_search_shard, _extract_benchmark_ngrams(block, window))
        docs = add_computed_columns(
            docs, search, _OVERLAP_SCHEMA, *accumulated_columns, slice_bytes=shard_bytes
        )
    hit_count = col("n_hit")
    return docs.withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (hit_count > 0)
            & (100 * hit_count >= min_hit_percent * col("n_words")),
        }
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, *, cut_spans: bool = False, **options
) -> DataFrame:
    """Drop the documents that ``find_overlap`` flags as contaminated, preserving the columns of ``docs``.

    With ``cut_spans``, matched spans are also removed from the remaining documents.
    """
    clean_docs = find_overlap(wrap_in_struct(docs), benchmark, **options).where(
        ~col("contaminated")
    )
    if cut_spans:
        clean_docs = clean_docs.withColumn(
            "doc", col("doc").withField("text", col("clean_text"))
        )
    return clean_docs.select("doc.*")


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """Yield the items in one or more blocks of at most ``block_chars``. An oversized item gets its own block."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    block, remaining_chars = [], block_chars
    for item in benchmark.select(item_id, sanitized_text()).toLocalIterator():
        size = 1 + sum(map(len, item))
        if block and size > remaining_chars:
            yield block
            block, remaining_chars = [], block_chars
        block.append(item)
        remaining_chars -= size
    yield block


def _extract_benchmark_ngrams(
    block: list[tuple[str, str]], window: int
) -> _BenchmarkNgrams:
    words = split_words(pa.array([text for _, text in block], pa.string()), _SEPARATORS)
    word_counts = np.diff(words.bounds)
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - window + 1, 1), 0)
    item_indices = ragged.parent_indices(ngram_counts)
    item_ids = pa.array([item_id for item_id, _ in block], pa.string())
    return _BenchmarkNgrams(
        words,
        ragged.concat_ranges(words.bounds[:-1], ngram_counts),
        np.minimum(word_counts, window)[item_indices],
        item_indices,
        item_ids,
    )


def _search_shard(phrases: _BenchmarkNgrams, shard: pa.RecordBatch) -> ColumnBatch:
    words = split_words(shard["text"], _SEPARATORS)
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END))
    doc_offsets = words.bounds[:-1] + np.arange(shard.num_rows)

    vocab_to_symbol = pc.add(
        pc.index_in(phrases.words.vocabulary, words.vocabulary), _FIRST_WORD
    ).fill_null(_ABSENT)
    first_rows, counts = index.search(
        vocab_to_symbol.to_numpy()[phrases.words.ids], phrases.starts, phrases.lengths
    )

    # Identical n-grams map to the same index rows, so deduplicate them and locate each only once.
    matched_ngrams = np.flatnonzero(counts)
    dedup_keys = (
        first_rows[matched_ngrams] * (phrases.lengths.max(initial=0) + 1)
        + phrases.lengths[matched_ngrams]
    )
    _, first_indices, group_ids = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    distinct_ngrams = matched_ngrams[first_indices]
    positions = index.locate(
        ragged.concat_ranges(first_rows[distinct_ngrams], counts[distinct_ngrams])
    )
    hit_group_ids = ragged.parent_indices(counts[distinct_ngrams])
    doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1

    hits = pa.table({"doc": doc_indices, "group": hit_group_ids})
    ngram_items = pa.table(
        {
            "group": group_ids,
            "item_id": phrases.item_ids.take(phrases.items[matched_ngrams]),
        }
    )
    span_columns = _removal(
        shard,
        words,
        doc_offsets,
        positions,
        positions + phrases.lengths[distinct_ngrams][hit_group_ids],
    )
    return {
        "n_words": np.diff(words.bounds),
        "item_ids": _merge_item_ids(shard["item_ids"], hits, ngram_items),
        **span_columns,
    }


def _merge_item_ids(
    previous_ids: pa.ListArray, hits: pa.Table, ngram_items: pa.Table
) -> pa.ListArray:
    """Merge each document's item ids from previous blocks with those of its new hits, deduplicated and sorted."""

    def distinct(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    new_pairs = (
        distinct(hits)
        .join(distinct(ngram_items), "group", use_threads=False)
        .select(["doc", "item_id"])
    )
    previous_pairs = pa.table(
        [pc.list_parent_indices(previous_ids), previous_ids.flatten()],
        schema=new_pairs.schema,
    )
    pairs = distinct(pa.concat_tables([previous_pairs, new_pairs])).sort_by(
        [("doc", "ascending"), ("item_id", "ascending")]
    )
    return ragged.list_array(
        pairs["item_id"].combine_chunks(), pairs["doc"].to_numpy(), len(previous_ids)
    )


def _removal(
    shard: pa.RecordBatch,
    words: TokenizedTexts,
    doc_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> ColumnBatch:
    """Merge new hits, given as index positions, with the spans from previous blocks, and remove them from the text."""
    previous_spans = shard["hit_spans"].flatten()
    previous_doc_offsets = doc_offsets[
        pc.list_parent_indices(shard["hit_spans"]).to_numpy()
    ]
    starts, ends = merge_spans(
        np.r_[
            starts, previous_spans.field("first_word").to_numpy() + previous_doc_offsets
        ],
        np.r_[ends, previous_spans.field("end_word").to_numpy() + previous_doc_offsets],
    )
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    byte_offsets = np.stack(
        [words.starts[starts - doc_indices], words.ends[ends - doc_indices - 1]]
    )
    char_offsets = code_point_offsets(shard["text"], doc_indices, byte_offsets)
    spans = pa.StructArray.from_arrays(
        [
            starts - doc_offsets[doc_indices],
            ends - doc_offsets[doc_indices],
            *char_offsets,
        ],
        type=_SPAN_TYPE,
    )

    clean_texts = [None] * shard.num_rows
    for doc_index, first_span, n_spans in zip(
        *np.unique(doc_indices, return_index=True, return_counts=True)
    ):
        clean_texts[doc_index] = replace_spans(
            shard["text"][doc_index].as_py(),
            *char_offsets[:, first_span : first_span + n_spans],
            "\n",
        )
    return {
        "n_hit": np.bincount(doc_indices, ends - starts, shard.num_rows).astype(
            np.int64
        ),
        "hit_spans": ragged.list_array(spans, doc_indices, shard.num_rows),
        "clean_text": clean_texts,
    }
