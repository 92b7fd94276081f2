"""Sequence packing tests that reconstruct documents and sequences from the packed pieces."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from shoptrail.session import materialize_as_parquet
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
)


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, brute_force.token_ids([text for _, text in rows])
    ):
        ends = range(len(ids) + 1, 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                [*ids, 0][start:end], "<u4"
            ).tobytes()


def expected_sequence_lengths(pieces_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def create_single_doc_partitions(spark, token_counts):
    """Create documents with the given token counts (including the end token), one per partition."""
    docs_df = make_documents_df(spark, [" a" * (count - 1) for count in token_counts])
    return docs_df.repartitionById(len(token_counts), docs_df.doc_id.cast("int"))


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_best_fit_decreasing_matches_brute_force(sizes):
    expected = []
    for size in sorted(sizes, reverse=True):
        expected = sorted([*expected, 0], reverse=True)
        expected[
            next(i for i, load in enumerate(expected) if load + size <= 20)
        ] += size
    _, offsets, bin_loads = best_fit_decreasing(np.array(sizes), 20)
    assert sorted(bin_loads[offsets == 0]) == sorted(filter(None, expected))


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, medium_dir, sample
):
    pieces_df = queries.packed_pieces(spark, medium_dir)
    assert collect_sorted(
        pieces_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(list(sample.text.items()), 2048)
    ]
    sequence_lengths = expected_sequence_lengths(pieces_df, 2048)
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)


def test_small_files_do_not_reduce_packing_efficiency(
    spark, medium_dir, tokenizer, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "1m")
    docs_df = materialize_as_parquet(
        queries.read_table(spark, medium_dir, "documents").repartition(20),
        "small-files",
    )
    sequence_lengths = expected_sequence_lengths(
        pack_documents(docs_df, tokenizer), 2048
    )
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    config = PackingConfig(capacity=512, least_task_bytes=1, fan_in=2)
    pieces_df = pack_documents(
        make_edge_case_documents_df(spark).repartition(5), tokenizer, config
    )
    actual = collect_sorted(
        pieces_df, "doc_id", "piece", "start", "length", "token_ids"
    )
    assert Counter(actual) == Counter(expected_pieces(make_edge_case_rows(), 512))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert sorted(
        len(row.token_ids) // 4 for row in sequences.values()
    ) == expected_sequence_lengths(pieces_df, 512)
    for piece in pieces_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_splits_only_oversized_documents_with_remainder_first(spark, tokenizer):
    pieces_df = pack_documents(
        create_single_doc_partitions(spark, [16, 17, 32]),
        tokenizer,
        PackingConfig(capacity=16),
    )
    assert collect_sorted(pieces_df, "doc_id", "start", "length") == [
        (0, 0, 16),
        (1, 0, 1),
        (1, 1, 16),
        (2, 0, 16),
        (2, 16, 16),
    ]


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize(
    ("carried_bins", "fills"), [(9, [16, 16, 16]), (0, [4, 4, 4, 4, 16, 16])]
)
def test_tree_merge_combines_underfull_bins_and_retains_bins_over_carry_limit(
    spark, tokenizer, carried_bins, fills
):
    config = PackingConfig(
        capacity=16, least_task_bytes=1, fan_in=2, carried_bins=carried_bins
    )
    docs_df = create_single_doc_partitions(spark, [2] * 8 + [9, 7, 16])
    assert (
        expected_sequence_lengths(pack_documents(docs_df, tokenizer, config), 16)
        == fills
    )


@pytest.mark.usefixtures("many_partitions")
def test_merges_bins_across_windows_within_a_task(spark, tokenizer):
    docs_df = make_documents_df(spark, [None] * 130).coalesce(1)
    pieces_df = pack_documents(
        docs_df, tokenizer, PackingConfig(capacity=65, window_tokens=1)
    )
    assert expected_sequence_lengths(pieces_df, 65) == [65, 65]


def test_empty_input(spark, tokenizer):
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), tokenizer)
        ).collect()
        == []
    )
