"""Tests of the FM-index and decontamination against brute-force search. The benchmark items are synthetic."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm import queries, ragged
from shoptrail.llm.decontamination import decontaminate, find_overlap
from shoptrail.llm.fm_index import FMIndex
from tests.builders import make_df, collect_sorted
from tests.llm.brute_force import BenchmarkIndex
from tests.llm.corpora import (
    ITEM_SCHEMA,
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

QUESTION = "Which of the following is the café's best answer to question 7, and why?"


@given(
    text=st.lists(st.sampled_from([1, 1, 2, 3, 9]), max_size=150),
    phrases=st.lists(
        st.lists(st.sampled_from([0, 1, 1, 2, 3, 5, 9, 99]), min_size=1, max_size=5),
        min_size=1,
    ),
    sample_rate=st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(text, phrases, sample_rate):
    index = FMIndex(np.array(text, int), sample_rate)
    lengths = np.array([len(phrase) for phrase in phrases])
    match_ranges = index.search(
        np.hstack(phrases), ragged.sizes_to_bounds(lengths)[:-1], lengths
    )
    for phrase, range_start, count in zip(phrases, *match_ranges):
        expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
        assert sorted(index.locate(range_start + np.arange(count))) == expected


def test_overlap_report_matches_brute_force(spark, medium_dir, sample):
    reference_index = BenchmarkIndex(
        pd.read_parquet(f"{medium_dir}/benchmark.parquet").to_numpy()
    )
    expected = []
    for doc_id, text in sample.text.items():
        n_words, n_hit, item_ids = reference_index.overlap(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert (
        collect_sorted(queries.benchmark_overlap(spark, medium_dir).drop("n_spans"))
        == expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 500, "block_chars": 120}],
    ids=["whole", "shards and blocks"],
)
def test_edge_case_documents_and_items_match_brute_force(spark, sizes):
    rng = random.Random(0)
    texts = [
        rng.choice(" ,_").join(rng.choices("aAbé", k=rng.randrange(25)))
        for _ in range(110)
    ]
    edge_case_items = [
        (9, None),
        (10, "?!"),
        (100, "echo " * 20),
        (11, "ONE"),
        (None, "one"),
        (11, "two words"),
        (2, "漢字"),
    ]
    items = [*enumerate(texts[100:]), *edge_case_items]
    docs_df = make_edge_case_documents_df(spark).unionByName(
        make_documents_df(spark, texts[:100]), allowMissingColumns=True
    )
    overlap_rows = find_overlap(
        docs_df, make_df(spark, items, ITEM_SCHEMA), window=6, **sizes
    ).collect()
    reference_index = BenchmarkIndex(items, 6)
    assert len(overlap_rows) == len(make_edge_case_rows()) + 100
    for row in overlap_rows:
        assert (row.n_words, row.n_hit, row.item_ids) == reference_index.overlap(
            row.text
        )
        assert len(reference_index.words(row.clean_text)) == row.n_words - row.n_hit
        assert row.n_hit or row.clean_text == row.text
        for span in row.hit_spans:
            assert (
                reference_index.words(row.text[span.start : span.end])
                == reference_index.words(row.text)[slice(*span[:2])]
            )


def test_contamination_threshold_is_five_percent_and_matches_do_not_span_documents(
    spark,
):
    texts = [
        f"{prose(0, 285)} {QUESTION.title()}",
        f"{prose(0, 286)} {QUESTION}",
        QUESTION[:25],
        QUESTION[25:],
        None,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts)).coalesce(1)
    benchmark_df = make_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
    filtered_df = decontaminate(docs_df, benchmark_df)
    spans_removed_df = decontaminate(docs_df, benchmark_df, cut_spans=True)
    assert filtered_df.dtypes == spans_removed_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df, "doc_id", "text") == list(enumerate(texts))[1:]
    assert collect_sorted(spans_removed_df, "doc_id", "text") == [
        (1, f"{prose(0, 286)} \n?"),
        *list(enumerate(texts))[2:],
    ]


def test_empty_benchmark_or_documents(spark):
    overlap_df = find_overlap(
        make_documents_df(spark, [QUESTION, None]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted(
        overlap_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(0, 0, [], False), (15, 0, [], False)]
    assert (
        find_overlap(
            make_documents_df(spark, []), make_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
        ).collect()
        == []
    )
