"""Tests of the deleted-interpolation language model against a dictionary-based reference."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shoptrail.llm import interpolated_lm, queries
from shoptrail.llm.interpolated_lm import (
    fit_weights,
    fit_mixture_weights,
    score_documents,
)
from shoptrail.llm.ngram_counts import count_ngrams, factorize_hashes
from tests.builders import make_df, collect_sorted
from tests.llm.brute_force import NgramModel
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(60)):
        words.append(
            (words[-1] * 3 + words[-2]) % 25
            if rng.random() < 0.5
            else int(40 * rng.random() ** 3)
        )
    return " ".join(f"{rng.choice('wW')}{word}" for word in words[2:])


TEXTS = [generate_markov_text(seed) for seed in range(300)]


def test_base_scores_match_reference_and_model_beats_baseline_on_held_out_documents(
    spark, medium_dir, sample
):
    scored_pdf = (
        queries.language_model_scores(spark, medium_dir)
        .toPandas()
        .join(sample, on="doc_id")
    )
    assert sorted(scored_pdf.doc_id) == list(sample.index)
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scored_pdf.doc_id
    ]
    model = NgramModel(scored_pdf.text[~scored_pdf.held_out], 1)
    assert np.allclose(
        scored_pdf[["n_tokens", "n_known", "base_score"]],
        list(map(model.base, scored_pdf.text)),
        rtol=1e-12,
    )
    assert set(scored_pdf.train_tokens) == {model.n_tokens}
    assert (scored_pdf.score > scored_pdf.base_score)[scored_pdf.held_out].mean() >= 0.9


@pytest.mark.parametrize("order", [1, 3, 4])
def test_edge_case_scores_match_brute_force_across_blocks_and_shards(
    spark, monkeypatch, order
):
    captured_weights = []
    monkeypatch.setattr(
        interpolated_lm,
        "fit_weights",
        lambda corpus: captured_weights.append(fit_weights(corpus))
        or captured_weights[0],
    )
    rows = [*make_edge_case_rows(), *enumerate(TEXTS, start=100)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA)
    ).repartition(4)
    scored_df = score_documents(
        docs_df,
        col("doc_id") % 5 != 1,
        order=order,
        block_bytes=3000,
        tokens_per_shard=2000,
    )

    model = NgramModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 5 != 1], order
    )
    expected = [
        (
            doc_id,
            *model.base(text),
            sum(
                math.log10(model.probability(ngram, *captured_weights))
                for ngram in model.ngrams(text)
            ),
        )
        for doc_id, text in rows
    ]
    expected.sort(key=lambda row: (row[0] is not None, *row))
    actual = collect_sorted(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert actual == [
        (*row[:3], *(pytest.approx(score, rel=1e-10) for score in row[3:]))
        for row in expected
    ]

    vocabulary = [ngram[0] for ngram in model.grams if len(ngram) == 1] + ["never seen"]
    for ngram in model.ngrams("w0 w0 w1 unknown w3"):
        assert sum(
            model.probability((*ngram[:-1], word), *captured_weights)
            for word in vocabulary
        ) == pytest.approx(1)


def test_fitted_weights_approach_likelihood_of_em_on_all_deleted_tokens(spark):
    split_flags = {"training": lit(True), "deleted": col("doc_id") < 100}
    weights = fit_weights(
        count_ngrams(
            make_documents_df(spark, TEXTS).withColumns(split_flags),
            3,
            block_bytes=5000,
        )
    )
    retained_model = NgramModel(TEXTS[100:], 3)
    estimates_by_bucket = defaultdict(list)
    for ngram in (
        ngram for text in TEXTS[:100] for ngram in retained_model.ngrams(text)
    ):
        bucket, estimates = retained_model.components(ngram)
        estimates_by_bucket[bucket].append(estimates[: bucket[0] + 1])
    assert len(estimates_by_bucket) > 8 and np.allclose(weights.sum(axis=2), 1)
    log_likelihood_gaps = []
    for bucket, estimates in estimates_by_bucket.items():
        em_weights = fit_mixture_weights(
            np.transpose(estimates), np.ones(len(estimates))
        )
        log_likelihood_gaps += list(
            np.log(estimates @ em_weights)
            - np.log(estimates @ weights[bucket][: len(em_weights)])
        )
    assert np.mean(log_likelihood_gaps) < 0.005
    assert weights[3, 6, 3] > weights[3, 1, 3]


def test_em_recovers_known_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    assert fit_mixture_weights(
        components, 1e7 * np.array([0.3, 0.7]) @ components
    ) == pytest.approx([0.3, 0.7], abs=1e-4)


def test_empty_training_set_or_input(spark):
    untrained_scores_df = score_documents(
        make_documents_df(spark, ["a b", None]), lit(False), order=2
    )
    assert collect_sorted(untrained_scores_df) == [
        (0, False, 3, 0, 0, 0, 0, 1),
        (1, False, 1, 0, 0, 0, 0, 1),
    ]
    assert (
        score_documents(make_documents_df(spark, []), lit(True), order=2).collect()
        == []
    )


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_factorize_hashes_distinguishes_keys_differing_only_in_low_bits(values):
    keys, inverse_indices = factorize_hashes(np.array(values, np.uint64))
    assert (keys.tolist(), keys[inverse_indices].tolist()) == (
        sorted(set(values)),
        values,
    )
