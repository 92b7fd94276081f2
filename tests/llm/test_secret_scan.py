"""Test the secret tagger against exhaustive enumeration and on held-out data. All credentials here are fake."""

import hashlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import crf, queries
from shoptrail.llm.secret_examples import generate_examples
from shoptrail.llm.secret_features import TokenSequence
from shoptrail.llm.secret_scan import (
    TAGGED,
    bootstrap_tagger,
    find_secrets,
    redact_secrets,
    tag_secrets,
)
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

PATTERN_CASES = [
    '\N{SHOPPING TROLLEY} é PassWord\' :  "abc+/_.=-" and apikey=12345 and API_KEY=123456',
    "token=token=abcdef secret=a token: bbbbbb",
    "to\N{KELVIN SIGN}en=abcdefgh \N{LATIN SMALL LETTER LONG S}ecret=abcdefgh passwd\t=abcdefgh",
    f"AKIA{'Z' * 15} xAKIAAKIA{'1' * 24}x",
    f"{'a' * 23} {'0f' * 12} {'A' * 30} secret={'c' * 24}",
]
SECRET_FREE_TEXTS = [
    "Call +1 (555) 010-4477 or write to kim.77@mail.example.com from 192.0.2.17.",
    "Licensed under CC BY-NC 4.0. The token was lost, and a password is required.",
    "See https://www.example.org/docs/2024/getting-started.html for release v2.14.1.",
    "Donaudampfschifffahrtsgesellschaft and 123e4567-e89b-12d3-a456-426614174000",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        make_documents_df(spark, [prose(seed, 60) for seed in range(500)])
    )


def random_model(seed, length):
    rng = np.random.default_rng(seed)
    transitions = rng.integers(-8, 8, (3, 3)) / 4
    transitions[crf.OUTSIDE, crf.INSIDE] = -np.inf
    return rng.integers(-12, 12, (length, 2)) / 4, transitions


def path_score(labels, emissions, transitions):
    transition_score = sum(
        transitions[label_pair]
        for label_pair in pairwise([crf.OUTSIDE, *labels, crf.OUTSIDE])
    )
    return transition_score + sum(
        emission[label - 1] for emission, label in zip(emissions, labels) if label
    )


@pytest.mark.parametrize("length", [*range(1, 20), 1000])
def test_chunked_viterbi_matches_sequential_viterbi_score(length):
    emissions, transitions = random_model(length, length)
    best_scores = np.array([0, -np.inf, -np.inf])
    for emission in emissions:
        best_scores = (best_scores[:, None] + transitions).max(axis=0) + [0, *emission]
    assert (
        path_score(crf.viterbi(emissions, transitions), emissions, transitions)
        == (best_scores + transitions[:, 0]).max()
    )


def test_gradients_match_finite_differences_of_exact_log_likelihood():
    parameters = random_model(0, 6)
    labels = np.array([1, 2, 0, 1, 0, 1])

    def log_likelihood():
        total = 0
        for sequence_slice in (slice(0, 4), slice(4, 6)):
            model = parameters[0][sequence_slice], parameters[1]
            paths = product(crf.LABELS, repeat=len(labels[sequence_slice]))
            log_partition = np.logaddexp.reduce(
                [path_score(path, *model) for path in paths]
            )
            total += path_score(labels[sequence_slice], *model) - log_partition
        return total

    baseline = log_likelihood()
    for parameter, gradient in zip(
        parameters, crf.compute_gradients(*parameters, labels, np.array([4, 2]))
    ):
        for index in np.ndindex(parameter.shape):
            parameter[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            parameter[index] -= 1e-6


def test_detects_held_out_secrets_with_exact_spans(tagger):
    examples = list(
        generate_examples(
            [prose(seed, 200) for seed in range(1000, 1100)], 1000, seed=9
        )
    )
    predictions = tag_secrets(tagger, pa.array([example.text for example in examples]))
    predicted_spans = {
        (index, secret.start, secret.end)
        for index, secrets in enumerate(predictions)
        for secret in secrets
    }
    expected_spans = {
        (index, *span)
        for index, example in enumerate(examples)
        for span in example.spans
    }
    assert len(predicted_spans & expected_spans) >= 0.88 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_features_are_independent_of_other_texts_in_batch(tagger):
    single = TokenSequence(pa.array(PATTERN_CASES[1:2]))
    batch = TokenSequence(pa.array(PATTERN_CASES))
    text_slice = slice(*batch.bounds[1:3])
    assert np.array_equal(
        single.features()[single.real],
        batch.features()[text_slice][batch.real[text_slice]],
    )
    assert np.array_equal(
        batch.scores(tagger.weights), tagger.weights[batch.features()].sum(axis=1)
    )


def test_tagger_redacts_secrets_missed_by_patterns_and_preserves_clean_text(
    spark, tagger
):
    secret_by_template = {
        "\N{SHOPPING TROLLEY} curl -H 'Authorization: Bearer {}' now": "q7Zt2LmX9vRb4KcP0sWd8YhN3fJu6AeG",
        "url mysql://root:{}@localhost/test": "Xk29fPq7LmZ4",
        f"{prose(0, 30_000)} {{}} {prose(1, 9)}": "ghp_" + "m4Kx9" * 7,
    }
    texts = [template.format(secret) for template, secret in secret_by_template.items()]
    assert not any(map(brute_force.pattern_matches, texts))
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*texts, f'token = "{"3f" * 20}" ok', *SECRET_FREE_TEXTS, None, ""]
        )
    )
    redacted = redact_secrets(docs, tagger)
    expected = [
        *(template.format("[SECRET]") for template in secret_by_template),
        'token = "[SECRET]" ok',
        *SECRET_FREE_TEXTS,
        None,
        "",
    ]
    assert redacted.dtypes == docs.dtypes
    assert collect_sorted(redacted, "doc_id", "text") == list(enumerate(expected))


def test_reports_and_redacts_all_pattern_matches_in_edge_case_rows(spark, tagger):
    docs = make_edge_case_documents_df(spark).unionByName(
        make_documents_df(spark, PATTERN_CASES), allowMissingColumns=True
    )
    rows = find_secrets(docs, tagger).collect()
    assert len(rows) == len(make_edge_case_rows()) + len(PATTERN_CASES)
    for row in rows:
        assert [
            secret[:3] for secret in row.secrets if secret.kind != TAGGED
        ] == brute_force.pattern_matches(row.text)
        assert not brute_force.pattern_matches(row.redacted_text)
        assert row.secrets or row.redacted_text == row.text


def test_secret_spans_match_brute_force_and_tagger_agrees_with_patterns(
    spark, medium_dir, sample
):
    report = collect_sorted(queries.secret_spans(spark, medium_dir))
    disagreements = 0
    for (*row, spans), (doc_id, text) in zip(report, sample.text.items(), strict=True):
        matches = [
            ":".join(map(str, match)) for match in brute_force.pattern_matches(text)
        ]
        counts = [
            sum(match.startswith(kind) for match in matches)
            for kind in ("assign", "access", "hex")
        ]
        assert row == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(matches).encode()).hexdigest(),
        ]
        assert [
            span for span in spans.split(",") if span and TAGGED not in span
        ] == matches
        disagreements += (TAGGED in spans) != bool(matches)
    assert disagreements <= 2 < sum(bool(spans) for *_, spans in report)


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        find_secrets(empty_df, bootstrap_tagger(empty_df, examples=50)).collect() == []
    )
