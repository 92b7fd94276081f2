"""Held-out accuracy tests for the compression-based quality classifier. The junk text is synthetic."""

import zlib

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.compression_quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    LABEL_SCHEMA,
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def junk(seed, length):
    return "$$$ ".join(prose(seed, length).upper().split())


TEXTS = [(junk if doc_id % 4 == 0 else prose)(doc_id, 150) for doc_id in range(200)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        with_conflicting_columns(make_documents_df(spark, TEXTS)),
        make_df(spark, LABELS, LABEL_SCHEMA),
    )


def test_held_out_accuracy_and_calibration(spark, medium_dir, sample):
    scored_pdf = (
        queries.quality_scores(spark, medium_dir).toPandas().join(sample, on="doc_id")
    )
    assert sorted(scored_pdf.doc_id) == list(sample.index)
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].dropna()
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.93
    assert (
        np.square(held_out_pdf.score - held_out_pdf.quality).mean()
        < held_out_pdf.quality.var() / 3
    )


def test_start_and_end_of_long_text_are_weighted_equally(spark, model):
    good_text = prose(500, 3000)
    junk_text = junk(501, 30_000)
    scored_df = score_quality(
        make_documents_df(
            spark,
            [
                good_text,
                junk_text,
                f"{good_text} {junk_text}",
                f"{junk_text} {good_text}",
                prose(502, 30_000),
            ],
        ),
        model,
    )
    _, scores, margins = zip(*collect_sorted(scored_df, "doc_id", "score", "margin"))
    assert [score >= 0.7 for score in scores] == [True, False, False, False, True]
    assert margins[2] == pytest.approx(margins[3], abs=0.005)


def test_edge_case_rows_are_scored_once_and_filter_preserves_columns(spark, model):
    docs_df = make_edge_case_documents_df(spark)
    scores = collect_sorted(score_quality(docs_df, model), "doc_id", "score", "margin")
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert scores[1][1:] == scores[2][1:] and scores[1][2] == 0
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id, score, _ in scores if score >= 0.7
    ]


def test_fit_ignores_partitioning_and_null_duplicate_conflicting_or_orphaned_labels(
    spark, model
):
    labels_df = make_df(
        spark,
        [*LABELS, *LABELS[:9], (3, None), (200, 0), (200, 1), (999, 0), (None, 1)],
        LABEL_SCHEMA,
    )
    assert (
        fit_quality_model(
            make_documents_df(spark, [*TEXTS, "disputed"]).repartition(5), labels_df
        )
        == model
    )


def test_capped_sample_is_reweighted_to_class_prior(spark):
    null_text_df = make_documents_df(spark, [None] * 200)
    capped_model = fit_quality_model(
        null_text_df, make_df(spark, LABELS, LABEL_SCHEMA), examples_per_label=40
    )
    assert capped_model.examples == 80
    assert score_quality(null_text_df, capped_model).first().score == pytest.approx(
        0.75, abs=0.02
    )


@pytest.mark.parametrize(
    ("labels", "kept"),
    [([], 6), ([(doc_id, 1) for doc_id in range(6)], 6), ([(0, 0)], 0)],
)
def test_model_falls_back_to_prior_when_a_class_is_missing(spark, labels, kept):
    docs_df = make_documents_df(spark, [prose(seed, 40) for seed in range(6)])
    assert (
        filter_by_quality(
            docs_df, fit_quality_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))
        ).count()
        == kept
    )


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, make_df(spark, LABELS, LABEL_SCHEMA))
        ).collect()
        == []
    )
