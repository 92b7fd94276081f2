"""Stage-by-stage pipeline tests on a corpus with a case injected for each stage. The secret is fake."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shoptrail.session import materialize_as_parquet
from tests.builders import make_df, collect_sorted, write_parquet
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    ITEM_SCHEMA,
    LABEL_SCHEMA,
    make_edge_case_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_compression_quality import LABELS, TEXTS, junk

BENCHMARK_PASSAGE = prose(900, 40)
INJECTED_TEXTS = {
    300: junk(300, 200),
    301: TEXTS[1],
    302: prose(302, 4000),
    303: prose(302, 4000) + " end",
    304: f"{prose(304, 200)} {BENCHMARK_PASSAGE}",
    305: f"{prose(305, 2000)} {BENCHMARK_PASSAGE}",
    306: f"{prose(306, 200)} password=7hq2Xk9pLm {prose(307, 20)}",
}


def write_inputs(input_dir, docs, labels, items):
    for name, rows, schema in (
        ("documents", docs, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
        ("benchmark", items, ITEM_SCHEMA),
    ):
        write_parquet(input_dir / f"{name}.parquet", rows, schema)
    return str(input_dir)


def run_stages(spark, docs_df, input_dir):
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            docs_df := materialize_as_parquet(stage(spark, docs_df, input_dir), name)
        )
    return stage_dfs


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    texts = dict(enumerate(TEXTS)) | INJECTED_TEXTS
    docs_df = with_conflicting_columns(
        make_df(spark, texts.items(), DOCUMENT_SCHEMA).withColumn(
            "n_chars", length("text")
        )
    )
    *filtered_dfs, packed_df = run_stages(
        spark, docs_df, write_inputs(tmp_path, [], LABELS, [(1, BENCHMARK_PASSAGE)])
    )

    low_quality_ids = [300, *(doc_id for doc_id, quality in LABELS if not quality)]
    for stage_df, dropped_ids in zip(
        filtered_dfs, [low_quality_ids, [301, 303], [304], []], strict=True
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if stage_df is filtered_dfs[-1]:
            texts[306] = texts[306].replace("7hq2Xk9pLm", "[SECRET]")
        assert stage_df.dtypes == docs_df.dtypes
        expected = [(*row, len(row[1]), "mine") for row in texts.items()]
        assert collect_sorted(stage_df, "doc_id", "text", "n_chars", "doc") == expected
    token_counts = [len(ids) + 1 for ids in brute_force.token_ids(texts.values())]
    assert collect_sorted(packed_df.groupBy("doc_id").sum("length")) == list(
        zip(texts, token_counts)
    )


@pytest.mark.usefixtures("many_partitions")
def test_all_stages_handle_edge_case_rows_without_labels_or_benchmark(spark, tmp_path):
    stage_dfs = run_stages(
        spark, make_edge_case_documents_df(spark), write_inputs(tmp_path, [], [], [])
    )
    assert [stage_df.count() for stage_df in stage_dfs[:-1]] == [15, 12, 12, 12]
    assert stage_dfs[-1].filter("piece = 0").count() == 12


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_inputs(tmp_path, [], LABELS, [(1, BENCHMARK_PASSAGE)])
        ).collect()
        == []
    )
