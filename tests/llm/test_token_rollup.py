"""Test that incrementally maintained token totals match a full recomputation."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    deleted,
    build_insert_deltas,
    build_update_deltas,
)
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.sources import files
from tests.builders import make_df, collect_sorted
from tests.faults import Stop
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)

SOURCED_DOCUMENT_SCHEMA = {**DOCUMENT_SCHEMA, "source": "string", "lang": "string"}
ROWS = [
    (1, "first text", "web", "en"),
    (2, "Zweiter Text", "web", "de"),
    (3, "a third one", "books", "en"),
]


def expected_rollup(rows, tokenizer):
    totals = defaultdict(int)
    file_name = f"{tokenizer.version.partition('@')[0]}.json"
    for (_, text, *group_key), token_ids in zip(
        rows, brute_force.token_ids([row[1] for row in rows], file_name)
    ):
        totals[*group_key, tokenizer.version] += np.array(
            [1, len(token_ids), len((text or "").encode())]
        )
    return {(*group_key, *measures.tolist()) for group_key, measures in totals.items()}


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "totals [1]"))


@pytest.fixture
def counted(spark, tokenizer):
    return lambda rows, selected_tokenizer=tokenizer: count_tokens(
        with_conflicting_columns(make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA)),
        selected_tokenizer,
    )


def test_estimates_are_updated_to_exact_totals(spark, medium_dir, sample, tokenizer):
    rows = list(sample[["text", "source", "lang"]].itertuples())
    assert collect_sorted(queries.token_totals(spark, medium_dir)) == sorted(
        expected_rollup(rows, tokenizer)
    )


def test_inserts_deletes_and_updates_match_full_recomputation(
    rollup, counted, tokenizer
):
    other_tokenizer = Tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    edge_case_rows = [
        (*row, None if index % 2 else "web", None)
        for index, row in enumerate(make_edge_case_rows())
    ]
    updated_row = (1, "first text, now longer and relabelled", "web", "fr")
    rollup.commit("load", build_insert_deltas(counted(ROWS + edge_case_rows)))
    rollup.commit("nothing", build_insert_deltas(counted([])))
    rollup.commit(
        "edit",
        build_update_deltas(counted(ROWS[:1]), counted([updated_row])).union(
            deleted(counted(ROWS[2:]))
        ),
    )
    rollup.commit(
        "migrate",
        build_update_deltas(counted(ROWS[1:2]), counted(ROWS[1:2], other_tokenizer)),
    )
    assert set(collect_sorted(rollup.totals())) == expected_rollup(
        [updated_row, *edge_case_rows], tokenizer
    ) | expected_rollup(ROWS[1:2], other_tokenizer)
    assert set(collect_sorted(rollup.totals(as_of="nothing"))) == expected_rollup(
        ROWS + edge_case_rows, tokenizer
    )


def test_commit_is_idempotent_across_crash_and_replays(
    rollup, counted, tokenizer, monkeypatch
):
    def simulate_crash(*_):
        raise Stop

    first_deltas = build_insert_deltas(counted(ROWS[:2]))
    second_deltas = build_insert_deltas(counted(ROWS[2:]))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "touch", simulate_crash)
        rollup.commit("day-1", first_deltas)
    assert collect_sorted(rollup.totals()) == []
    batches = [
        ("day-1", first_deltas),
        ("day-1", first_deltas),
        ("day-2", second_deltas),
        ("day-1", first_deltas),
    ]
    assert [rollup.commit(*batch) for batch in batches] == [True, False, True, False]
    assert [commit.batch_id for commit in rollup.history()] == ["day-1", "day-2"]
    assert set(collect_sorted(rollup.totals())) == expected_rollup(ROWS, tokenizer)


def test_rejects_deleting_rows_that_were_never_inserted(rollup, counted, tokenizer):
    rollup.commit("load", build_insert_deltas(counted(ROWS[:1])))
    with pytest.raises(ValueError, match="never inserted"):
        rollup.commit("wrong", deleted(counted(ROWS)))
    assert set(collect_sorted(rollup.totals())) == expected_rollup(ROWS[:1], tokenizer)


def test_write_conflict_does_not_overwrite_concurrent_commit(
    rollup, counted, monkeypatch
):
    deltas = build_insert_deltas(counted(ROWS))

    def select_after_concurrent_commit(*columns):
        rollup.commit("rival", build_insert_deltas(counted(ROWS)))
        return build_insert_deltas(counted(ROWS)).select(*columns)

    monkeypatch.setattr(deltas, "select", select_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another batch"):
        rollup.commit("slow", deltas)
    assert rollup.commit("slow", deltas)
    assert rollup.totals().agg(F.sum("n_docs")).first()[0] == 6
