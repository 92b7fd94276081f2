"""Tests that multi-stage jobs return the same results when tasks are retried after an injected mid-task failure."""

import pytest
from pyspark import TaskContext

from shoptrail.llm import queries
from tests.compare import assert_same_rows

REPORT_QUERIES = [
    queries.language_model_scores,
    queries.near_duplicates,
    queries.packed_pieces,
]


def fail_first_attempt(map_fn):
    """Wrap a ``mapInArrow`` function so that each task's first attempt fails after yielding one batch."""

    def wrapper(batches):
        for batch in map_fn(batches):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a made-up death")

    return wrapper


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, small_dir, monkeypatch, report
):
    baseline_df = report(spark, small_dir)
    df_class = type(baseline_df)
    original_map_in_arrow = type(baseline_df).mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, map_fn, schema: original_map_in_arrow(
            df, fail_first_attempt(map_fn), schema
        ),
    )
    assert_same_rows(report(spark, small_dir), baseline_df)
