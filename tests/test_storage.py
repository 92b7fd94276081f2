"""Tests for versioned tables, the warehouse, batch state tracking and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from shoptrail import session
from shoptrail.operators import star
from shoptrail.plans import build
from shoptrail.plans.bookkeeping import BatchJournal, RunningCounts
from shoptrail.plans.questions import run_query
from shoptrail.sources import schemas, versions
from shoptrail.sources.tables import Partitioning, create_empty_df
from tests.builders import (
    LOW_BOT_LIMIT_SETTINGS,
    data_files,
    make_event,
    make_df,
    collect_sorted,
)
from tests.faults import Stop, run_with_crash_after_each_write

STOCK_SCHEMA = {"shelf": "int", "item": "string"}
INITIAL_STOCK_ROWS = [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
MERGED_STOCK_ROWS = [(1, "b"), (1, "e"), (3, "d"), (4, "a")]


def get_stock_table(warehouse):
    return warehouse.table_at("stock [a]", STOCK_SCHEMA, Partitioning("shelf", "int"))


@pytest.fixture
def stock(spark, warehouse):
    get_stock_table(warehouse).replace(make_df(spark, INITIAL_STOCK_ROWS, STOCK_SCHEMA))
    return get_stock_table(warehouse)


def merge_stock_changes(table):
    deletes_df = make_df(table.spark, [(1, "a"), (2, "c")], STOCK_SCHEMA)
    inserts_df = make_df(table.spark, [(1, "e"), (4, "a")], STOCK_SCHEMA)
    table.merge("first", ["item"], remove=deletes_df, add=inserts_df)


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, stock, set_conf
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    previous_version_df = stock.read()
    stock.replace(make_df(spark, [(9, "z")], STOCK_SCHEMA))
    assert (collect_sorted(stock.read()), collect_sorted(previous_version_df)) == (
        [(9, "z")],
        INITIAL_STOCK_ROWS,
    )
    stock.replace(create_empty_df(spark, STOCK_SCHEMA))
    assert (stock.read().dtypes, stock.read().count()) == (
        list(STOCK_SCHEMA.items()),
        0,
    )


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_keeps_existing_rows_and_does_not_leak_into_next_write(
    spark, stock, write
):
    failing_col = when(col("id") == 5, raise_error("a made-up fault")).otherwise("x")
    with pytest.raises(PySparkException, match="made-up fault"):
        getattr(stock, write)(
            spark.range(0, 6, numPartitions=3).select(
                col("id").alias("shelf"), failing_col.alias("item")
            )
        )
    assert collect_sorted(stock.read()) == INITIAL_STOCK_ROWS
    stock.append(make_df(spark, [(5, "x")], STOCK_SCHEMA))
    assert collect_sorted(stock.read()) == [*INITIAL_STOCK_ROWS, (5, "x")]


def test_merge_rewrites_no_files_and_applies_exactly_once_across_crashes(
    stock, monkeypatch
):
    files_before = data_files(stock)
    assert (
        run_with_crash_after_each_write(monkeypatch, lambda: merge_stock_changes(stock))
        >= 3
    )
    assert collect_sorted(stock.read()) == MERGED_STOCK_ROWS
    assert files_before.items() <= data_files(stock).items()


def test_compaction_rewrites_only_changed_partitions_and_drops_empty_ones(stock):
    unchanged_files = {
        path: mtime
        for path, mtime in data_files(stock).items()
        if path.parent.name == "shelf=3"
    }
    merge_stock_changes(stock)
    stock.compact()
    merge_stock_changes(stock)
    assert collect_sorted(stock.read()) == MERGED_STOCK_ROWS
    assert sorted(Path(folder).name for folder in stock.folders()) == [
        "shelf=1",
        "shelf=3",
        "shelf=4",
    ]
    assert unchanged_files and unchanged_files.items() <= data_files(stock).items()


def test_upserts_trigger_periodic_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_EVERY", 3)
    table = warehouse.table_at("shelves", STOCK_SCHEMA)
    folder_counts = []
    for step, item in enumerate("abcd"):
        table.upsert(
            str(step), ["shelf"], make_df(spark, [(step % 2, item)], STOCK_SCHEMA)
        )
        folder_counts.append(len(table.folders()))
    assert (collect_sorted(table.read()), folder_counts) == (
        [(0, "c"), (1, "d")],
        [2, 4, 1, 3],
    )


def test_draft_writes_are_isolated_until_release_commits(spark, warehouse, stock):
    with warehouse.release() as draft:
        with draft.release() as nested_draft:
            merge_stock_changes(get_stock_table(nested_draft))
        assert (
            collect_sorted(get_stock_table(draft).read()),
            collect_sorted(stock.read()),
        ) == (MERGED_STOCK_ROWS, INITIAL_STOCK_ROWS)
    assert collect_sorted(stock.read()) == MERGED_STOCK_ROWS


def test_snapshot_is_read_only_and_isolated_from_later_releases(
    spark, warehouse, stock
):
    snapshot = warehouse.snapshot()
    with warehouse.release() as draft:
        merge_stock_changes(get_stock_table(draft))
        draft.table_at("shelves", STOCK_SCHEMA).replace(
            make_df(spark, INITIAL_STOCK_ROWS, STOCK_SCHEMA)
        )
        assert (
            collect_sorted(get_stock_table(draft.snapshot()).read())
            == MERGED_STOCK_ROWS
        )
    assert (
        collect_sorted(get_stock_table(snapshot.snapshot()).read())
        == INITIAL_STOCK_ROWS
    )
    assert not snapshot.table_at("shelves", STOCK_SCHEMA).exists()
    with pytest.raises(RuntimeError, match="through a snapshot"):
        merge_stock_changes(get_stock_table(snapshot))
    assert (
        collect_sorted(get_stock_table(warehouse.snapshot()).read())
        == MERGED_STOCK_ROWS
    )


def test_query_reads_consistent_snapshot_during_concurrent_release(
    spark, warehouse, monkeypatch
):
    def publish_release(user_id):
        with warehouse.release() as draft:
            for name in ("bronze_events_raw", "live_events"):
                table = draft.table(name)
                missing_columns = {
                    column: lit(None)
                    for column in table.schema.keys() - schemas.EVENT.keys()
                }
                table.replace(
                    make_df(spark, [make_event(user_id=user_id)]).withColumns(
                        missing_columns
                    )
                )

    def read_then_publish(table):
        monkeypatch.undo()
        df = table.read()
        publish_release(user_id=2)
        return df

    publish_release(user_id=1)
    monkeypatch.setattr(versions.VersionedTable, "read", read_then_publish)
    query = "SELECT user_id FROM bronze_events_raw JOIN live_events USING (user_id)"
    assert [collect_sorted(run_query(warehouse, query)) for _ in range(2)] == [
        [(1,)],
        [(2,)],
    ]


def test_failed_build_leaves_all_tables_unchanged(spark, warehouse, monkeypatch):
    def fail(events):
        raise Stop

    build.build_tables(
        warehouse, make_df(spark, [make_event()]), LOW_BOT_LIMIT_SETTINGS
    )
    folders_before = [warehouse.table(name).folders() for name in build.BUILT_TABLES]
    monkeypatch.setattr(star, "fact_events", fail)
    with pytest.raises(Stop):
        build.build_tables(
            warehouse, make_df(spark, [make_event(user_id=2)]), LOW_BOT_LIMIT_SETTINGS
        )
    assert [
        warehouse.table(name).folders() for name in build.BUILT_TABLES
    ] == folders_before
    assert collect_sorted(
        run_query(warehouse, "SELECT user_id, brand FROM product_events")
    ) == [(1, "acme")]


def test_query_parameters_prevent_sql_injection(spark, warehouse):
    rule_results = [
        ("orders", "id", "unique", 0, True),
        ("o'rders", "id", "unique", 1, False),
    ]
    warehouse.publish(
        "quality_report", make_df(spark, rule_results, schemas.RULE_RESULT)
    )
    query = "SELECT failures FROM quality_report WHERE table_name = :name"
    assert collect_sorted(run_query(warehouse, query, {"name": "o'rders"})) == [(1,)]
    assert collect_sorted(run_query(warehouse, query, {"name": "x' OR 'a' = 'a"})) == []


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="no table dim_user"):
        warehouse.read("dim_user")
    warehouse.spark.range(1).createOrReplaceTempView("dim_user")
    with pytest.raises(AnalysisException, match="DIM_USER"):
        run_query(warehouse, "SELECT * FROM DIM_USER")


def test_journal_runs_each_batch_once_and_requires_retry_of_interrupted_batch(
    spark, tmp_path
):
    journal = BatchJournal(spark, str(tmp_path))
    steps = []

    def fail(step):
        raise Stop

    assert [
        journal.run_once(batch_id, steps.append) for batch_id in ("a", "b", "a")
    ] == [0, 1, 0]
    with pytest.raises(Stop):
        journal.run_once("c", fail)
    with pytest.raises(RuntimeError, match="'c' was interrupted"):
        journal.run_once("d", steps.append)
    assert [journal.run_once(batch_id, steps.append) for batch_id in ("c", "d")] == [
        2,
        3,
    ]
    assert steps == [0, 1, 2, 3]
    with pytest.raises(ValueError, match="must start with"):
        journal.run_once("../elsewhere", steps.append)


def test_running_counts_accumulate_across_subtotals_and_ignore_replayed_step(
    spark, tmp_path
):
    schema = {"item": "string", "count": "bigint"}
    running_counts = RunningCounts(
        spark, str(tmp_path), {"item": "string"}, ["count"], subtotal_every=2
    )
    for step, count in [(0, 1), (1, 10), (2, 100), (2, 999), (3, -1), (4, 1000)]:
        running_counts.add(step, make_df(spark, [("a", count)], schema))
    assert [collect_sorted(running_counts.totals(step)) for step in range(5)] == [
        [("a", total)] for total in (1, 11, 111, 110, 1110)
    ]


def mock_session_without_shared_storage(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = mock_session_without_shared_storage("local[2]")
    assert session.get_checkpoint_dir(local_session) == session.get_checkpoint_dir(
        local_session
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(mock_session_without_shared_storage("yarn"))
