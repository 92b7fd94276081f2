"""Tests for the disk usage, task memory, shuffles and driver collects of large jobs. All data is synthetic."""

import re
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id, unix_seconds

from shoptrail.functions import matrices
from shoptrail.operators import cleaning, pages
from shoptrail.plans.build import build_silver_events
from shoptrail.plans.incremental import IncrementalSilver
from shoptrail.queries import dashboard
from shoptrail.queries.shop import LOG_SETTINGS
from shoptrail.session import short_lived_shuffles
from shoptrail.sources import schemas
from shoptrail.sources.tables import create_empty_df
from tests.compare import assert_same_rows


@pytest.fixture
def shuffle_files_left(spark):
    """Return a function that lists shuffle files created during the test and not cleaned up within 10 seconds."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path.name
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()

    def get_remaining_files():
        deadline = time.monotonic() + 10
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        return list_shuffle_files() - files_before

    return get_remaining_files


@pytest.fixture
def shuffles_to_write(monkeypatch, many_partitions):
    """Return a function that lists the shuffle types in the plan of the latest write whose path contains a substring."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda substring: re.findall(
        r"\bExchange (\w+)", [plan for path, plan in plans if substring in path][-1]
    )


def generate_events(spark, start, end):
    """Generate distinct valid events for 40 users at hourly intervals from 1 November 2019."""
    column_exprs = {
        "event_time": "timestamp_seconds(1572566400 + id * 3600)",
        "event_type": "element_at(array('view', 'cart', 'purchase'), CAST(id % 3 AS int) + 1)",
        "product_id": "id % 23",
        "category_id": "id % 5",
        "category_code": "concat('shelf', id % 5, '.item')",
        "brand": "IF(id % 4 = 0, NULL, concat('brand', id % 4))",
        "price": "1 + id % 23",
        "user_id": "id % 40",
        "user_session": "IF(id % 7 = 0, NULL, concat('visit', id % 80))",
    }
    columns = (
        f"CAST({column_exprs[name]} AS {data_type}) AS {name}"
        for name, data_type in schemas.EVENT.items()
    )
    return spark.range(start, end, numPartitions=2).selectExpr(*columns)


def generate_user_product_pairs(spark, num_users):
    """Generate 20 pairs per user: 19 from a pool of 307 popular products and one with a rare product."""
    product_expr = "IF(id % 20 = 0, 1000 + id DIV 60, id % 307) AS product_id"
    score_expr = "1 + pmod(hash(id), 3) AS interaction_score"
    return spark.range(20 * num_users).selectExpr(
        "id DIV 20 AS user_id", product_expr, score_expr
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, set_conf
):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    set_conf(conf_key, False)
    first_context = short_lived_shuffles(spark)
    first_context.__enter__()
    with short_lived_shuffles(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"


def test_silver_build_cleans_and_writes_events_with_one_shuffle(
    spark, warehouse, shuffles_to_write
):
    raw_df = generate_events(spark, 0, 100).union(generate_events(spark, 50, 120))
    silver_df = build_silver_events(warehouse, raw_df, LOG_SETTINGS)
    assert shuffles_to_write("silver/silver_events/rows") == ["rangepartitioning"]
    assert_same_rows(
        silver_df, cleaning.clean_events(raw_df).select(*silver_df.columns)
    )


def test_deduplicates_within_batch_and_against_existing_events_with_one_shuffle(
    spark, warehouse, shuffles_to_write
):
    silver = IncrementalSilver(warehouse, LOG_SETTINGS)
    silver.apply("first", generate_events(spark, 0, 60))
    silver.apply(
        "second", generate_events(spark, 30, 90).union(generate_events(spark, 50, 100))
    )
    assert shuffles_to_write("changes/step=1") == ["rangepartitioning"]
    assert_same_rows(
        silver.events(),
        cleaning.clean_events(generate_events(spark, 0, 100)).select(
            *schemas.CLEAN_EVENT
        ),
    )


def test_dashboard_cube_scales_partition_count_instead_of_partition_size(
    spark, tmp_path, monkeypatch
):
    generate_events(spark, 0, 600).withColumn(
        "user_id", unix_seconds("event_time")
    ).write.parquet(str(tmp_path / "bronze_events_raw.parquet"))
    create_empty_df(spark, schemas.BUYER_LABEL).write.parquet(
        str(tmp_path / "buyer_labels.parquet")
    )
    partition_sizes = []
    original_cube = pages.dashboard_cube

    def cube_spy(events, customers):
        partition_sizes.extend(
            size for _, size in events.groupBy(spark_partition_id()).count().collect()
        )
        return original_cube(events, customers)

    monkeypatch.setattr(pages, "dashboard_cube", cube_spy)
    monkeypatch.setattr(cleaning, "EVENTS_PER_SMALL_TASK", 50, raising=False)
    cube_df = dashboard.dashboard_cube(spark, str(tmp_path))
    assert max(partition_sizes) < 80
    assert cube_df.filter("brand IS NULL AND category_level1 IS NULL").select(
        "events", "users"
    ).collect() == [(600, 600)]


def test_change_set_is_written_to_date_partitions_without_shuffle(
    spark, warehouse, shuffles_to_write
):
    silver = IncrementalSilver(warehouse, LOG_SETTINGS)
    silver.apply("first", generate_events(spark, 0, 30))
    silver.apply("second", generate_events(spark, 30, 96))
    assert shuffles_to_write("silver/silver_events/rows") == []
    assert [
        row_count
        for _, row_count in silver.events().groupBy("event_date").count().collect()
    ] == [24] * 4


def test_large_sum_collects_one_row_regardless_of_partition_count(spark, monkeypatch):
    input_df = spark.range(70, numPartitions=35)
    collected_tables = []

    def to_arrow_spy(df, original_to_arrow=type(input_df).toArrow):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(input_df), "toArrow", to_arrow_spy)
    total = matrices.sum_over_batches(
        input_df, lambda batch: np.full((100, 1000), float(len(batch))), (100, 1000)
    )
    assert (total == 70).all()
    assert [table.num_rows for table in collected_tables] == [1]
