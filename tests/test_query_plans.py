"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from shoptrail.operators import behaviour, entities, reports, slicing
from shoptrail.operators.interactions import seen_products
from shoptrail.queries import cleaning, dashboard
from shoptrail.queries.shop import ShopDataset

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "per_user",
    [
        lambda shop: shop.events,
        lambda shop: shop.features,
        lambda shop: seen_products(shop.interactions),
    ],
    ids=["events", "features", "seen products"],
)
def test_cleaning_and_per_user_aggregations_share_one_event_shuffle(
    spark, small_dir, plan_of, per_user
):
    plan = plan_of(per_user(ShopDataset(spark, small_dir)))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, \d+\).*\n.*?- (\w+)", plan
    )
    assert plan.count("- Exchange") == len(shuffles)
    assert [
        child_node for _, child_node in shuffles if child_node != "HashAggregate"
    ] == ["BroadcastHashJoin"]
    assert {key for key, _ in shuffles} == {"user_id"}


def test_only_bounded_bot_list_is_broadcast(spark, small_dir, plan_of):
    plan = plan_of(ShopDataset(spark, small_dir).events)
    assert re.findall(r"BroadcastExchange.*\n.*?- (\w+)", plan) == [
        "TakeOrderedAndProject"
    ]


def test_validation_filter_is_pushed_down_and_bot_detection_reads_five_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(ShopDataset(spark, small_dir).events)
    assert all(
        "GreaterThan(price,0.0)" in pushed_filters
        for pushed_filters in re.findall(r"PushedFilters: .*", plan)
    )
    assert {
        read_schema.count(":")
        for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    } == {5, 9}


@pytest.mark.parametrize(
    "report", [dashboard.top_brands, dashboard.daily_revenue, dashboard.top_categories]
)
def test_revenue_report_with_precomputed_bots_scans_once_and_shuffles_only_aggregates(
    spark, small_dir, plan_of, report
):
    plan = plan_of(report(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert (
        re.findall(r"Exchange hashpartitioning.*\n.*?- (\w+)", plan)
        == ["HashAggregate"] * 2
    )


@pytest.mark.parametrize("page", [dashboard.overview_page, dashboard.segments_page])
def test_dashboard_page_cleans_events_once(spark, small_dir, monkeypatch, page):
    dataframe_cls = type(spark.range(0))
    includes_cleaning = []

    def checkpoint_spy(df, original_checkpoint=dataframe_cls.checkpoint):
        includes_cleaning.append(
            "user_session" in df._jdf.queryExecution().executedPlan().toString()
        )
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    page(spark, small_dir).checkpoint()
    assert sum(includes_cleaning) == 1


def test_filter_on_unioned_batches_is_pushed_down_to_both_scans(
    spark, small_dir, plan_of
):
    assert (
        plan_of(cleaning.union_event_batches(spark, small_dir)).count(
            "EqualTo(event_type,purchase)"
        )
        == 2
    )


def test_report_on_silver_events_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, small_dir, warehouse, plan_of
):
    silver_df = warehouse.publish(
        "silver_events", ShopDataset(spark, small_dir).events
    ).filter("event_date = '2019-11-05'")
    plan = plan_of(
        reports.daily_revenue(
            slicing.slice_events(silver_df, silver_df, slicing.Selection(brand="acme"))
        )
    )
    assert re.search(r"PartitionFilters: \[.*= 2019-11-05", plan)
    assert "EqualTo(brand,acme)" in plan
    assert "ReadSchema: struct<brand:string,price:double,is_purchase:int>" in plan


def test_top_n_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    overlap_df = behaviour.top_product_overlap(
        entities.product_metrics(ShopDataset(spark, small_dir).events)
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(overlap_df))


@pytest.mark.parametrize(
    "analysis", [dashboard.slice_events, dashboard.customer_sample]
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_dir, plan_of, analysis
):
    plan = plan_of(analysis(spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
