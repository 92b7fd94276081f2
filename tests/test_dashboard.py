"""Test the dashboard's cross-filtering, funnels and sketches."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from shoptrail.operators import behaviour, sketches, slicing
from shoptrail.operators.combining import union_by_name
from shoptrail.queries import behaviour as behaviour_queries
from shoptrail.queries import dashboard
from shoptrail.queries.definitions import load_sql
from shoptrail.queries.shop import ShopDataset
from shoptrail.session import materialize
from tests.builders import at, make_clean_events_df, make_event, collect_sorted
from tests.compare import assert_same_rows, run_sql


def test_single_selection_matches_saved_filter_sql(spark, odd_dir):
    dataset = ShopDataset(spark, odd_dir)
    events = materialize(dataset.events)
    customers = materialize(dataset.customers)
    saved_selections = {
        filter_id: slicing.Selection(*filters)
        for filter_id, *filters in collect_sorted(dataset.read("report_filters"))[2::5]
    }
    filters_by_query = {
        "slice_events": lambda selection: slicing.slice_events(
            events, customers, selection
        ),
        "slice_customers": lambda selection: slicing.slice_customers(
            customers, events, selection
        ),
    }
    for query_name, apply_filter in filters_by_query.items():
        expected = run_sql(
            f"FROM ({load_sql(query_name)}) WHERE filter_id IN {tuple(saved_selections)}",
            odd_dir,
        )
        actual = union_by_name(
            apply_filter(selection).withColumn("filter_id", lit(filter_id).cast("long"))
            for filter_id, selection in saved_selections.items()
        )
        assert_same_rows(actual.select(*expected.column_names), expected)


def test_customer_sample_returns_all_rows_for_small_selection(spark, odd_dir):
    expected_sql = f"""
        SELECT filter_id, user_id, recency_days, monetary, frequency, cluster_label
        FROM ({load_sql("slice_customers")}) JOIN ({load_sql("buyers")}) USING (user_id)
    """
    assert_same_rows(
        dashboard.customer_sample(spark, odd_dir), run_sql(expected_sql, odd_dir)
    )


@pytest.mark.parametrize(
    ("steps", "viewed_carted_purchased_other"),
    [
        ("view@1 cart@2 purchase@3", (1, 1, 1, 0)),
        ("view@1 cart@1 purchase@1", (1, 1, 1, 0)),
        ("cart@1 view@2 purchase@3", (1, 0, 0, 1)),
        ("cart@1 view@2 purchase@3 cart@4", (1, 1, 0, 1)),
        ("purchase@1 view@2 cart@3 purchase@4 cart@5", (1, 1, 1, 0)),
        ("cart@1 purchase@2", (0, 0, 0, 1)),
    ],
)
def test_session_funnel_counts_steps_only_in_order(
    spark, steps, viewed_carted_purchased_other
):
    parsed_steps = (step.split("@") for step in steps.split())
    events = make_clean_events_df(
        spark,
        [
            make_event(event_type=event_type, event_time=at(f"11-0{day}"))
            for event_type, day in parsed_steps
        ],
    )
    assert collect_sorted(behaviour.session_funnel(events)) == [
        (date(2019, 11, 1), 1, *viewed_carted_purchased_other)
    ]


def test_cart_converts_on_first_purchase_within_one_hour(spark):
    carted_at = at("11-01 23:40")
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    delays_by_user = {
        1: [0 * microsecond],
        2: [hour],
        3: [hour + microsecond],
        4: [-microsecond],
        5: [hour / 2, hour / 4],
        6: [],
    }
    events = [
        make_event(user_id=user_id, event_type="cart", event_time=carted_at)
        for user_id in [*delays_by_user, *delays_by_user]
    ]
    events += [
        make_event(
            user_id=6, product_id=11, event_type="purchase", event_time=carted_at
        )
    ]
    for user_id, purchase_delays in delays_by_user.items():
        events += [
            make_event(
                user_id=user_id, event_type="purchase", event_time=carted_at + delay
            )
            for delay in purchase_delays
        ]
    assert collect_sorted(
        behaviour.cart_outcomes(make_clean_events_df(spark, events)),
        "user_id",
        "purchased_at",
        "abandoned",
    ) == [
        (1, carted_at, False),
        (2, carted_at + hour, False),
        (3, None, True),
        (4, None, True),
        (5, carted_at + hour / 4, False),
        (6, None, True),
    ]


def test_approx_active_users_are_close_to_exact_counts(spark, medium_dir):
    exact_sql = f"""
        SELECT category_level1, coalesce(event_date::VARCHAR, 'all') AS period,
               count(*) AS events, count(DISTINCT user_id) AS users
        FROM ({load_sql("silver_events")}) GROUP BY category_level1, ROLLUP (event_date)
    """
    estimates = behaviour_queries.approx_active_users(spark, medium_dir).toPandas()
    joined = estimates.merge(run_sql(exact_sql, medium_dir).to_pandas(), how="outer")
    assert list(joined.approx_users) == pytest.approx(list(joined.users), rel=0.03)


def test_daily_sketches_merge_over_date_range(spark):
    # Each day has 40,000 users, half of whom return the next day.
    events = spark.range(160_000).selectExpr(
        "'toys' AS category_level1",
        "make_date(2019, 11, id % 4 + 1) AS event_date",
        "id DIV 4 + id % 4 * 20000 AS user_id",
    )
    daily_sketches = sketches.daily_user_sketches(events)
    merged = sketches.active_users_between(
        daily_sketches, date(2019, 11, 2), date(2019, 11, 4)
    )
    assert collect_sorted(merged) == [
        ("toys", 120_000, pytest.approx(80_000, rel=0.03))
    ]


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    total = 400_000
    counts = {2**62: 130_000, 2**62 + 1: 801, 2**62 + 2: 399}
    product_dfs = [
        spark.range(count).select(lit(product_id).alias("id"))
        for product_id, count in counts.items()
    ]
    products = union_by_name(
        [spark.range(total - sum(counts.values())), *product_dfs]
    ).repartition(6)
    heavy_hitters = sketches.find_heavy_hitter_products(
        products.selectExpr("'view' AS event_type", "id AS product_id")
    )
    assert collect_sorted(heavy_hitters) == [
        (
            "view",
            product_id,
            pytest.approx(counts[product_id], abs=0.0005 * total),
            total,
        )
        for product_id in (2**62, 2**62 + 1)
    ]


def test_approx_top_products_stay_within_error_bounds(spark, medium_dir, shop):
    counts = shop.events.select("event_type", "product_id").toPandas().value_counts()
    shares = counts / (totals := counts.groupby("event_type").transform("sum"))
    heavy_hitters = (
        behaviour_queries.approx_top_products(spark, medium_dir)
        .toPandas()
        .set_index(counts.index.names)
    )
    assert (
        set(shares[shares > 0.002].index)
        <= set(heavy_hitters.index)
        <= set(shares[shares >= 0.001].index)
    )
    assert (heavy_hitters.type_events == totals[heavy_hitters.index]).all()
    assert (
        (heavy_hitters.approx_events - counts[heavy_hitters.index]).abs()
        <= 0.001 * heavy_hitters.type_events
    ).all()
