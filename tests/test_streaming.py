"""Streaming job tests. Most restart the query for each input file, so they also cover restart recovery."""

import os
from datetime import date, timedelta
from itertools import batched, count

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.operators.cleaning import dedup_events, normalize_attributes
from shoptrail.queries.shop import ShopDataset
from shoptrail.sources import schemas
from shoptrail.streaming import bots, carts, feed, loading
from shoptrail.streaming.runner import read_parquet_stream
from tests.builders import (
    LOW_BOT_LIMIT_SETTINGS,
    at,
    make_csv_line,
    data_files,
    make_delivery,
    make_event,
    make_df,
    collect_sorted,
    write_export,
    write_parquet,
)
from tests.compare import assert_same_rows
from tests.faults import run_with_crash_after_each_write

NOON = at("12-01 12:00")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Return a helper that writes rows to one landing file and runs a job, injecting a crash after each job write."""
    file_counter = count()

    def run(job, *rows):
        write_parquet(
            tmp_path / "landing" / f"{next(file_counter)}.parquet",
            rows,
            schemas.DELIVERY,
        )
        stream = read_parquet_stream(spark, str(tmp_path / "landing"), schemas.DELIVERY)
        run_with_crash_after_each_write(
            monkeypatch, lambda: job(stream, warehouse).awaitTermination()
        )

    return run


def test_clean_feed_keeps_on_time_events_once_after_future_dated_event(
    deliver, warehouse
):
    future_time = NOON + 400 * DAY
    deliver(
        feed.clean_feed,
        make_delivery(NOON),
        make_delivery(NOON),
        make_delivery(NOON, event_time=future_time),
    )
    deliver(
        feed.clean_feed,
        make_delivery(NOON + DAY, event_time=NOON, brand=" acme "),
        make_delivery(NOON + DAY, event_time=NOON, user_id=2),
        make_delivery(NOON + DAY, event_time=NOON - TICK, user_id=3),
        make_delivery(NOON + DAY, user_id=4, price=0.0),
    )
    deliver(
        feed.clean_feed,
        make_delivery(NOON + DAY, event_time=NOON, user_id=5),
        make_delivery(NOON + 9 * DAY, user_id=6),
    )
    deliver(feed.clean_feed, make_delivery(NOON + 10 * DAY, event_time=future_time))
    assert collect_sorted(warehouse.read("live_events"), "user_id", "event_time") == [
        (1, NOON),
        (1, future_time),
        (2, NOON),
        (5, NOON),
        (6, NOON + 9 * DAY),
    ]
    assert collect_sorted(
        warehouse.read("set_aside_deliveries"), "user_id", "reason"
    ) == [(3, "late"), (4, "bad_price")]


def test_clean_feed_over_multiple_micro_batches_matches_batch_result(
    spark, warehouse, odd_dir, tmp_path
):
    deliveries = ShopDataset(spark, odd_dir).read("event_feed")
    for file_index, rows in enumerate(
        batched(deliveries.orderBy("arrived_at").toArrow().to_pylist(), 350)
    ):
        write_parquet(
            path := tmp_path / "landing" / f"{file_index}.parquet",
            rows,
            schemas.DELIVERY,
        )
        os.utime(path, (file_index + 1, file_index + 1))
    stream = read_parquet_stream(
        spark, str(tmp_path / "landing"), schemas.DELIVERY, files_per_batch=1
    )
    query = feed.clean_feed(stream, warehouse, interval="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    valid_df = deliveries.filter(feed.is_usable())
    assert_same_rows(
        warehouse.read("live_events"), dedup_events(normalize_attributes(valid_df))
    )
    assert (
        warehouse.read("set_aside_deliveries").count()
        == deliveries.count() - valid_df.count()
    )


def test_on_time_delivery_in_delayed_file_is_counted_once_by_each_job(
    spark, warehouse, tmp_path
):
    labels = make_df(spark, [(1, 0, "VIP")], schemas.BUYER_LABEL)
    landing_dir = tmp_path / "landing"
    delayed_row = make_delivery(
        NOON + 23 * HOUR, event_time=NOON, event_type="purchase"
    )
    for file_index, rows in enumerate(
        [[make_delivery(NOON + 30 * DAY)], [delayed_row], [delayed_row]]
    ):
        write_parquet(landing_dir / f"{file_index}.parquet", rows, schemas.DELIVERY)
        if file_index:
            os.utime(landing_dir / f"{file_index}.parquet", (file_index, file_index))
        stream = read_parquet_stream(spark, str(landing_dir), schemas.DELIVERY)
        queries = [
            job(stream, warehouse)
            for job in (feed.clean_feed, feed.hourly_funnel, feed.quality_monitor)
        ]
        for query in [*queries, feed.cluster_revenue(stream, labels, warehouse)]:
            query.awaitTermination()
    assert collect_sorted(warehouse.read("live_events"), "event_time") == [
        (NOON,),
        (NOON + 30 * DAY,),
    ]
    assert collect_sorted(warehouse.read("hourly_funnel"))[0] == (
        NOON,
        "home",
        0,
        0,
        1,
        100.0,
    )
    assert collect_sorted(warehouse.read("feed_quality"))[0] == (
        NOON + 23 * HOUR,
        2,
        0,
        0,
        0,
        0,
        0,
    )
    assert collect_sorted(warehouse.read("cluster_revenue")) == [
        (date(2019, 12, 1), "VIP", 1, 1, 100.0)
    ]


def test_hourly_funnel_updates_open_windows(deliver, warehouse):
    purchase_fields = {"event_type": "purchase", "price": 0.1}
    deliver(
        feed.hourly_funnel,
        make_delivery(NOON, **purchase_fields),
        make_delivery(NOON - TICK, category_code=None),
    )
    deliver(
        feed.hourly_funnel,
        make_delivery(NOON + DAY, event_time=NOON, **purchase_fields),
        make_delivery(
            NOON + DAY, event_time=NOON + HOUR - TICK, event_type="purchase", price=0.2
        ),
        make_delivery(NOON + DAY, event_type="cart"),
    )
    assert collect_sorted(warehouse.read("hourly_funnel")) == [
        (NOON - HOUR, "Unknown", 1, 0, 0, 0.0),
        (NOON, "home", 0, 0, 2, 0.3),
        (NOON + DAY, "home", 0, 1, 0, 0.0),
    ]


def test_cluster_revenue_counts_a_returning_buyer_once(spark, deliver, warehouse):
    labels = make_df(spark, [(1, 0, "VIP"), (2, 0, "VIP")], schemas.BUYER_LABEL)

    def job(stream, warehouse):
        return feed.cluster_revenue(stream, labels, warehouse)

    deliver(
        job, make_delivery(NOON, event_type="purchase"), make_delivery(NOON, user_id=2)
    )
    deliver(
        job,
        make_delivery(NOON + HOUR, event_type="purchase", event_time=NOON),
        *(
            make_delivery(NOON + HOUR, event_type="purchase", user_id=user_id)
            for user_id in (1, 2, 3)
        ),
    )
    assert collect_sorted(warehouse.read("cluster_revenue")) == [
        (date(2019, 12, 1), "Unlabelled", 1, 1, 100.0),
        (date(2019, 12, 1), "VIP", 3, 2, 300.0),
    ]


def test_quality_monitor_counts_row_under_each_failed_check(deliver, warehouse):
    deliver(
        feed.quality_monitor,
        make_delivery(NOON),
        make_delivery(NOON, event_time=None, event_type=None),
    )
    deliver(
        feed.quality_monitor,
        make_delivery(
            NOON, user_id=None, event_type="View", event_time=NOON - DAY - TICK
        ),
    )
    assert collect_sorted(warehouse.read("feed_quality")) == [(NOON, 3, 1, 0, 1, 2, 1)]


def test_cart_conversion_matches_purchases_in_any_arrival_order_and_across_midnight(
    deliver, warehouse
):
    before_midnight = at("12-01 23:30")
    after_midnight = at("12-02 00:30")

    def make_cart(user_id):
        return make_delivery(
            after_midnight,
            user_id=user_id,
            event_type="cart",
            event_time=before_midnight,
        )

    def make_purchase(user_id, event_time=after_midnight):
        return make_delivery(
            after_midnight,
            user_id=user_id,
            event_type="purchase",
            event_time=event_time,
        )

    deliver(
        carts.cart_conversion,
        make_cart(1),
        make_purchase(2),
        make_cart(3),
        make_cart(4),
        make_purchase(4),
    )
    deliver(
        carts.cart_conversion, make_purchase(1), make_purchase(4, after_midnight - TICK)
    )
    files_before = data_files(warehouse.table("cart_outcomes"))
    deliver(carts.cart_conversion, make_cart(2), make_cart(3))
    assert files_before.items() <= data_files(warehouse.table("cart_outcomes")).items()
    assert collect_sorted(
        warehouse.read("cart_outcomes"), "user_id", "purchased_at", "abandoned"
    ) == [
        (1, after_midnight, False),
        (2, after_midnight, False),
        (3, None, True),
        (4, after_midnight - TICK, False),
    ]


def test_bot_alerts_flags_each_bot_once_at_first_delivery_over_limit(
    spark, deliver, warehouse
):
    history = make_df(
        spark,
        [make_event(user_id=1)] * 4
        + [make_event(user_id=2)] * 2
        + [make_event(user_id=3, price=None)] * 9,
    )

    def job(stream, warehouse):
        return bots.bot_alerts(stream, history, warehouse, max_events=3)

    deliver(job, *(make_delivery(NOON, user_id=user_id) for user_id in (1, 2, 3, 4, 4)))
    deliver(
        job,
        make_delivery(NOON + DAY, user_id=4),
        *(make_delivery(NOON + n * HOUR, user_id=3) for n in range(9, 0, -1)),
    )
    deliver(
        job,
        *(
            make_delivery(NOON + DAY, user_id=user_id, event_time=at("01-01"))
            for user_id in (2, 2, 3)
        ),
    )
    assert collect_sorted(warehouse.read("bot_alerts")) == [
        (1, 4, None),
        (2, 2, NOON + DAY),
        (3, 0, NOON + 3 * HOUR),
    ]


def test_newly_detected_bot_is_removed_from_revenue_and_features(deliver, warehouse):
    def job(stream, warehouse):
        return loading.maintain_tables(
            stream,
            warehouse,
            LOW_BOT_LIMIT_SETTINGS,
            follow=["daily_revenue", "customer_features"],
        )

    customer_purchase = make_delivery(NOON, event_type="purchase")
    bot_purchase = make_delivery(NOON - DAY, event_type="purchase", user_id=2)
    deliver(job, customer_purchase, *[bot_purchase] * 5)
    assert warehouse.read("daily_revenue").count() == 2
    deliver(
        job,
        customer_purchase,
        bot_purchase,
        make_delivery(NOON, event_time=at("01-01")),
    )
    assert collect_sorted(warehouse.read("daily_revenue")) == [
        (date(2019, 1, 1), 0.0, 0),
        (date(2019, 12, 1), 100.0, 1),
    ]
    features = warehouse.read("customer_features")
    assert collect_sorted(
        features, "user_id", "frequency", "total_sessions", "first_purchase_date"
    ) == [(1, 1, 1, date(2019, 1, 1))]


def test_ingest_csv_fails_on_glob_filename_instead_of_duplicating_rows(
    warehouse, tmp_path
):
    for filename in ("a.csv", "b[1].csv"):
        write_export(tmp_path / "landing" / filename, make_csv_line())
    with pytest.raises(StreamingQueryException, match="glob pattern"):
        loading.ingest_csv(str(tmp_path / "landing"), warehouse).awaitTermination()
