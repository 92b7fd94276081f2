"""Tables kept batch by batch must equal a full build, also after stops."""

from datetime import date

import pytest

from shoptrail.operators import cleaning, entities, reports, star
from shoptrail.plans.build import build_tables
from shoptrail.plans.dashboard import Dashboard
from shoptrail.plans.followers import DOWNSTREAM_TABLES
from shoptrail.plans.incremental import IncrementalSilver
from shoptrail.plans.questions import run_query
from shoptrail.session import materialize
from tests.builders import (
    LOW_BOT_LIMIT_SETTINGS,
    at,
    data_files,
    make_event,
    make_df,
    collect_sorted,
)
from tests.compare import assert_same_rows
from tests.faults import run_with_crash_after_each_write


def purchase_event(day, user_id, **overrides):
    return make_event(
        event_type="purchase", event_time=at(day), user_id=user_id, **overrides
    )


# User 3 is the only user on 11-09, has the highest purchase surrogate key, and becomes a bot in SECOND_BATCH.
FIRST_BATCH = [
    purchase_event("11-01", 1, user_session=None),
    make_event(event_time=at("11-02"), user_id=2),
    make_event(event_time=at("11-04"), user_id=2),
    make_event(event_time=at("11-04"), user_id=3, price=1.0),
    *[purchase_event("11-09", 3, product_id=30)] * 4,
]
SECOND_BATCH = [
    purchase_event("11-01", 1, user_session=None, brand=" acme"),
    make_event(event_time=at("11-02"), user_id=2, price=0.0),
    purchase_event("10-20", 2, price=5.0),
    purchase_event("11-09", 3, product_id=30),
    *(
        make_event(event_time=at(f"11-05 0{hour}:00"), user_id=4, brand="zeta")
        for hour in range(5)
    ),
]
THIRD_BATCH = [purchase_event("11-06", 3), purchase_event("11-06", 5)]


def assert_matches_full_rebuild(warehouse, silver, raw_events):
    events_df = materialize(
        cleaning.clean_events(
            make_df(warehouse.spark, raw_events), LOW_BOT_LIMIT_SETTINGS.max_events
        )
    )
    users_df = entities.user_summary(events_df)
    assert_same_rows(silver.events(), events_df)
    assert_same_rows(warehouse.read("dim_user"), star.dim_user(users_df))
    assert_same_rows(
        warehouse.read("customer_features"),
        entities.customer_features(users_df, LOW_BOT_LIMIT_SETTINGS.last_day),
    )
    assert_same_rows(
        warehouse.read("dim_product"),
        star.dim_product(entities.product_summary(events_df)),
    )
    assert_same_rows(warehouse.read("daily_revenue"), reports.daily_revenue(events_df))


def test_all_tables_recover_from_crash_after_each_write(spark, warehouse, monkeypatch):
    def open_silver():
        return IncrementalSilver(
            warehouse, LOW_BOT_LIMIT_SETTINGS, follow=list(DOWNSTREAM_TABLES)
        )

    def apply_with_crashes(batch_id, rows):
        batch_df = make_df(spark, rows)
        return run_with_crash_after_each_write(
            monkeypatch, lambda: open_silver().apply(batch_id, batch_df)
        )

    assert apply_with_crashes("first", FIRST_BATCH) >= 4
    assert apply_with_crashes("later", SECOND_BATCH) >= 8
    assert_matches_full_rebuild(warehouse, open_silver(), FIRST_BATCH + SECOND_BATCH)
    assert apply_with_crashes("last", THIRD_BATCH) >= 10
    assert apply_with_crashes("later", SECOND_BATCH) == 0
    assert_matches_full_rebuild(
        warehouse, open_silver(), FIRST_BATCH + SECOND_BATCH + THIRD_BATCH
    )
    assert_same_rows(warehouse.read("silver_events"), open_silver().events())
    assert collect_sorted(
        warehouse.read("fact_purchases"), "purchase_sk", "user_id"
    ) == [(1, 1), (3, 2), (4, 5)]


def test_batch_hides_new_bot_from_all_readers_without_rewriting_files(spark, warehouse):
    silver = IncrementalSilver(
        warehouse, LOW_BOT_LIMIT_SETTINGS, follow=list(DOWNSTREAM_TABLES)
    )
    tables = [warehouse.table(name) for name in ("silver_events", *DOWNSTREAM_TABLES)]
    silver.apply("first", make_df(spark, FIRST_BATCH))
    files_before = list(map(data_files, tables))
    silver.apply("later", make_df(spark, SECOND_BATCH))
    assert all(
        files and files.items() <= data_files(table).items()
        for files, table in zip(files_before, tables)
    )
    assert collect_sorted(
        Dashboard(warehouse).home()["kpis"], "total_users", "total_revenue"
    ) == [(3, 105.0)]
    assert collect_sorted(
        run_query(warehouse, "SELECT count(*), sum(total_spent) FROM dim_user")
    ) == [(3, 105.0)]
    assert run_query(
        warehouse, "SELECT * FROM silver_events WHERE user_id = 3"
    ).isEmpty()


def test_empty_and_invalid_batches_do_not_affect_results(spark, warehouse):
    silver = IncrementalSilver(
        warehouse, LOW_BOT_LIMIT_SETTINGS, follow=list(DOWNSTREAM_TABLES)
    )
    for batch_id, rows in {
        "nothing": [],
        "all": THIRD_BATCH + SECOND_BATCH + FIRST_BATCH,
        "invalid": [make_event(user_id=None)],
    }.items():
        silver.apply(batch_id, make_df(spark, rows))
    assert_matches_full_rebuild(
        warehouse, silver, FIRST_BATCH + SECOND_BATCH + THIRD_BATCH
    )


@pytest.mark.parametrize(
    "broadcast_moments", [0, 2], ids=["all days shuffled", "some days sifted"]
)
def test_backfill_skips_unchanged_partitions_and_is_idempotent(
    spark, warehouse, monkeypatch, broadcast_moments
):
    monkeypatch.setattr(
        "shoptrail.plans.updates.MAX_BROADCAST_MOMENTS", broadcast_moments
    )

    def get_partition_files(*days):
        all_files = data_files(warehouse.table("silver_events"))
        return {
            path: mtime
            for path, mtime in all_files.items()
            if path.parent.name.endswith(days)
        }

    silver = IncrementalSilver(warehouse, LOW_BOT_LIMIT_SETTINGS)
    silver.apply("first", make_df(spark, FIRST_BATCH))
    files_before = get_partition_files("2019-11-01", "2019-11-02")
    for _ in range(2):
        assert collect_sorted(
            silver.backfill("later", make_df(spark, SECOND_BATCH))
        ) == [
            (date(2019, 10, 20), 0, 1, 1, 0, 0.0, 5.0, True),
            (date(2019, 11, 1), 1, 1, 0, 0, 100.0, 100.0, False),
            (date(2019, 11, 2), 1, 1, 0, 0, 0.0, 0.0, False),
            (date(2019, 11, 4), 2, 1, 0, 1, 0.0, 0.0, True),
            (date(2019, 11, 5), 0, 5, 5, 0, 0.0, 0.0, True),
            (date(2019, 11, 9), 1, 0, 0, 1, 100.0, 0.0, True),
        ]
    assert get_partition_files("2019-11-01", "2019-11-02") == files_before
    table = warehouse.table("silver_events")
    assert table.partition_names() == [
        "2019-10-20",
        "2019-11-01",
        "2019-11-02",
        "2019-11-04",
        "2019-11-05",
    ]
    assert (
        spark.read.parquet(*map(str, data_files(table))).filter("user_id = 3").isEmpty()
    )


def test_incremental_warehouse_rejects_config_change_and_full_rebuild(spark, warehouse):
    IncrementalSilver(warehouse, LOW_BOT_LIMIT_SETTINGS)
    with pytest.raises(ValueError, match="cannot go on with .*follow=dim_user"):
        IncrementalSilver(warehouse, LOW_BOT_LIMIT_SETTINGS, follow=["dim_user"])
    with pytest.raises(ValueError, match="batch by batch"):
        build_tables(warehouse, make_df(spark, FIRST_BATCH), LOW_BOT_LIMIT_SETTINGS)
